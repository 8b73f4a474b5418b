"""DataFrame transformations for team, player and vector analytics."""
