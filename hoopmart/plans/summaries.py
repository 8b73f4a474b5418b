"""Text summaries of teams and players, used as input to the embedding model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.functions.text import MISSING, render_template
from hoopmart.operators.keys import top_n_per_key

# Summary templates. Any change to them makes the next refresh re-embed every entity.
TEAM_SUMMARY_TEMPLATE = (
    "The {team_name} ({team_abbreviation}) have a {wins}-{losses} record ({win_pct:percent} win"
    " rate) in the {season} season, averaging {avg_points:one_decimal} PPG,"
    " {avg_rebounds:one_decimal} RPG, {avg_assists:one_decimal} APG, {avg_plus_minus:signed} net"
    " rating. Home win rate: {home_win_pct:percent}, Away win rate: {away_win_pct:percent}."
    " Ranked {win_pct_rank} in win percentage, {net_rating_rank} in net rating."
)
PLAYER_SUMMARY_TEMPLATE = (
    "{player_name} ({team_abbreviation}) played {games_played} games averaging {ppg:one_decimal}"
    " PPG, {rpg:one_decimal} RPG, {apg:one_decimal} APG, {spg:one_decimal} SPG,"
    " {bpg:one_decimal} BPG with a {true_shooting_pct:percent} true shooting percentage and"
    " {avg_plus_minus:signed} plus/minus. Shoots {fg_pct:percent} FG, {fg3_pct:percent} 3PT,"
    " {ft_pct:percent} FT."
)


def with_team_summary(team_mart: DataFrame) -> DataFrame:
    """Add a ``summary`` column describing each team season."""
    return team_mart.withColumn("summary", render_template(TEAM_SUMMARY_TEMPLATE))


def with_player_summary(player_mart: DataFrame) -> DataFrame:
    """Add a ``summary`` column describing each player's stats with a team."""
    return player_mart.withColumn("summary", render_template(PLAYER_SUMMARY_TEMPLATE))


def build_entity_records(team_mart: DataFrame, player_mart: DataFrame) -> DataFrame:
    """Build one record with a name and summary for each team and player.

    The vector store holds one row per entity, so a team is represented by its latest season, and
    a player by the team they played the most games for.
    """
    teams = _build_summary_records(
        team_mart, "team", TEAM_SUMMARY_TEMPLATE, "season desc, games_played desc"
    )
    players = _build_summary_records(
        player_mart,
        "player",
        PLAYER_SUMMARY_TEMPLATE,
        "games_played desc, team_id nulls last",
    )
    return teams.unionByName(players)


def _build_summary_records(
    mart: DataFrame, entity: str, template: str, order_by: str
) -> DataFrame:
    """Summarise each entity's top-ranked row.

    Summaries only affect the ordering as a tiebreaker, so they are rendered for rank 1 rows only.
    """
    rank_expr = (
        f"rank() over (partition by {entity}_id order by {order_by}) as standing"
    )
    name_expr = f"coalesce({entity}_name, '{MISSING}') as entity_name"
    top_ranked_df = mart.selectExpr("*", name_expr, rank_expr).filter("standing = 1")
    summary_df = top_ranked_df.withColumn("summary", render_template(template))
    return top_n_per_key(
        summary_df, [f"{entity}_id"], "summary, entity_name"
    ).selectExpr(
        f"'{entity}' as entity_type",
        f"{entity}_id as entity_id",
        "entity_name",
        "summary",
    )
