"""Opponent-adjusted team and player ratings, computed from paired game results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopmart.operators.joins import lookup_join
from hoopmart.operators.keys import aggregate
from hoopmart.operators.ridge import solve_ridge
from hoopmart.plans.marts import PLAYED_CONDITION
from hoopmart.session import materialize, materialize_with_metrics, materialize_as_table

DECIDED_GAME_CONDITION = "season is not null and game_date is not null and margin != 0"
SEASON_TEAM_KEY = ["season", "team_id"]

ADJUSTMENT_PASSES = 20
PASSES_PER_CHECKPOINT = 5
OPPONENTS_PER_SHARD = 20_000

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 20.0
ELO_SCALE = 400.0
# Convergence threshold: stop once an iteration changes no rating on any date by more than this.
ELO_TOLERANCE = 1e-9

GAME_MINUTES = 48
RATING_PENALTY = 10.0
RATING_TOLERANCE = 0.01


def unpivot_by_team(results: DataFrame, metric: str = "margin") -> DataFrame:
    """Return one row per game and team, with ``opponent_id`` and ``metric`` (negated when away)."""
    home_struct = (
        f"struct(home_team_id as team_id, away_team_id as opponent_id, {metric})"
    )
    away_struct = f"struct(away_team_id as team_id, home_team_id as opponent_id, -{metric} as {metric})"
    return results.selectExpr(
        "season", "game_date", f"inline(array({home_struct}, {away_struct}))"
    )


def adjusted_net_rating(
    results: DataFrame,
    passes: int = ADJUSTMENT_PASSES,
    shard_size: int = OPPONENTS_PER_SHARD,
) -> DataFrame:
    """Compute each team's margin per season, adjusted for strength of schedule.

    Each pass sets a team's rating to the sum of margin plus opponent rating over its games,
    divided by the game count plus one. Games are pre-aggregated per pair of teams. To limit skew,
    the join is salted: a team's rating is replicated across shards of ``shard_size`` opponents.
    """
    team_games = unpivot_by_team(
        results.filter("season is not null and margin is not null")
    )
    matchups = materialize(
        aggregate(
            team_games,
            [*SEASON_TEAM_KEY, "opponent_id"],
            met="count(1)",
            margins="sum(margin)",
        )
    )
    shard_count = f"ceil(count(1) / {shard_size})"
    ratings = aggregate(matchups, SEASON_TEAM_KEY, shards=shard_count).selectExpr(
        "*", "0D as rating"
    )
    opponent_shards = ratings.selectExpr("season", "team_id as opponent_id", "shards")
    sharded_df = lookup_join(
        matchups, opponent_shards.filter("shards > 1"), ["season", "opponent_id"]
    )
    salt_expr = "pmod(xxhash64(team_id), coalesce(shards, 1)) as shard"
    matchups = materialize_as_table(sharded_df.selectExpr(*matchups.columns, salt_expr))

    def join_opponent_ratings(current_ratings: DataFrame) -> DataFrame:
        opponents = current_ratings.selectExpr(
            "season",
            "team_id as opponent_id",
            "explode(sequence(0L, shards - 1)) as shard",
            "rating as opposing",
        )
        return matchups.join(opponents, ["season", "opponent_id", "shard"])

    rating_expr = "sum(margins + met * opposing) / (sum(met) + 1)"
    for iteration in range(1, passes + 1):
        ratings = aggregate(
            join_opponent_ratings(ratings),
            SEASON_TEAM_KEY,
            shards=shard_count,
            rating=rating_expr,
        )
        if iteration % PASSES_PER_CHECKPOINT == 0 or iteration == passes:
            ratings = materialize(ratings)
    schedule_stats = aggregate(
        join_opponent_ratings(ratings),
        SEASON_TEAM_KEY,
        games="sum(met)",
        avg_margin="sum(margins) / sum(met)",
        schedule_strength="sum(met * opposing) / sum(met)",
    )
    return schedule_stats.join(ratings, SEASON_TEAM_KEY).select(
        *SEASON_TEAM_KEY, "games", "avg_margin", "rating", "schedule_strength"
    )


def elo_ratings(results: DataFrame) -> DataFrame:
    """Compute each team's final and peak Elo rating per season.

    After each date, a team's rating changes by ``ELO_K_FACTOR`` times its mean residual (actual
    minus expected score) that day, so the order of games within a date does not matter.

    One Spark job per date would take about 170 jobs. Instead, each iteration recomputes all dates
    for all teams at once, using opponent ratings from the previous iteration (waveform relaxation;
    Lelarasmee et al., 1982). Iteration k is exact up to a season's k-th date, and the remaining
    error decays like 1 / k!, so about twenty iterations reach ``ELO_TOLERANCE`` for any number of
    teams.
    """
    games = results.filter(DECIDED_GAME_CONDITION).select(
        "season", "game_date", "home_team_id", "away_team_id", "margin"
    )
    games = materialize_as_table(games)
    rated_games = games.selectExpr("*", "0D as home", "0D as away")
    while True:
        daily_ratings, metrics = materialize_with_metrics(
            _run_elo_iteration(rated_games), most="max(abs(before - assumed))"
        )
        if (metrics["most"] or 0) <= ELO_TOLERANCE:
            break
        rated_games = games
        for side in ("home", "away"):
            join_key = ["season", "game_date", f"{side}_team_id"]
            ratings = daily_ratings.select(
                "season", "game_date", "team_id", "before"
            ).toDF(*join_key, side)
            rated_games = rated_games.join(ratings, join_key)
    return aggregate(
        daily_ratings,
        SEASON_TEAM_KEY,
        games="sum(games)",
        rating=f"{ELO_INITIAL_RATING}D + max_by(after, game_date)",
        peak_rating=f"{ELO_INITIAL_RATING}D + greatest(max(after), 0)",
    )


def _run_elo_iteration(games: DataFrame) -> DataFrame:
    """Compute team ratings ``before`` and ``after`` each date, as offsets from the initial rating.

    ``games`` holds the current estimates (``assumed``) in ``home`` and ``away``. A team's residual
    is linearised in its own rating around that estimate, which reduces its season to a cumulative
    product and a cumulative sum. Games are averaged per date first, so window partitions stay small
    even for the team with the most games.
    """
    expected_score = f"1 / (1 + pow(10, (away - home) / {ELO_SCALE}D)) as expected"
    team_games = games.selectExpr("*", expected_score).selectExpr(
        "season",
        "game_date",
        f"expected * (1 - expected) * ln(10) / {ELO_SCALE}D as slope",
        "stack(2, home_team_id, home, int(margin > 0) - expected,"
        " away_team_id, away, expected - int(margin > 0)) as (team_id, assumed, surprise)",
    )
    daily_updates = aggregate(
        team_games,
        [*SEASON_TEAM_KEY, "game_date"],
        games="count(1)",
        assumed="max(assumed)",
        kept=f"1 - {ELO_K_FACTOR}D * avg(slope)",
        added=f"{ELO_K_FACTOR}D * avg(surprise + slope * assumed)",
    )
    window = "over (partition by season, team_id order by game_date)"
    return (
        daily_updates.selectExpr("*", f"exp(sum(ln(kept)) {window}) as decay")
        .selectExpr("*", f"decay * sum(added / decay) {window} as after")
        .selectExpr("*", f"lag(after, 1, 0D) {window} as before")
        .drop("kept", "added", "decay")
    )


def adjusted_plus_minus(
    results: DataFrame,
    player_logs: DataFrame,
    penalty: float = RATING_PENALTY,
    tolerance: float = RATING_TOLERANCE,
) -> DataFrame:
    """Estimate each player's effect on a full game's margin, adjusted for teammates and opponents.

    Fits a ridge regression of game margins on the fraction of each game that each player spent on
    court, signed positive for home players and negative for away players.
    """
    games = materialize(
        results.filter("margin is not null").select(
            "game_id", "home_team_id", "away_team_id", "margin"
        )
    )
    team_games = games.selectExpr(
        "game_id", "stack(2, home_team_id, 1, away_team_id, -1) as (team_id, side)"
    )
    appearances = player_logs.filter(PLAYED_CONDITION).join(
        team_games, ["game_id", "team_id"]
    )
    weight_expr = f"side * minutes / {GAME_MINUTES} as weight"
    weighted_df = materialize_as_table(
        appearances.selectExpr("game_id", "player_id", "minutes", weight_expr)
    )
    coefficients = solve_ridge(
        weighted_df.selectExpr("game_id as equation", "player_id as unknown", "weight"),
        games.selectExpr("game_id as equation", "double(margin) as target"),
        penalty,
        tolerance,
    )
    playing_time = aggregate(
        weighted_df, ["player_id"], games="count(1)", total_minutes="sum(minutes)"
    )
    ratings = coefficients.selectExpr("unknown as player_id", "value as rating")
    return playing_time.join(ratings, "player_id")
