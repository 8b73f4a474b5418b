"""Queries that build and refresh the team and player marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.game_fields import timestamp_literal
from hoopmart.jobs import transform
from hoopmart.operators.keys import union_all
from hoopmart.plans import marts
from hoopmart.plans.marts import PLAYER_SEASONS, TEAM_SEASONS
from hoopmart.plans.staging import PLAYER_LOGS, TEAM_LOGS, stage_logs
from hoopmart.queries.common import (
    PREVIOUS_RUN_TIMES,
    attach_raw_logs,
    filter_loaded_before,
    filter_loaded_since,
    build_mart_from_input,
    initialize_staging,
)
from hoopmart.schemas import FEED_RESPONSES, PLAYER_MART, RAW_PLAYER_LOGS, TEAM_MART
from hoopmart.sources.inputs import read_input
from hoopmart.sources.tables import create_scratch_table
from hoopmart.sources.warehouse import scratch_warehouse

MID_SEASON_LOADS = (datetime(2025, 1, 15, 9), datetime(2026, 1, 15, 9))


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each team's record, averages, splits and ranks per season."""
    return (
        create_scratch_table(spark, TEAM_MART)
        .replace(build_mart_from_input(spark, data_dir, TEAM_SEASONS))
        .read()
    )


def team_mart_as_of(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = MID_SEASON_LOADS
) -> DataFrame:
    """Return a team mart snapshot as of each load time in ``times``, without writing any table."""
    raw_df = read_input(spark, data_dir, TEAM_LOGS.raw)

    def build_snapshot(timestamp_sql: str) -> DataFrame:
        staged_df = stage_logs(
            raw_df.filter(f"loaded_at <= {timestamp_sql}"), TEAM_LOGS
        )
        return marts.build_mart(staged_df, TEAM_SEASONS).selectExpr(
            f"{timestamp_sql} as as_of", "*"
        )

    return union_all(
        build_snapshot(timestamp_literal(time)) for time in sorted(set(times))
    )


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each player's averages, shooting, usage and ranks per team."""
    return (
        create_scratch_table(spark, PLAYER_MART)
        .replace(build_mart_from_input(spark, data_dir, PLAYER_SEASONS))
        .read()
    )


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all team seasons by win percentage."""
    return marts.team_standings(build_mart_from_input(spark, data_dir, TEAM_SEASONS))


def player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all player mart rows by points per game."""
    return marts.player_leaderboard(
        build_mart_from_input(spark, data_dir, PLAYER_SEASONS)
    )


def player_mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a player mart with loads since its last run and return changed rows."""
    raw_df = read_input(spark, data_dir, RAW_PLAYER_LOGS)
    last_run = PREVIOUS_RUN_TIMES[-1]
    previous_logs_df = stage_logs(filter_loaded_before(raw_df, last_run), PLAYER_LOGS)
    mart_table = create_scratch_table(spark, PLAYER_MART).replace(
        marts.build_mart(previous_logs_df, PLAYER_SEASONS)
    )
    previous_mart_df = mart_table.read()
    transform.update_mart(
        mart_table, raw_df, filter_loaded_since(raw_df, last_run), PLAYER_SEASONS
    )
    return marts.player_mart_changes(previous_mart_df, mart_table.read())


def run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging and mart models in a new warehouse and report totals per model."""
    with scratch_warehouse(spark) as warehouse:
        attach_raw_logs(warehouse, data_dir)
        return transform.run_models(warehouse)


def team_mart_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team mart using only catalog views, without materializing any model."""
    with scratch_warehouse(spark) as warehouse:
        attach_raw_logs(warehouse, data_dir)
        transform.run_models(warehouse, views=transform.MODEL_NAMES)
        return warehouse.read(TEAM_MART)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw logs, run one nightly refresh from the feed, and summarize both marts."""
    with scratch_warehouse(spark) as warehouse:
        initialize_staging(warehouse, data_dir)
        transform.nightly_refresh(
            warehouse, read_input(spark, data_dir, FEED_RESPONSES)
        )
        teams_df = warehouse.read(TEAM_MART)
        players_df = warehouse.read(PLAYER_MART)
    return _select_mart_summary(
        teams_df, "team", "season", "avg_points", "win_pct_rank"
    ).unionByName(
        _select_mart_summary(players_df, "player", "string(null)", "ppg", "ppg_rank")
    )


def _select_mart_summary(
    mart_df: DataFrame, entity: str, season_expr: str, points_col: str, rank_col: str
) -> DataFrame:
    return mart_df.selectExpr(
        f"'{entity}' as mart",
        f"{entity}_id as entity_id",
        f"{entity}_name as entity_name",
        "team_id",
        "team_abbreviation",
        f"{season_expr} as season",
        "games_played",
        "wins",
        f"{points_col} as points_per_game",
        "avg_plus_minus",
        f"{rank_col} as main_rank",
    )
