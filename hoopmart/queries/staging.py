"""Queries that build the staging tables by full refresh, incremental load or upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopmart.jobs.transform import update_staging_incrementally
from hoopmart.operators.keys import with_merge_outcome
from hoopmart.plans import quality
from hoopmart.plans.staging import PLAYER_LOGS, TEAM_LOGS, StagingModel, stage_logs
from hoopmart.queries.common import (
    PREVIOUS_RUN_TIMES,
    filter_loaded_before,
    filter_loaded_since,
    stage_input,
)
from hoopmart.sources.inputs import read_input
from hoopmart.sources.tables import create_scratch_table


def stage_team_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest typed record for each team and game."""
    return _run_full_staging(spark, data_dir, TEAM_LOGS)


def stage_player_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest typed record for each listed player and game."""
    return _run_full_staging(spark, data_dir, PLAYER_LOGS)


def incremental_team_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team staging, with ``run_no``, after three runs that append only newer games."""
    return _run_incremental_staging(spark, data_dir, TEAM_LOGS)


def incremental_player_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player staging, with ``run_no``, after three runs that append only newer games."""
    return _run_incremental_staging(spark, data_dir, PLAYER_LOGS)


def lookback_staging(
    spark: SparkSession, data_dir: str, lookback_days: int = 14
) -> DataFrame:
    """Return player staging after three runs with a lookback for late rows and corrections."""
    return _run_incremental_staging(spark, data_dir, PLAYER_LOGS, lookback_days)


def staging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per season that incremental team staging misses versus a full refresh."""
    staged_df = incremental_team_staging(spark, data_dir)
    return quality.find_staging_gaps(
        staged_df, read_input(spark, data_dir, TEAM_LOGS.raw)
    )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all later loads into team staging and return each row with its merge ``outcome``."""
    raw_df = read_input(spark, data_dir, TEAM_LOGS.raw)
    key_columns = list(TEAM_LOGS.table.key)
    columns = list(TEAM_LOGS.columns)
    staging = create_scratch_table(spark, TEAM_LOGS.table)
    initial_df = staging.replace(
        stage_logs(filter_loaded_before(raw_df, PREVIOUS_RUN_TIMES[0]), TEAM_LOGS)
    ).read()
    updates_df = stage_logs(
        filter_loaded_since(raw_df, PREVIOUS_RUN_TIMES[0]), TEAM_LOGS
    )
    staging.upsert(updates_df)
    outcomes_df = with_merge_outcome(
        initial_df, updates_df, key_columns, columns
    ).select(*key_columns, "outcome")
    merged_df = staging.read().join(outcomes_df, key_columns, "left")
    return merged_df.selectExpr(*columns, "coalesce(outcome, 'kept') as outcome")


def _run_full_staging(
    spark: SparkSession, data_dir: str, model: StagingModel
) -> DataFrame:
    staging = create_scratch_table(spark, model.table).replace(
        stage_input(spark, data_dir, model)
    )
    return staging.read().select(*model.columns)


def _run_incremental_staging(
    spark: SparkSession, data_dir: str, model: StagingModel, lookback_days: int = 0
) -> DataFrame:
    raw_df = read_input(spark, data_dir, model.raw)
    staging = create_scratch_table(spark, model.table)
    for run_no, run_time in enumerate([*PREVIOUS_RUN_TIMES, None], start=1):
        update_staging_incrementally(
            staging,
            filter_loaded_before(raw_df, run_time),
            model,
            lookback_days,
            run_no,
        )
    return staging.read().select(*model.columns, "run_no")
