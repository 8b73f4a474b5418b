"""Setup helpers shared by the queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.game_fields import timestamp_literal
from hoopmart.plans.marts import MartModel, build_mart
from hoopmart.plans.staging import (
    PLAYER_LOGS,
    STAGING_MODELS,
    TEAM_LOGS,
    StagingModel,
    stage_logs,
)
from hoopmart.schemas import TableSpec
from hoopmart.session import run_in_parallel
from hoopmart.sources.inputs import input_path, read_input
from hoopmart.sources.tables import StoredTable, create_scratch_table
from hoopmart.sources.warehouse import Warehouse

# Recurring jobs are replayed over the load history, as if they had also run at these times.
PREVIOUS_RUN_TIMES = (datetime(2025, 1, 15), datetime(2026, 1, 15))
CURRENT_SEASON_START = date(2025, 10, 1)


def read_inputs(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_input(spark, data_dir, spec) for spec in specs]


def stage_input(spark: SparkSession, data_dir: str, model: StagingModel) -> DataFrame:
    return stage_logs(read_input(spark, data_dir, model.raw), model)


def stage_team_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_input(spark, data_dir, TEAM_LOGS)


def player_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_input(spark, data_dir, PLAYER_LOGS)


def build_mart_from_input(
    spark: SparkSession, data_dir: str, model: MartModel
) -> DataFrame:
    return build_mart(stage_input(spark, data_dir, model.staging), model)


def filter_loaded_before(raw: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the raw rows loaded before ``cutoff``, or all rows if it is None."""
    return raw.filter(f"loaded_at < {timestamp_literal(cutoff)}") if cutoff else raw


def filter_loaded_since(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the raw rows loaded at or after ``cutoff``."""
    return raw.filter(f"loaded_at >= {timestamp_literal(cutoff)}")


def working_copy(spark: SparkSession, data_dir: str, spec: TableSpec) -> StoredTable:
    """Copy an input table into a scratch table that a job can modify."""
    return create_scratch_table(spark, spec).replace(read_input(spark, data_dir, spec))


def attach_raw_logs(warehouse: Warehouse, data_dir: str) -> None:
    """Register the input game logs as the raw tables of ``warehouse``."""
    for model in STAGING_MODELS:
        warehouse.attach(model.raw, input_path(data_dir, model.raw))


def initialize_staging(warehouse: Warehouse, data_dir: str) -> None:
    """Populate both staging tables of ``warehouse`` from the input game logs."""

    def write_staging_table(model: StagingModel) -> None:
        warehouse.table(model.table).replace(
            stage_input(warehouse.spark, data_dir, model)
        )

    run_in_parallel(warehouse.spark, write_staging_table, STAGING_MODELS)
