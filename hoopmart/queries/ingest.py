"""Queries that extract and load feed responses and CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmart.jobs import load
from hoopmart.queries.common import attach_raw_logs, initialize_staging
from hoopmart.schemas import (
    FEED_RESPONSES,
    RAW_PLAYER_LOGS,
    RAW_TABLES,
    RAW_TEAM_LOGS,
    RAW_TEAMS,
    STAGED_CSV_FILES,
    TableSpec,
)
from hoopmart.session import (
    run_in_parallel,
    new_scratch_path,
    create_small_df,
    ensure_min_partitions,
)
from hoopmart.sources import csv_files, feed
from hoopmart.sources.inputs import read_input
from hoopmart.sources.warehouse import Warehouse, scratch_warehouse


def extract_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from every valid team list response."""
    return _extract(spark, data_dir, RAW_TEAMS).drop("season")


def extract_team_logs(
    spark: SparkSession, data_dir: str, season: str | None = None
) -> DataFrame:
    """Return typed rows from valid regular-season team box scores, for one season or all."""
    return _extract(spark, data_dir, RAW_TEAM_LOGS, season)


def extract_player_logs(
    spark: SparkSession, data_dir: str, season: str | None = None
) -> DataFrame:
    """Return typed rows from valid regular-season player box scores, for one season or all."""
    return _extract(spark, data_dir, RAW_PLAYER_LOGS, season)


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw schema violations in rejected responses, by rule and column."""
    return feed.count_schema_violations(read_input(spark, data_dir, FEED_RESPONSES))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added to or missing from the feed, and when each change first appeared."""
    return feed.detect_schema_drift(read_input(spark, data_dir, FEED_RESPONSES))


def load_season(
    spark: SparkSession, data_dir: str, season: str = feed.DEFAULT_SEASON
) -> DataFrame:
    """Load one season into a new warehouse, and report on each raw table."""
    with scratch_warehouse(spark) as warehouse:
        return load.load_season(
            warehouse, read_input(spark, data_dir, FEED_RESPONSES), season
        )


def backfill_seasons(
    spark: SparkSession,
    data_dir: str,
    first: str = "2020-21",
    last: str = feed.DEFAULT_SEASON,
) -> DataFrame:
    """Stage the raw logs, merge a range of seasons from the feed, and return the change counts."""
    with scratch_warehouse(spark) as warehouse:
        initialize_staging(warehouse, data_dir)
        responses = read_input(spark, data_dir, FEED_RESPONSES)
        return load.backfill_seasons(warehouse, responses, first, last)


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three raw input tables into a new warehouse, each one atomically."""

    def reload_table(warehouse: Warehouse, spec: TableSpec) -> tuple:
        df = ensure_min_partitions(read_input(spark, data_dir, spec))
        try:
            return spec.name, load.load_dataframe(warehouse, spec, df), None
        except load.InvalidRowsError as exc:
            return spec.name, 0, str(exc)

    with scratch_warehouse(spark) as warehouse:
        results = run_in_parallel(spark, partial(reload_table, warehouse), RAW_TABLES)
    return create_small_df(
        spark, results, "table_name string, rows_loaded bigint, refusal string"
    )


def csv_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged CSV files into a new warehouse, and report on each file."""
    with scratch_warehouse(spark) as warehouse:
        return load.load_csv_files(
            warehouse, read_input(spark, data_dir, STAGED_CSV_FILES)
        )


def csv_reload_player_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw player logs from their valid CSV files, and return the loaded rows."""
    with scratch_warehouse(spark) as warehouse:
        attach_raw_logs(warehouse, data_dir)
        files = read_input(spark, data_dir, STAGED_CSV_FILES)
        load.load_csv_files(warehouse, files, [RAW_PLAYER_LOGS])
        loaded = warehouse.table(RAW_PLAYER_LOGS).read()
    lineage_columns = ["source_id as file_id", "source_row as line_no"]
    return loaded.selectExpr(*lineage_columns, *RAW_PLAYER_LOGS.columns)


def csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the raw player logs as gzip CSV, and return the rows read back from the export."""
    folder = folder or new_scratch_path(spark, "csv")
    csv_files.export_csv(
        read_input(spark, data_dir, RAW_PLAYER_LOGS), RAW_PLAYER_LOGS, folder
    )
    return csv_files.read_export(spark, RAW_PLAYER_LOGS, folder)


def _extract(
    spark: SparkSession, data_dir: str, spec: TableSpec, season: str | None = None
) -> DataFrame:
    seasons = [season] if season else []
    df = feed.extract_responses(
        read_input(spark, data_dir, FEED_RESPONSES), spec, *seasons
    ).rows
    lineage_columns = ["source_id as response_id", "source_row as row_no", "season"]
    return df.selectExpr(*lineage_columns, *spec.columns)
