"""Load the raw tables from the feed, CSV files or any DataFrame, and backfill staging.

Every load validates all of its input before overwriting anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.game_fields import timestamp_literal
from hoopmart.operators.keys import (
    aggregate,
    top_n_per_key,
    with_merge_outcome,
    union_all,
)
from hoopmart.operators.sieve import BloomFilter
from hoopmart.plans.staging import LATEST_SOURCE_ORDER, STAGING_MODELS, StagingModel
from hoopmart.schemas import RAW_TABLES, TableSpec
from hoopmart.session import (
    run_in_parallel,
    materialize_as_table,
    observe_metrics,
    create_small_df,
)
from hoopmart.sources import csv_files, feed, frames
from hoopmart.sources.documents import ValidationResult
from hoopmart.sources.warehouse import Warehouse

MERGE_OUTCOMES = ("inserted", "updated", "unchanged")
_SEASON_REPORT_SCHEMA = (
    "table_name string, responses bigint, rejected_responses bigint, rows_loaded bigint,"
    " total_points bigint"
)


class InvalidRowsError(ValueError):
    """Input rows violate the declared schema of their table."""


def load_season(
    warehouse: Warehouse, responses_df: DataFrame, season: str = feed.DEFAULT_SEASON
) -> DataFrame:
    """Overwrite the three raw tables with one season from the feed; report one row per table.

    Rows are deduplicated to the latest accepted row per key. A table with no accepted response is
    left unchanged. ``loaded_at`` is the latest accepted fetch time, so reloading is idempotent.
    """
    warehouse.create_missing_tables()

    def extract_table(spec: TableSpec) -> ValidationResult:
        return feed.extract_responses(responses_df, spec, season)

    def load_table(spec: TableSpec, result: ValidationResult) -> tuple:
        metric_exprs = {
            "loaded": "count(1)",
            "points": "sum(pts)" if "pts" in spec.columns else "null",
        }
        if result.any_accepted:
            df = top_n_per_key(result.rows, spec.key, LATEST_SOURCE_ORDER)
            df = df.withColumn(
                "loaded_at", expr(timestamp_literal(result.last_accepted_at))
            )
            df, get_metrics = observe_metrics(
                df.select(spec.stored_columns), **metric_exprs
            )
            warehouse.table(spec).replace(df)
            metric_values = get_metrics().values()
        else:
            metric_values = (
                warehouse.read(spec).selectExpr(*metric_exprs.values()).first()
            )
        return spec.name, result.documents, result.rejected, *metric_values

    extracts = run_in_parallel(warehouse.spark, extract_table, RAW_TABLES)
    reports = run_in_parallel(warehouse.spark, load_table, RAW_TABLES, extracts)
    return create_small_df(warehouse.spark, reports, _SEASON_REPORT_SCHEMA)


def load_csv_files(
    warehouse: Warehouse, files: DataFrame, targets: Sequence[TableSpec] = RAW_TABLES
) -> DataFrame:
    """Overwrite raw tables with the rows of their staged CSV files; report one row per file.

    A file with any invalid row is rejected entirely. A table with no valid file is left unchanged.
    """
    warehouse.create_missing_tables()
    extracts = run_in_parallel(
        warehouse.spark, partial(csv_files.extract, files), targets
    )
    reports = run_in_parallel(
        warehouse.spark, partial(_load_valid_files, warehouse), targets, extracts
    )
    return union_all(reports)


def load_csv_folder(warehouse: Warehouse, spec: TableSpec, path: str) -> DataFrame:
    """Load the files under ``path``, or the latest export there, as :func:`load_csv_files` does.

    The report also includes a ``file_path`` column.
    """
    warehouse.create_missing_tables()
    location = csv_files.find_latest_export(warehouse.spark, path) or path
    files = csv_files.list_files(warehouse.spark, location)
    report_df = _load_valid_files(
        warehouse, spec, csv_files.extract_folder(files, location, spec)
    )
    return report_df.join(
        files.selectExpr("source_id as file_id", "file_path"), "file_id"
    )


def load_dataframe(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> int:
    """Overwrite a raw table with ``df``, matching columns by name; return the loaded row count.

    Rows are validated during the write, which is committed only if all of them are valid.
    """
    conformed_df, get_metrics = frames.conform_to_schema(df, spec)

    def validate_rows() -> None:
        violations = (
            f"{rule} ({n})"
            for rule, n in get_metrics().items()
            if n and rule != "rows_read"
        )
        if details := ", ".join(sorted(violations)):
            raise InvalidRowsError(f"{spec.name} was left as it was: {details}")

    conformed_df = conformed_df.selectExpr(
        "*", "bigint(null) as source_id", "bigint(null) as source_row"
    )
    warehouse.table(spec).replace(
        conformed_df.select(spec.stored_columns), check=validate_rows
    )
    return get_metrics()["rows_read"]


def backfill_seasons(
    warehouse: Warehouse, responses_df: DataFrame, first_season: str, last_season: str
) -> DataFrame:
    """Upsert the feed's rows for a range of seasons into staging, regardless of their dates.

    Reports inserted, updated and unchanged counts per staging table and season. Unchanged rows are
    not written, so rerunning a backfill modifies no files. A Bloom filter on the feed's keys prunes
    unrelated staging rows at scan time, before the comparison.
    """
    seasons = feed.season_range(first_season, last_season)
    seasons_df = create_small_df(warehouse.spark, zip(seasons), "feed_season string")

    def backfill_model(model: StagingModel) -> DataFrame:
        key = model.table.key
        staging_table = warehouse.table(model.table)
        feed_df = feed.extract_responses(responses_df, model.raw, *seasons).rows
        latest_df = top_n_per_key(feed_df, key, LATEST_SOURCE_ORDER)
        source_df = latest_df.selectExpr(*model.select_list, "season as feed_season")
        source_df = materialize_as_table(source_df)
        target_df = (
            staging_table.read()
            if staging_table.exists()
            else source_df.filter("false")
        )
        candidates_df, _ = BloomFilter.of(source_df.select(*key)).split(target_df)
        diff_df = with_merge_outcome(candidates_df, source_df, key, list(model.columns))
        diff_df = materialize_as_table(diff_df)
        staging_table.upsert(
            diff_df.filter("outcome != 'unchanged'").drop("feed_season", "outcome")
        )

        count_exprs = {
            outcome: f"count_if(outcome = '{outcome}')" for outcome in MERGE_OUTCOMES
        }
        counts_df = aggregate(diff_df, ["feed_season"], **count_exprs)
        counts_df = seasons_df.join(counts_df, "feed_season", "left").na.fill(0)
        label_exprs = [f"'{model.table.name}' as model", "feed_season as season"]
        return counts_df.selectExpr(*label_exprs, *MERGE_OUTCOMES)

    return union_all(run_in_parallel(warehouse.spark, backfill_model, STAGING_MODELS))


def _load_valid_files(
    warehouse: Warehouse, spec: TableSpec, files: ValidationResult
) -> DataFrame:
    if files.any_accepted:
        warehouse.table(spec).replace(files.rows.select(spec.stored_columns))
    return files.verdicts.selectExpr(
        "source_id as file_id",
        f"'{spec.name}' as target_table",
        "if(accepted, 'loaded', 'aborted') as status",
        "row_count as data_lines",
        "bad_rows as bad_lines",
        "first_bad_row as first_bad_line",
        "if(accepted, row_count, 0) as rows_loaded",
    )
