"""Jobs for incremental staging updates, mart rebuilds, data tests and the nightly refresh."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from hoopmart.functions.game_fields import season_year
from hoopmart.jobs.load import load_season
from hoopmart.operators.joins import lookup_join, measure_size_bytes
from hoopmart.operators.keys import union_all
from hoopmart.plans.marts import (
    MART_MODELS,
    MartModel,
    build_mart,
    mart_figures,
    rank_mart,
)
from hoopmart.plans.quality import null_counts
from hoopmart.plans.staging import (
    STAGING_MODELS,
    StagingModel,
    high_water_mark,
    stage_logs,
    stage_logs_after,
)
from hoopmart.plans.views import mart_view_sql, staging_view_sql
from hoopmart.session import run_in_parallel, materialize
from hoopmart.sources.feed import DEFAULT_SEASON
from hoopmart.sources.tables import StoredTable
from hoopmart.sources.warehouse import Warehouse

MODEL_NAMES = tuple(model.table.name for model in (*STAGING_MODELS, *MART_MODELS))


class DataTestsFailed(AssertionError):
    """Raised when at least one data test fails. ``report`` holds the results of all tests."""

    def __init__(self, failed_columns: list[str], report: DataFrame):
        super().__init__(f"nulls in {', '.join(failed_columns)}")
        self.report = report


def update_staging_incrementally(
    staging: StoredTable,
    raw_df: DataFrame,
    model: StagingModel,
    lookback_days: int = 0,
    run_no: int | None = None,
) -> None:
    """Upsert the rows dated after the table's high-water mark, or all rows if it has no games.

    Late-arriving rows and corrections up to that date are skipped unless they fall within the last
    ``lookback_days``; a backfill or streaming job loads the rest. If ``run_no`` is given, each row
    records the run that last wrote it.
    """
    watermark = (
        high_water_mark(_read_latest_games(staging)).first().mark
        if staging.exists()
        else None
    )
    updates_df = (
        stage_logs_after(raw_df, model, watermark - timedelta(lookback_days))
        if watermark
        else stage_logs(raw_df, model)
    )
    staging.upsert(
        updates_df
        if run_no is None
        else updates_df.selectExpr("*", f"{run_no}L as run_no")
    )


def run_models(
    warehouse: Warehouse,
    views: Collection[str] = (),
    lookback_days: int = 0,
    full_refresh: bool = False,
) -> DataFrame:
    """Update both staging tables, rebuild both marts and return one report row per model.

    Staging is fully loaded on the first run and updated incrementally afterwards, so it retains
    seasons that are no longer in the raw tables. ``full_refresh`` rebuilds it from the current raw
    data. Models listed in ``views`` are created as views instead of tables.
    """
    if unknown_models := set(views) - set(MODEL_NAMES):
        raise ValueError(f"no such models: {sorted(unknown_models)}")

    def build_staging_and_mart(mart: MartModel) -> DataFrame:
        model = mart.staging
        raw_df = warehouse.read(model.raw)
        staging = warehouse.table(model.table)
        if model.table.name in views:
            query = staging_view_sql(
                model, warehouse.name_of(model.raw), raw_df.columns
            )
            warehouse.declare_view(model.table, query)
        elif full_refresh or staging.is_borrowed():
            staging.replace(stage_logs(raw_df, model))
        else:
            update_staging_incrementally(staging, raw_df, model, lookback_days)

        if mart.table.name in views:
            warehouse.declare_view(
                mart.table, mart_view_sql(mart, warehouse.name_of(model.table))
            )
        else:
            warehouse.table(mart.table).replace(
                build_mart(warehouse.read(model.table), mart)
            )
        return _compute_reconciliation_totals(warehouse, mart)

    return union_all(
        run_in_parallel(warehouse.spark, build_staging_and_mart, MART_MODELS)
    )


def nightly_refresh(
    warehouse: Warehouse,
    responses_df: DataFrame,
    season: str = DEFAULT_SEASON,
    lookback_days: int = 0,
) -> DataFrame:
    """Reload the raw tables and run all models. The embed job updates the vector store."""
    load_season(warehouse, responses_df, season)
    return run_models(warehouse, lookback_days=lookback_days)


def update_mart(
    mart: StoredTable, raw_df: DataFrame, new_rows_df: DataFrame, model: MartModel
) -> None:
    """Incrementally update a stored mart so that it matches a full rebuild from ``raw_df``.

    Only the teams or players in ``new_rows_df`` are restaged and reaggregated. All others keep
    their stored metrics. Ranks are then recomputed over all rows.
    """
    join_keys = [f"{model.staging.entity}_id"]
    affected_ids_df = materialize(new_rows_df.select(join_keys).distinct())
    affected_logs_df = lookup_join(
        raw_df,
        affected_ids_df,
        join_keys,
        "left_semi",
        measure_size_bytes(affected_ids_df),
    )
    recomputed_df = mart_figures(stage_logs(affected_logs_df, model.staging), model)
    unchanged_df = (
        mart.read()
        .join(affected_ids_df, join_keys, "left_anti")
        .select(model.figure_columns)
    )
    mart.replace(rank_mart(unchanged_df.unionByName(recomputed_df), model))


def run_data_tests(staged_dfs: Mapping[StagingModel, DataFrame]) -> DataFrame:
    """Run all staging not-null tests and return the report. Raise ``DataTestsFailed`` on failure."""
    report = materialize(
        union_all(null_counts(df, model) for model, df in staged_dfs.items())
    )
    if failures := report.filter("status = 'fail'").collect():
        raise DataTestsFailed(
            sorted(f"{row.model}.{row.column_name}" for row in failures), report
        )
    return report


def _read_latest_games(staging: StoredTable) -> DataFrame:
    """Read staging, pruned to the latest season if it is partitioned by the game date's season."""
    years = {
        partition.part
        for partition in staging.edition().partitions
        if partition.part.isdigit()
    }
    if years and staging.spec.part == season_year("game_date"):
        return staging.read([max(years, key=int)])
    return staging.read()


def _compute_reconciliation_totals(warehouse: Warehouse, mart: MartModel) -> DataFrame:
    """Compute the totals used to reconcile a mart with its staging table."""
    agg_exprs = {
        mart.staging.table: ("count(1)", "count_if(is_win)"),
        mart.table: ("sum(games_played)", "sum(wins)"),
    }
    return union_all(
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' as model",
            f"'{spec.layer}' as layer",
            "count(1) as row_count",
            f"count(distinct {mart.staging.entity}_id) as entities",
            f"coalesce({games_expr}, 0) as games",
            f"coalesce({wins_expr}, 0) as wins",
        )
        for spec, (games_expr, wins_expr) in agg_exprs.items()
    )
