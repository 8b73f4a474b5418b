"""End-to-end pipelines that update the vector store from queued records or the landed feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from hoopmart.jobs.embed import diff_against_store, embed_records
from hoopmart.jobs.load import load_season
from hoopmart.jobs.transform import run_models
from hoopmart.models.embedding import EmbeddingModel
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.keys import aggregate
from hoopmart.plans.quality import build_validation_rules
from hoopmart.plans.summaries import build_entity_records
from hoopmart.plans.vector_store import get_latest_records, with_change_reason
from hoopmart.schemas import (
    ENTITY_KEY,
    PLAYER_MART,
    TEAM_MART,
    VECTOR_CACHE,
    VECTOR_STORE,
)
from hoopmart.session import materialize
from hoopmart.sources.tables import StoredTable
from hoopmart.sources.warehouse import Warehouse

_RECORD_COLUMNS = [*ENTITY_KEY, "entity_name", "summary"]
_OUTCOME_EXPR = (
    "if(reason is null, 'unchanged', if(reason = 'new', 'inserted', 'updated'))"
)


@dataclass(frozen=True)
class ValidatedRunResult:
    """The queued ``records``, each with its ``outcome`` and its entity's state after the run."""

    records: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        return aggregate(self.records, ["outcome"], records="count(1)")

    @property
    def breaches(self) -> DataFrame:
        bad_columns_df = self.records.selectExpr(
            "explode(split(bad_columns, ',')) as column_name"
        )
        return aggregate(bad_columns_df, ["column_name"], breaches="count(1)")


def embed_valid_records(
    pending_df: DataFrame,
    store: StoredTable,
    cache: StoredTable,
    rejected_table: StoredTable,
    model: EmbeddingModel,
) -> ValidatedRunResult:
    """Embed each entity's latest record, or quarantine it if it fails the store's validation."""
    rules = sorted(
        rule
        for rule in build_validation_rules(VECTOR_STORE)
        if rule[0] in _RECORD_COLUMNS
    )
    violation_exprs = ", ".join(
        f"if({condition}, '{column}', null)" for column, _, condition in rules
    )
    bad_columns_expr = f"nullif(concat_ws(',', {violation_exprs}), '') as bad_columns"
    latest_df = with_change_reason(get_latest_records(pending_df), store.read())
    latest_df = materialize(latest_df.selectExpr("*", bad_columns_expr))
    rejected_table.replace(latest_df.filter("bad_columns is not null").drop("reason"))
    embed_records(
        latest_df.filter("bad_columns is null").select(_RECORD_COLUMNS),
        store,
        cache,
        model,
    )

    stored_df = aggregate(
        store.read(), ENTITY_KEY, stored_rows="count(1)", vector="min(embedding)"
    )
    entities_df = latest_df.selectExpr(
        *ENTITY_KEY, "record_id as latest_id", "bad_columns", "reason"
    )
    entities_df = entities_df.join(stored_df, list(ENTITY_KEY), "left")
    outcome_expr = (
        "case when record_id < latest_id then 'superseded'"
        f" when bad_columns is not null then 'rejected' else {_OUTCOME_EXPR} end as outcome"
    )
    records_df = lookup_join(
        pending_df.select("record_id", *ENTITY_KEY), entities_df, ENTITY_KEY
    )
    return ValidatedRunResult(
        records_df.selectExpr("*", outcome_expr).selectExpr(
            "record_id",
            *ENTITY_KEY,
            "outcome",
            "if(outcome = 'rejected', bad_columns, null) as bad_columns",
            "if(outcome in ('inserted', 'updated'), vector, null) as embedding",
            "coalesce(stored_rows, 0) as stored_rows",
        )
    )


def run_full_pipeline(
    warehouse: Warehouse,
    responses_df: DataFrame,
    season: str,
    model: EmbeddingModel,
    as_of: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load a season, run all models, then embed the changed records.

    Returns the load report and the upserted entities, each with its ``outcome``.
    """
    load_report_df = load_season(warehouse, responses_df, season)
    run_models(warehouse)
    store = warehouse.table(VECTOR_STORE)
    cache = warehouse.table(VECTOR_CACHE)
    records_df = materialize(
        build_entity_records(warehouse.read(TEAM_MART), warehouse.read(PLAYER_MART))
    )
    diff = diff_against_store(records_df, store)
    embed_records(diff, store, cache, model, as_of)
    return load_report_df, diff.changed.selectExpr(
        *ENTITY_KEY, f"{_OUTCOME_EXPR} as outcome"
    )
