"""End-to-end pipeline runs that write to the vector store, using copies of the input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopmart import schemas
from hoopmart.jobs import store_runs
from hoopmart.models.configured import get_embedding_model
from hoopmart.queries.common import initialize_staging, working_copy
from hoopmart.schemas import ENTITY_KEY, VECTOR_CACHE, VECTOR_STORE
from hoopmart.sources.feed import DEFAULT_SEASON
from hoopmart.sources.inputs import read_input
from hoopmart.sources.tables import create_scratch_table
from hoopmart.sources.warehouse import scratch_warehouse

LAST_NIGHTLY_RUN = datetime(2026, 4, 15, 9)


def checked_embedding_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the queued records that meet the store's constraints; return every record's outcome."""
    store, cache = (
        working_copy(spark, data_dir, spec) for spec in (VECTOR_STORE, VECTOR_CACHE)
    )
    pending_df = read_input(spark, data_dir, schemas.PENDING_SUMMARIES)
    rejected_table = create_scratch_table(spark, schemas.REJECTED_RECORDS)
    model = get_embedding_model(spark)
    return store_runs.embed_valid_records(
        pending_df, store, cache, rejected_table, model
    ).records


def feed_to_vector_store(
    spark: SparkSession,
    data_dir: str,
    season: str = DEFAULT_SEASON,
    as_of: datetime = LAST_NIGHTLY_RUN,
) -> DataFrame:
    """Run the pipeline on the landed feed and return the vector store with each row's ``outcome``."""
    responses_df = read_input(spark, data_dir, schemas.FEED_RESPONSES)
    model = get_embedding_model(spark)
    with scratch_warehouse(spark) as warehouse:
        initialize_staging(warehouse, data_dir)
        for spec in (VECTOR_STORE, VECTOR_CACHE):
            warehouse.table(spec).replace(read_input(spark, data_dir, spec))
        _, upserted_df = store_runs.run_full_pipeline(
            warehouse, responses_df, season, model, as_of
        )
        store_df = warehouse.read(VECTOR_STORE).join(
            upserted_df, list(ENTITY_KEY), "left"
        )
    return store_df.fillna("kept", "outcome")
