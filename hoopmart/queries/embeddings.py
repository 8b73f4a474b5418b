"""Queries for summaries, change detection, the vector cache and the vector store jobs."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopmart.jobs import embed
from hoopmart.models.configured import get_embedding_model
from hoopmart.models.embedding import EmbeddingError, embed_column, embed_distinct
from hoopmart.models.offline import (
    HASHING_MODEL,
    RateLimitedOnceModel,
    CreditLimitedModel,
    VirtualClock,
)
from hoopmart.models.quota import Quota
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.keys import union_all
from hoopmart.plans import summaries, vector_store
from hoopmart.plans.marts import (
    MART_MODELS,
    PLAYER_SEASONS,
    TEAM_SEASONS,
    MartModel,
    build_mart,
    mart_figures,
)
from hoopmart.plans.staging import stage_logs
from hoopmart.queries.common import (
    PREVIOUS_RUN_TIMES,
    filter_loaded_before,
    build_mart_from_input,
    player_logs,
    read_inputs,
    working_copy,
)
from hoopmart.schemas import (
    ENTITY_KEY,
    PENDING_SUMMARIES,
    PLAYER_MART,
    QUESTIONS,
    TEAM_MART,
    VECTOR_CACHE,
    VECTOR_SIZE,
    VECTOR_STORE,
    VECTOR_UPDATES,
)
from hoopmart.session import run_in_parallel
from hoopmart.sources.inputs import read_input
from hoopmart.sources.tables import StoredTable
from hoopmart.sources.tables import create_scratch_table
from hoopmart.sources.warehouse import Warehouse, scratch_warehouse

SEASON_END = datetime(2026, 4, 15)
_RECORD_COLUMNS = (*ENTITY_KEY, "entity_name", "summary")


def team_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text summary for each team and season."""
    with_summary = summaries.with_team_summary(
        build_mart_from_input(spark, data_dir, TEAM_SEASONS)
    )
    return with_summary.select(*TEAM_MART.key, "summary")


def player_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text summary for each player and team."""
    player_stats = mart_figures(player_logs(spark, data_dir), PLAYER_SEASONS)
    return summaries.with_player_summary(player_stats).select(
        *PLAYER_MART.key, "summary"
    )


def entity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus to embed: one name and summary per team and per player."""
    player_stats = mart_figures(player_logs(spark, data_dir), PLAYER_SEASONS)
    return summaries.build_entity_records(
        build_mart_from_input(spark, data_dir, TEAM_SEASONS), player_stats
    )


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending entities that are missing from the store or have a different summary."""
    changed = vector_store.get_changed_records(
        _read_pending_records(spark, data_dir), _read_store(spark, data_dir)
    )
    return changed.select(*_RECORD_COLUMNS, "record_id", "reason")


def attach_cached_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed entities with their cached vectors, where available."""
    changed = detect_changes(spark, data_dir).select(*_RECORD_COLUMNS)
    return vector_store.with_cache_hit(
        changed, _read_cache(spark, data_dir), get_embedding_model(spark)
    )


def refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of embedding the pending records without calling the model."""
    with_reason = vector_store.with_change_reason(
        _read_pending_records(spark, data_dir), _read_store(spark, data_dir)
    )
    return vector_store.compute_refresh_counts(
        with_reason, _read_cache(spark, data_dir), get_embedding_model(spark)
    )


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding of every pending record."""
    pending = read_input(spark, data_dir, PENDING_SUMMARIES)
    return embed_column(pending, "summary", get_embedding_model(spark)).select(
        "record_id", "embedding"
    )


def embed_with_quota(
    spark: SparkSession, data_dir: str, quota: Quota = Quota()
) -> DataFrame:
    """Simulate embedding pending records under a quota, with a rate-limited stub and virtual clock.

    Returns each distinct text with its batch and the times at which that batch would be sent.
    """
    model = replace(
        HASHING_MODEL,
        embed=RateLimitedOnceModel(HASHING_MODEL.embed),
        quota=quota,
        clock=VirtualClock(),
        workers=spark.sparkContext.defaultParallelism,
    )
    return embed_distinct(read_input(spark, data_dir, PENDING_SUMMARIES), model)


def embedding_update_violations(
    spark: SparkSession, data_dir: str, size: int = VECTOR_SIZE
) -> DataFrame:
    """Return the schema violations that keep pending vector updates out of the store."""
    return vector_store.find_update_violations(
        read_input(spark, data_dir, VECTOR_UPDATES), size
    )


def upsert_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid pending updates into the vector store and return its contents."""
    store = working_copy(spark, data_dir, VECTOR_STORE)
    embed.merge_vector_updates(store, read_input(spark, data_dir, VECTOR_UPDATES))
    return store.read()


def store_model_check(
    spark: SparkSession,
    data_dir: str,
    model_id: str = "embed-v2",
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Record the store's embedding model and count each table's vectors by compatibility status.

    Once the model is recorded, refreshing or querying the store with another model fails fast.
    """
    store_df, cache, questions = read_inputs(
        spark, data_dir, VECTOR_STORE, VECTOR_CACHE, QUESTIONS
    )
    store = create_scratch_table(spark, VECTOR_STORE).replace(
        store_df, {"model_id": model_id, "size": size}
    )
    properties = store.edition().properties
    model_id_col = lit(properties["model_id"]).alias("model_id")
    tables = {
        VECTOR_STORE.name: store.read().select(model_id_col, "embedding"),
        VECTOR_CACHE.name: cache.select("model_id", "embedding"),
        QUESTIONS.name: questions.select(model_id_col, "embedding"),
    }
    labeled_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    return vector_store.check_model_compatibility(union_all(labeled_dfs), **properties)


def prune_embedding_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the vector cache and return the retained entries with their reference counts."""
    store, pending = read_inputs(spark, data_dir, VECTOR_STORE, PENDING_SUMMARIES)
    cache = working_copy(spark, data_dir, VECTOR_CACHE)
    return embed.prune_cache(cache, store, pending, get_embedding_model(spark))


def refresh_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the embed job at mid-season and at season end, and return the vector store."""

    def rebuild_mart(
        warehouse: Warehouse, cutoff: datetime | None, model: MartModel
    ) -> None:
        raw = filter_loaded_before(
            read_input(spark, data_dir, model.staging.raw), cutoff
        )
        warehouse.table(model.table).replace(
            build_mart(stage_logs(raw, model.staging), model)
        )

    with scratch_warehouse(spark) as warehouse:
        warehouse.table(VECTOR_STORE).replace(_read_store(spark, data_dir))
        warehouse.table(VECTOR_CACHE).replace(_read_cache(spark, data_dir))
        for cutoff in (PREVIOUS_RUN_TIMES[-1], None):
            run_in_parallel(
                spark, partial(rebuild_mart, warehouse, cutoff), MART_MODELS
            )
            embed.refresh_embeddings(
                warehouse, get_embedding_model(spark), as_of=cutoff or SEASON_END
            )
        return warehouse.read(VECTOR_STORE)


def resume_embedding_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: the model fails after one call per worker, then a second run completes.

    Returns the stored row of each changed entity, and whether its vector was initially cached.
    """
    model = get_embedding_model(spark)
    records = _read_pending_records(spark, data_dir).filter("entity_name is not null")
    store, cache = _copy_store_and_cache(spark, data_dir)
    changed = vector_store.get_changed_records(records, store.read())
    cached_texts = vector_store.get_cached_texts(cache.read(), model).selectExpr(
        "*", "true as hit"
    )

    with suppress(EmbeddingError):
        failing_model = replace(
            model, embed=CreditLimitedModel(model.embed, calls=1), batch_size=10
        )
        embed.embed_records(records, store, cache, failing_model)
    embed.embed_records(records, store, cache, model)

    upserted = store.read().join(changed, list(ENTITY_KEY), "left_semi")
    with_hit_flag = lookup_join(upserted, cached_texts, ["summary"])
    return with_hit_flag.selectExpr(
        *_RECORD_COLUMNS, "embedding", "hit is not null as from_cache"
    )


def reembed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed every entity's summary with the configured model and return the vector store."""
    store, cache = _copy_store_and_cache(spark, data_dir)
    embed.reembed_store(store, cache, get_embedding_model(spark), as_of=SEASON_END)
    return store.read()


def _copy_store_and_cache(spark: SparkSession, data_dir: str) -> list[StoredTable]:
    return run_in_parallel(
        spark, partial(working_copy, spark, data_dir), [VECTOR_STORE, VECTOR_CACHE]
    )


def _read_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_store.get_latest_records(
        read_input(spark, data_dir, PENDING_SUMMARIES)
    )


def _read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, VECTOR_STORE, missing_ok=True)


def _read_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, VECTOR_CACHE, missing_ok=True)
