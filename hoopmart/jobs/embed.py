"""Refresh the vector store incrementally, making paid model calls only for uncached texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from hoopmart.functions.game_fields import timestamp_literal
from hoopmart.models.embedding import EmbeddingError, EmbeddingModel, embed_distinct
from hoopmart.operators.keys import top_n_per_key
from hoopmart.plans import vector_store
from hoopmart.plans.quality import build_validation_rules
from hoopmart.plans.summaries import build_entity_records
from hoopmart.schemas import (
    ENTITY_KEY,
    PLAYER_MART,
    TEAM_MART,
    VECTOR_CACHE,
    VECTOR_SIZE,
    VECTOR_STORE,
)
from hoopmart.session import (
    materialize,
    materialize_with_metrics,
    observe_metrics,
    new_scratch_path,
    unsorted_writes,
)
from hoopmart.sources.folders import Folder
from hoopmart.sources.tables import StoredTable
from hoopmart.sources.warehouse import Warehouse

CALLS_PER_WORKER_PER_CHECKPOINT = 200
QUOTA_SECONDS_PER_CHECKPOINT = 300


class ModelMismatchError(ValueError):
    """The stored vectors come from a different embedding model and are not comparable."""


@dataclass(frozen=True)
class StoreDiff:
    """The result of comparing records with the vector store.

    ``records`` includes a change ``reason`` column, and ``breaching`` is the number of changed
    records that violate a validation rule.
    """

    records: DataFrame
    breaching: int

    @property
    def changed(self) -> DataFrame:
        return self.records.filter("reason is not null")


def diff_against_store(records_df: DataFrame, store: StoredTable) -> StoreDiff:
    """Diff ``records_df`` against the current store, materializing so neither input is re-read."""
    rules = build_validation_rules(VECTOR_STORE)
    is_invalid = " or ".join(
        condition for column, _, condition in rules if column in records_df.columns
    )
    diff_df, get_metrics = observe_metrics(
        vector_store.with_change_reason(records_df, store.read()),
        breaching=f"count_if(reason is not null and ({is_invalid}))",
    )
    diff_df = materialize(diff_df)
    return StoreDiff(diff_df, get_metrics()["breaching"])


def refresh_embeddings(
    warehouse: Warehouse, model: EmbeddingModel, as_of: datetime | None = None
) -> Row:
    """Summarize both marts, upsert the changes into the vector store and return the counts."""
    records_df = build_entity_records(
        warehouse.read(TEAM_MART), warehouse.read(PLAYER_MART)
    )
    store = warehouse.table(VECTOR_STORE)
    cache = warehouse.table(VECTOR_CACHE)
    return embed_records(records_df, store, cache, model, as_of)


def embed_records(
    records: DataFrame | StoreDiff,
    store: StoredTable,
    cache: StoredTable,
    model: EmbeddingModel,
    as_of: datetime | None = None,
) -> Row:
    """Embed and upsert the ``records`` whose summary changed, and return the refresh counts.

    Rows are timestamped with ``as_of`` (default: now). The store is written once, at the end, and
    only if something changed. If the model fails partway, the vectors it already returned stay in
    the cache and the next run embeds only the rest. Changed records that violate a not-null or
    length constraint are still stored, and are counted as ``breaching``.

    Callers that also need the changed records can pass the result of :func:`diff_against_store`.
    """
    validate_store_model(store, model)
    diff = (
        records
        if isinstance(records, StoreDiff)
        else diff_against_store(records, store)
    )
    counts = vector_store.compute_refresh_counts(
        diff.records, cache.read(), model
    ).first()
    if counts.changed:
        embedded_df = embed_with_cache(diff.changed, cache, model, as_of)
        store.upsert(
            embedded_df.select(VECTOR_STORE.columns), properties=_model_metadata(model)
        )
    return Row(**counts.asDict(), breaching=diff.breaching)


def validate_store_model(store: StoredTable, model: EmbeddingModel) -> None:
    """Raise :class:`ModelMismatchError` unless ``model`` produced the store's vectors.

    The embed job records its model in the table properties. A store populated any other way can
    only be checked by vector size.
    """
    stored_metadata = store.edition().properties
    if not stored_metadata:
        sizes_df = store.read().selectExpr("array_size(embedding) as size")
        if not sizes_df.filter(f"size = {model.size}").isEmpty() or not (
            first_row := sizes_df.first()
        ):
            return
        stored_metadata = first_row.asDict()
    if stored_metadata != _model_metadata(model):
        raise ModelMismatchError(
            f"the store has {stored_metadata}, not {_model_metadata(model)}; run reembed-store"
        )


def embed_with_cache(
    records_df: DataFrame,
    cache: StoredTable,
    model: EmbeddingModel,
    as_of: datetime | None = None,
    texts_per_save: int | None = None,
) -> DataFrame:
    """Add ``embedding`` and ``embedded_at`` columns, embedding and caching uncached texts first.

    New vectors are checkpointed in chunks, so a killed application loses only the current chunk.
    """

    def append_to_cache(vectors_df: DataFrame) -> None:
        entries_df = vectors_df.withColumn("model_id", lit(model.model_id))
        cache.append(entries_df.select(VECTOR_CACHE.columns))

    cached_df = vector_store.get_cached_texts(cache.read(), model)
    uncached_df = (
        records_df.select("summary").distinct().join(cached_df, "summary", "left_anti")
    )
    texts_per_save = texts_per_save or _texts_per_checkpoint(
        uncached_df.sparkSession, model
    )
    for chunk_df in split_into_chunks(uncached_df, texts_per_save):
        try:
            append_to_cache(embed_distinct(chunk_df, model))
        except EmbeddingError as exc:
            append_to_cache(exc.embedded)
            raise
    embedded_df = vector_store.attach_vectors(records_df, cache.read(), model)
    return embedded_df.selectExpr("*", f"{timestamp_literal(as_of)} as embedded_at")


def split_into_chunks(texts_df: DataFrame, size: int) -> Iterator[DataFrame]:
    """Hash-partition distinct ``summary`` values into as many chunks of about ``size`` as needed.

    The chunks are written once, each to its own partition folder, so reading one scans no others.
    """
    spark = texts_df.sparkSession
    texts_df, metrics = materialize_with_metrics(texts_df, texts="count(1)")
    if not (num_chunks := math.ceil(metrics["texts"] / size)):
        return
    scratch_path = new_scratch_path(spark, "instalments")
    chunked_df = texts_df.selectExpr(
        "summary", f"pmod(xxhash64(summary), {num_chunks}) as instalment"
    )
    with unsorted_writes(spark):
        chunked_df.repartition("instalment").write.partitionBy("instalment").parquet(
            scratch_path
        )
    for partition_dir in Folder(spark, scratch_path).glob("instalment=*"):
        yield spark.read.schema(texts_df.schema).parquet(
            f"{scratch_path}/{partition_dir}"
        )


def reembed_store(
    store: StoredTable,
    cache: StoredTable,
    model: EmbeddingModel,
    as_of: datetime | None = None,
) -> None:
    """Atomically migrate the whole store to ``model``, keeping the latest row per entity.

    Until this has run, the refresh and answer jobs reject any model other than the store's.
    """
    latest_df = top_n_per_key(
        store.read(), ENTITY_KEY, "embedded_at desc, summary, entity_name"
    )
    records_df = materialize(latest_df.drop("embedding", "embedded_at"))
    store.replace(
        embed_with_cache(records_df, cache, model, as_of), _model_metadata(model)
    )


def merge_vector_updates(
    store: StoredTable, updates_df: DataFrame, size: int = VECTOR_SIZE
) -> None:
    """Upsert externally embedded records, skipping invalid ones."""
    if (stored_size := store.edition().properties.get("size", size)) != size:
        raise ModelMismatchError(
            f"the store has vectors of {stored_size} numbers, not of {size}"
        )
    store.upsert(vector_store.get_latest_valid_updates(updates_df, size))


def prune_cache(
    cache: StoredTable,
    store_df: DataFrame,
    pending_df: DataFrame,
    model: EmbeddingModel,
) -> DataFrame:
    """Prune the cache to the entries for ``model`` that are still referenced, and return them."""
    referenced_df = materialize(
        vector_store.get_referenced_cache_entries(
            cache.read(), store_df, pending_df, model
        )
    )
    cache.replace(
        referenced_df.withColumn("model_id", lit(model.model_id)).select(
            VECTOR_CACHE.columns
        )
    )
    return referenced_df


def _model_metadata(model: EmbeddingModel) -> dict:
    return {"model_id": model.model_id, "size": model.size}


def _texts_per_checkpoint(spark: SparkSession, model: EmbeddingModel) -> int:
    """Return a chunk size that takes a few minutes, given the worker count and the rate limit."""
    max_calls = CALLS_PER_WORKER_PER_CHECKPOINT * (
        model.workers or spark.sparkContext.defaultParallelism
    )
    if quota := model.quota:
        max_calls = min(
            max_calls,
            math.ceil(QUOTA_SECONDS_PER_CHECKPOINT * quota.calls / quota.seconds),
        )
    return max_calls * model.batch_size
