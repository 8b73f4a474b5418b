"""Incremental vector store updates: change detection, cache lookups and validation.

Texts are compared exactly, so differences in case, whitespace or Unicode form are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from hoopmart.functions.vectors import (
    all_finite,
    is_valid_vector,
    is_valid_nonzero_vector,
    parse_vector,
    unit_vector,
)
from hoopmart.models.embedding import EmbeddingModel
from hoopmart.operators.joins import hot_keys, lookup_join
from hoopmart.operators.keys import aggregate, top_n_per_key, explode_structs
from hoopmart.schemas import ENTITY_KEY, VECTOR_SIZE, VECTOR_STORE, VECTOR_UPDATES
from hoopmart.session import materialize


def get_latest_records(pending: DataFrame) -> DataFrame:
    """Return the latest pending record for each entity."""
    return top_n_per_key(pending, ENTITY_KEY, "record_id desc")


def with_change_reason(records: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``reason``: ``new``, ``changed``, or null if the store has this summary for the entity.

    Stored vectors are not read, and duplicate stored rows are collapsed before the shuffle.
    """
    entity_key = list(ENTITY_KEY)
    summary_key = [*ENTITY_KEY, "summary"]
    stored_texts = store.select(summary_key).distinct().selectExpr("*", "true as _same")
    stored_keys = store.select(entity_key).distinct().selectExpr("*", "true as _known")
    reason = "case when _known is null then 'new' when _same is null then 'changed' end"
    joined = records.join(stored_keys, entity_key, "left").join(
        stored_texts, summary_key, "left"
    )
    return joined.selectExpr(*records.columns, f"{reason} as reason")


def get_changed_records(records: DataFrame, store: DataFrame) -> DataFrame:
    """Return records that are new or whose summary differs from the store, with ``reason``."""
    return with_change_reason(records, store).filter("reason is not null")


def get_cached_texts(cache: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Return each distinct ``summary`` that has a valid cached vector for ``model``."""
    return _get_valid_cache_entries(cache, model).select("summary").distinct()


def get_cached_vectors(cache: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Return each text from :func:`get_cached_texts` with its ``embedding``."""
    return top_n_per_key(_get_valid_cache_entries(cache, model), ["summary"], "summary")


def _get_valid_cache_entries(cache: DataFrame, model: EmbeddingModel) -> DataFrame:
    model_entries = cache.filter(col("model_id") == model.model_id)
    return model_entries.filter(is_valid_vector("embedding", model.size)).select(
        "summary", "embedding"
    )


def attach_vectors(
    records: DataFrame, cache: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Add the cached ``embedding`` for each record's summary, or null on a cache miss.

    The vectors are already partitioned by text, so a plain join does not shuffle them again.
    The skew-aware lookup join is used only when a text has too many records for one task.
    """
    texts = records.select("summary").distinct()
    vectors = get_cached_vectors(cache, model).join(texts, "summary", "left_semi")
    if hot_keys(records, ["summary"]) is not None:
        return lookup_join(records, vectors, ["summary"])
    return records.join(vectors, "summary", "left").select(
        *records.columns, "embedding"
    )


def with_cache_hit(
    records: DataFrame, cache: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Add a ``cache_hit`` flag and the cached ``embedding``, which is null on a miss."""
    with_vectors = attach_vectors(materialize(records), cache, model)
    return with_vectors.selectExpr(
        *records.columns, "embedding is not null as cache_hit", "embedding"
    )


def compute_refresh_counts(
    records: DataFrame, cache: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Return one row of embedding workload counts from the output of :func:`with_change_reason`."""
    text_counts = aggregate(
        records, ["summary"], records="count(1)", needed="count(reason)"
    )
    cache_hits = get_cached_texts(cache, model).selectExpr("*", "true as hit")
    uncached_count_expr = "count_if(needed > 0 and hit is null)"
    return aggregate(
        text_counts.join(cache_hits, "summary", "left"),
        [],
        total="coalesce(sum(records), 0)",
        changed="coalesce(sum(needed), 0)",
        unchanged="coalesce(sum(records - needed), 0)",
        cached="coalesce(sum(if(hit, needed, 0)), 0)",
        fresh="coalesce(sum(if(hit, 0, needed)), 0)",
        fresh_texts=uncached_count_expr,
        model_calls=f"({uncached_count_expr} + {model.batch_size - 1}) div {model.batch_size}",
    )


def get_referenced_cache_entries(
    cache: DataFrame, store: DataFrame, pending: DataFrame, model: EmbeddingModel
) -> DataFrame:
    """Return the model's cache entry for each stored or pending text, with reference counts."""
    references = store.selectExpr("summary", "true as stored").unionByName(
        get_latest_records(pending).selectExpr("summary", "false as stored")
    )
    reference_counts = aggregate(
        references,
        ["summary"],
        stored_rows="count_if(stored)",
        pending_records="count_if(not stored)",
    )
    return get_cached_vectors(cache, model).join(reference_counts, "summary")


def validate_updates(updates: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Add the parsed ``embedding`` and a ``breaches`` array of vector store schema violations."""

    def violation_expr(
        condition: str, column: str, rule: str, found_size: str = "null"
    ) -> str:
        fields = f"'{column}' as column_name, '{rule}' as rule, bigint({found_size}) as found_size"
        return f"if({condition}, struct({fields}), null)"

    is_well_formed = all_finite("embedding")
    has_wrong_size = f"{is_well_formed} and size(embedding) != {size}"
    checks = [
        violation_expr(
            f"vector_text is not null and not {is_well_formed}",
            "vector_text",
            "vector_format",
        ),
        violation_expr(has_wrong_size, "vector_text", "vector_size", "size(embedding)"),
    ]
    for field in VECTOR_UPDATES.fields:
        if field.required:
            checks.append(
                violation_expr(f"{field.name} is null", field.name, "required")
            )
        if field.width:
            length = f"length({field.name})"
            checks.append(
                violation_expr(f"{length} > {field.width}", field.name, "width", length)
            )
    parsed = updates.selectExpr("*", f"{parse_vector('vector_text')} as embedding")
    return parsed.selectExpr(
        "*", f"array_compact(array({', '.join(checks)})) as breaches"
    )


def find_update_violations(updates: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return one row per pending update, column and violated rule."""
    return explode_structs(
        validate_updates(updates, size), "breaches", "update_id"
    ).distinct()


def get_latest_valid_updates(updates: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return the latest valid update for each entity, in the vector store schema."""
    # Avoid a filter: predicate pushdown would repeat the vector parsing for every rule.
    row_if_valid = f"if(size(breaches) = 0, array(struct({', '.join(VECTOR_STORE.columns)})), null)"
    valid = validate_updates(updates, size).selectExpr(
        "update_id", f"inline({row_if_valid})"
    )
    return top_n_per_key(valid, ENTITY_KEY, "embedded_at desc, update_id desc").drop(
        "update_id"
    )


def get_latest_vectors(store: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return the latest valid, nonzero ``embedding`` for each entity."""
    valid = store.filter(is_valid_nonzero_vector("embedding", size))
    latest = top_n_per_key(valid, ENTITY_KEY, "embedded_at desc, embedding")
    return latest.select(*ENTITY_KEY, "embedding")


def get_latest_unit_vectors(store: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Return each entity's latest valid, nonzero vector, L2-normalized, as ``direction``."""
    direction_expr = f"{unit_vector('embedding')} as direction"
    return get_latest_vectors(store, size).selectExpr(*ENTITY_KEY, direction_expr)


def check_model_compatibility(
    vectors: DataFrame, model_id: str, size: int
) -> DataFrame:
    """Count vectors by table, model and size, with a ``status`` for model compatibility."""
    with_size = vectors.selectExpr("*", "bigint(array_size(embedding)) as vector_size")
    status = (
        when(isnull("vector_size"), "no_vector")
        .when(~col("model_id").eqNullSafe(model_id), "wrong_model")
        .when(col("vector_size") != size, "wrong_size")
        .otherwise("ok")
    )
    counts = aggregate(
        with_size, ["table_name", "model_id", "vector_size"], row_count="count(1)"
    )
    return counts.withColumn("status", status)
