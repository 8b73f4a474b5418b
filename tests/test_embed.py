"""Test that the embedding job avoids redundant model calls and recovers from model failures."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from hoopmart.jobs import answer, embed
from hoopmart.models.embedding import EmbeddingError, EmbeddingModel
from hoopmart.models.offline import (
    HASHING_MODEL,
    CreditLimitedModel,
    hashed_word_counts,
    quote_best_match,
)
from hoopmart.plans import vector_store
from hoopmart.queries import embeddings
from hoopmart.queries.common import read_inputs, working_copy
from hoopmart.schemas import (
    PENDING_SUMMARIES,
    VECTOR_CACHE,
    VECTOR_STORE,
    VECTOR_UPDATES,
)
from hoopmart.session import create_small_df
from hoopmart.sources.tables import create_scratch_table
from tests import made_up
from tests.compare import assert_same_rows, to_sorted_rows
from tests.made_up import BASE_TIMESTAMP


@pytest.fixture
def store(spark):
    return create_scratch_table(spark, VECTOR_STORE)


@pytest.fixture
def cache(spark):
    return create_scratch_table(spark, VECTOR_CACHE)


@pytest.fixture
def texts_sent(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def model(texts_sent):
    def embed_and_count(texts):
        texts_sent.add(len(texts))
        return hashed_word_counts(texts)

    return replace(HASHING_MODEL, embed=embed_and_count, workers=2, batch_size=10)


def records(spark, count: int, summary_expr: str = "concat('text ', id)"):
    columns = ["'team' as entity_type", "id as entity_id", "'Aces' as entity_name"]
    return spark.range(count).selectExpr(*columns, f"{summary_expr} as summary")


def test_embeds_only_changed_and_uncached_texts(spark, store, cache, model, texts_sent):
    embed.embed_records(records(spark, 4), store, cache, model, BASE_TIMESTAMP)
    changed_df = records(
        spark, 4, "array('text 0', 'text 0', 'other', 'other')[int(id)]"
    )
    counts = embed.embed_records(
        changed_df, store, cache, model, BASE_TIMESTAMP + timedelta(1)
    )
    assert counts.asDict() == {
        "total": 4,
        "changed": 3,
        "unchanged": 1,
        "cached": 1,
        "fresh": 2,
        "fresh_texts": 1,
        "model_calls": 1,
        "breaching": 0,
    }
    assert texts_sent.value == 5
    assert to_sorted_rows(store.read().selectExpr("day(embedded_at)")) == [
        (1,),
        (2,),
        (2,),
        (2,),
    ]

    versions_before = store.edition(), cache.edition()
    assert embed.embed_records(changed_df, store, cache, model).changed == 0
    assert (store.edition(), cache.edition()) == versions_before


def test_cache_is_keyed_by_model_id(spark, cache, model, texts_sent):
    for model_id in ("one", "two", "one"):
        embed.embed_with_cache(
            records(spark, 3), cache, replace(model, model_id=model_id)
        )
    assert texts_sent.value == 6


def test_failed_run_writes_only_to_cache(spark, store, cache, model, texts_sent):
    with pytest.raises(EmbeddingError, match="used up"):
        failing_model = replace(model, embed=CreditLimitedModel(model.embed, calls=2))
        embed.embed_records(records(spark, 100), store, cache, failing_model)
    assert not store.exists()
    assert cache.read().count() == texts_sent.value == 40

    assert embed.embed_records(records(spark, 100), store, cache, model).cached == 40
    assert texts_sent.value == 100
    stored_rows = store.read().collect()
    assert len(stored_rows) == 100
    assert all(
        row.embedding == hashed_word_counts([row.summary])[0].tolist()
        for row in stored_rows
    )


def test_vectors_are_saved_in_chunks(spark, cache, model):
    embedded_df = embed.embed_with_cache(
        records(spark, 60), cache, model, texts_per_save=20
    )
    assert cache.edition().number == 3
    assert embedded_df.filter("embedding is not null").count() == 60


def test_chunk_size_stays_bounded_with_many_chunks(spark):
    chunks = list(embed.split_into_chunks(records(spark, 5000).select("summary"), 20))
    sizes = [
        sum(pq.read_metadata(file).num_rows for file in chunk.inputFiles())
        for chunk in chunks
    ]
    assert (len(sizes), sum(sizes)) == (250, 5000) and max(sizes) <= 40


def test_refresh_rejects_mismatched_model(spark, store, cache):
    embed.embed_records(records(spark, 3), store, cache, HASHING_MODEL)
    other_model = replace(HASHING_MODEL, model_id="other")
    with pytest.raises(embed.ModelMismatchError, match="other"):
        embed.embed_records(records(spark, 4), store, cache, other_model)
    with pytest.raises(embed.ModelMismatchError, match="48"):
        embed.merge_vector_updates(
            store, made_up.make_input_df(spark, VECTOR_UPDATES, []), size=48
        )
    imported_store = create_scratch_table(spark, VECTOR_STORE).replace(store.read())
    embed.validate_store_model(imported_store, HASHING_MODEL)
    with pytest.raises(embed.ModelMismatchError, match="'size': 64"):
        embed.validate_store_model(imported_store, replace(HASHING_MODEL, size=48))


def test_records_exceeding_max_length_are_stored_and_counted(spark, store, cache):
    long_records_df = records(spark, 3, "repeat('x', 2000 + int(id))")
    assert (
        embed.embed_records(long_records_df, store, cache, HASHING_MODEL).breaching == 2
    )
    assert store.read().count() == 3


def test_store_can_migrate_to_higher_dimensional_model(spark, warehouse):
    store = warehouse.table(VECTOR_STORE)
    cache = warehouse.table(VECTOR_CACHE)
    large_model = EmbeddingModel(
        "large", partial(hashed_word_counts, size=3072), size=3072
    )
    question_df = create_small_df(
        spark, [(1, "Text 7?")], "question_id bigint, question string"
    )

    def get_best_hit() -> tuple:
        answers_df = answer.embed_and_answer(
            warehouse, question_df, large_model, quote_best_match, top_k=3
        ).answers
        return tuple(
            answers_df.select("hit_count", "best_id", "best_similarity").first()
        )

    embed.embed_records(records(spark, 20), store, cache, HASHING_MODEL)
    with pytest.raises(embed.ModelMismatchError):
        get_best_hit()
    embed.reembed_store(store, cache, large_model)
    assert get_best_hit() == (3, 7, 1.0)


def test_pruning_preserves_cache_hits_for_pending_records(spark, odd_tables):
    store_df, pending_df = read_inputs(
        spark, odd_tables, VECTOR_STORE, PENDING_SUMMARIES
    )
    cache = working_copy(spark, odd_tables, VECTOR_CACHE)
    full_cache_df = cache.read()
    pruned_cache_df = embed.prune_cache(cache, store_df, pending_df, HASHING_MODEL)
    assert 0 < pruned_cache_df.count() == cache.read().count() < full_cache_df.count()
    latest_df = vector_store.get_latest_records(pending_df)
    assert_same_rows(
        vector_store.with_cache_hit(latest_df, cache.read(), HASHING_MODEL),
        vector_store.with_cache_hit(latest_df, full_cache_df, HASHING_MODEL),
    )


def test_all_entities_are_new_when_store_is_missing(spark, tmp_path):
    pending_rows = [
        {"record_id": 1, "entity_type": "team", "entity_id": 1, "summary": "text"}
    ]
    made_up.write_tables(tmp_path, {PENDING_SUMMARIES: pending_rows})
    assert to_sorted_rows(
        embeddings.detect_changes(spark, str(tmp_path)).select("reason")
    ) == [("new",)]
