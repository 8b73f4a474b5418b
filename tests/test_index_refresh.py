"""Test that an index refresh includes all current vectors and rewrites only affected files."""

from collections import defaultdict

import numpy as np
import pytest

from hoopmart.operators.vector_index import VectorIndex
from hoopmart.queries import retrieval
from hoopmart.queries.embeddings_sql import LATEST_VALID_UPDATES
from hoopmart.session import create_small_df
from hoopmart.sources.tables import StoredTable
from tests.compare import assert_same_rows, run_duckdb, to_sorted_rows
from tests.test_vector_search import (
    assert_high_recall,
    directions,
    make_entities_df,
    read_normalized_embeddings,
)

EMBEDDINGS_SCHEMA = "entity_type string, entity_id bigint, embedding array<float>"


def make_updates_df(spark, vectors: dict):
    return create_small_df(
        spark, [("player", *item) for item in vectors.items()], EMBEDDINGS_SCHEMA
    )


def test_refreshed_index_search_has_high_recall(spark, any_tables, tmp_path):
    initial = read_normalized_embeddings(any_tables)
    current = dict(initial)
    outcomes = defaultdict(lambda: "kept")
    for update in run_duckdb(any_tables, LATEST_VALID_UPDATES).to_pylist():
        entity, vector = (update["entity_type"], update["entity_id"]), np.array(
            update["embedding"]
        )
        outcomes[entity] = "updated" if entity in initial else "inserted"
        current.pop(entity, None)
        if vector.any():
            current[entity] = vector / np.linalg.norm(vector)

    hits = defaultdict(list)
    for row in retrieval.refresh_index(
        spark, str(any_tables), save_to=str(tmp_path)
    ).collect():
        entity = (row.entity_type, row.entity_id)
        assert row.outcome == outcomes[entity]
        hits[row.question_id,].append((row.hit_no, entity, row.similarity))
    questions = directions(any_tables, "question_id", "questions", "asked_at")
    assert_high_recall(hits, questions, lambda _: current)
    indexed_df = VectorIndex(spark, str(tmp_path)).entities.select(
        "entity_type", "entity_id"
    )
    assert to_sorted_rows(indexed_df) == sorted(current)

    recalled_by_outcome = defaultdict(list)
    for question, vector in questions.items():
        exact = {entity: vector @ embedding for entity, embedding in current.items()}
        threshold = sorted(exact.values())[-5:][0]
        retrieved = {entity for _, entity, _ in hits[question]}
        for entity in (
            entity
            for entity, similarity in exact.items()
            if similarity > threshold + 1e-6
        ):
            recalled_by_outcome[outcomes[entity]].append(entity in retrieved)
    assert all(np.mean(recalled) >= 0.9 for recalled in recalled_by_outcome.values())


def test_refresh_is_atomic_idempotent_and_rewrites_only_affected_files(
    spark, tmp_path, settings, monkeypatch
):
    path = str(tmp_path)
    vectors = np.random.default_rng(0).normal(size=(300, 8))
    entities_df = make_entities_df(spark, vectors)
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    initial_index = VectorIndex.build(entities_df, path, usual_hits=3)
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1m")
    shared_vector = vectors[7].tolist()
    updates_df = make_updates_df(
        spark, {1: shared_vector, 1000: shared_vector, 2000: None}
    )

    for invalid_vector in ([1.0] * 7, [0.0] * 8, [float("nan")] * 8, [None] * 8):
        with pytest.raises(ValueError, match="1 vectors are not 8"):
            VectorIndex.refresh(
                make_updates_df(spark, {1: shared_vector, 2: invalid_vector}), path
            )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_publish", lambda *_: 1 / 0)
        VectorIndex.refresh(updates_df, path)
    index_after_failure = VectorIndex(spark, path)
    assert_same_rows(index_after_failure.entities, initial_index.entities)
    assert_same_rows(index_after_failure.centres[-1], initial_index.centres[-1])

    def list_files(index: VectorIndex) -> set:
        return set(to_sorted_rows(index.entities.selectExpr("input_file_name()")))

    refreshed_index = VectorIndex.refresh(updates_df, path)
    assert (
        len(list_files(initial_index)) > 2
        and len(list_files(initial_index) - list_files(refreshed_index)) == 1
    )
    assert_same_rows(
        refreshed_index.centres[0].drop("size"), initial_index.centres[0].drop("size")
    )
    hits_df = refreshed_index.search(
        entities_df.filter("entity_id = 7"), ["entity_id"], 3
    )
    assert to_sorted_rows(hits_df.select("hit_no", "hit_id")) == [
        (1, 1),
        (2, 7),
        (3, 1000),
    ]

    paths_before = set(tmp_path.rglob("*"))
    VectorIndex.refresh(updates_df, path)
    assert set(tmp_path.rglob("*")) == paths_before


def test_search_returns_all_hits_after_emptying_cells_and_adding_scope(spark, tmp_path):
    path = str(tmp_path)
    vectors = np.random.default_rng(0).normal(size=(200, 8))
    entities_df = make_entities_df(spark, vectors)
    VectorIndex.build(entities_df.selectExpr("*", "'old' as scope"), path, usual_hits=5)
    # Keep six entities, move twenty to a scope with no centroids yet, and delete the rest.
    updates_df = entities_df.filter("entity_id >= 6").selectExpr(
        "entity_type",
        "entity_id",
        "if(entity_id < 26, embedding, null) as embedding",
        "'new' as scope",
    )
    index = VectorIndex.refresh(updates_df, path)
    for centroids_df in index.centres:
        assert to_sorted_rows(centroids_df.groupBy("scope").sum("size")) == [
            ("new", 20),
            ("old", 6),
        ]
    queries_df = entities_df.selectExpr(
        "*", "if(entity_id < 100, 'old', 'new') as scope"
    )
    hits = index.search(queries_df, ["entity_id"], 5).collect()
    assert len(hits) == 5 * len(vectors)
    assert all(
        row.hit_id in (range(6) if row.entity_id < 100 else range(6, 26))
        for row in hits
    )
