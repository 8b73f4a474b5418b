"""Tests for vector search, clustering and dimensionality reduction against brute-force NumPy."""

from collections import defaultdict

import numpy as np
import pytest

from hoopmart.functions.vectors import is_valid_nonzero_vector
from hoopmart.operators import exact_search
from hoopmart.operators.projection import Projection
from hoopmart.operators.vector_index import VectorIndex
from hoopmart.plans.retrieval import find_similar_entities
from hoopmart.queries import retrieval
from hoopmart.queries.common import read_inputs
from hoopmart.queries.common_sql import is_usable_vector_sql
from hoopmart.schemas import ENTITY_KEY, QUESTIONS, VECTOR_SIZE, VECTOR_STORE
from hoopmart.session import create_small_df
from tests.compare import assert_valid_clustering, assert_same_rows, run_duckdb


def directions(
    data_dir, key: str, table: str, order_by: str
) -> dict[tuple, np.ndarray]:
    rows = run_duckdb(
        data_dir,
        f"""select {key}, embedding from {table} where {is_usable_vector_sql("embedding")}
        qualify row_number() over (partition by {key} order by {order_by}) = 1""",
    ).to_pylist()
    vectors = [np.array(row.pop("embedding")) for row in rows]
    return {tuple(row.values()): v / np.linalg.norm(v) for row, v in zip(rows, vectors)}


def read_normalized_embeddings(data_dir) -> dict[tuple, np.ndarray]:
    key = "entity_type, entity_id"
    return directions(data_dir, key, "entity_embeddings", "embedded_at desc, embedding")


def assert_high_recall(hits: dict, queries: dict, get_candidates) -> None:
    """Assert recall@5 >= 0.9. ``hits`` maps each query to ``(hit_no, entity, similarity)`` rows."""
    in_top_k = []
    assert hits.keys() <= queries.keys()
    for query, vector in queries.items():
        exact_scores = {
            entity: vector @ candidate
            for entity, candidate in get_candidates(query).items()
        }
        top_scores = sorted(exact_scores.values(), reverse=True)[:5]
        query_hits = sorted(hits[query])
        assert [hit[0] for hit in query_hits] == list(range(1, len(top_scores) + 1))
        assert len({hit[1] for hit in query_hits}) == len(query_hits)
        assert [hit[2] for hit in query_hits] == sorted(
            (hit[2] for hit in query_hits), reverse=True
        )
        for _, entity, similarity in query_hits:
            assert similarity == pytest.approx(exact_scores[entity], abs=1e-9)
            in_top_k.append(similarity >= top_scores[-1] - 1e-6)
    assert sum(in_top_k) >= 0.9 * len(in_top_k)


def make_entities_df(spark, vectors: np.ndarray):
    rows = [
        ("player", entity_id, vector)
        for entity_id, vector in enumerate(vectors.tolist())
    ]
    return create_small_df(
        spark, rows, "entity_type string, entity_id bigint, embedding array<float>"
    )


def test_exact_search_is_independent_of_partitioning_and_batching(
    spark, odd_tables, settings, monkeypatch
):
    questions_df, store_df = read_inputs(spark, odd_tables, QUESTIONS, VECTOR_STORE)
    is_valid = is_valid_nonzero_vector("embedding", VECTOR_SIZE)
    queries_df = questions_df.filter(f"{is_valid} and top_k > 0").drop(
        "question", "asked_at"
    )
    corpus_df = store_df.filter(is_valid)
    tiebreakers = [*ENTITY_KEY, "summary", "entity_name"]
    expected_rows = exact_search.find_top_k_rows(
        queries_df, corpus_df, tiebreakers
    ).toArrow()
    expected_entities = exact_search.find_top_k_entities(
        queries_df, corpus_df, *ENTITY_KEY
    ).toArrow()
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    monkeypatch.setattr(exact_search, "SHALLOW_TOP_K", 3)
    assert_same_rows(
        exact_search.find_top_k_rows(queries_df, corpus_df.repartition(3), tiebreakers),
        expected_rows,
    )
    assert_same_rows(
        exact_search.find_top_k_rows(queries_df, corpus_df, tiebreakers, block_size=5),
        expected_rows,
    )
    blockwise_df = exact_search.find_top_k_entities(
        queries_df, corpus_df, *ENTITY_KEY, block_size=5
    )
    assert_same_rows(blockwise_df, expected_entities)


def test_approx_top_k_has_high_recall(spark, any_tables):
    hits = defaultdict(list)
    for row in retrieval.approx_top_k(spark, str(any_tables)).collect():
        entity = (row.entity_type, row.entity_id)
        hits[row.question_id,].append((row.hit_no, entity, row.similarity))
    embeddings = read_normalized_embeddings(any_tables)
    question_vectors = directions(any_tables, "question_id", "questions", "asked_at")
    assert_high_recall(hits, question_vectors, lambda _: embeddings)


def test_similar_entities_has_high_recall(spark, any_tables):
    hits = defaultdict(list)
    for row in retrieval.similar_entities(spark, str(any_tables)).collect():
        neighbour = (row.entity_type, row.neighbour_id)
        hits[row.entity_type, row.entity_id].append(
            (row.hit_no, neighbour, row.similarity)
        )
    embeddings = read_normalized_embeddings(any_tables)

    def get_same_type_candidates(entity):
        return {
            key: v
            for key, v in embeddings.items()
            if key[0] == entity[0] and key != entity
        }

    assert hits.keys() <= embeddings.keys()
    for query_type in {entity_type for entity_type, _ in embeddings}:
        queries = {
            key: vector for key, vector in embeddings.items() if key[0] == query_type
        }
        assert_high_recall(
            {key: hits[key] for key in queries}, queries, get_same_type_candidates
        )


def test_recall_is_high_on_unclustered_vectors_with_many_duplicates(spark, tmp_path):
    vectors = (
        np.random.default_rng(0).normal(size=(900, 24)).astype(np.float32).astype(float)
    )
    vectors[:300] = vectors[0]
    hits = defaultdict(list)
    for row in find_similar_entities(
        make_entities_df(spark, vectors), str(tmp_path)
    ).collect():
        hits[row.entity_id].append((row.hit_no, row.neighbour_id, row.similarity))
    unit_vectors = dict(
        enumerate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    assert_high_recall(
        hits,
        unit_vectors,
        lambda query_id: {i: v for i, v in unit_vectors.items() if i != query_id},
    )
    index = VectorIndex(spark, str(tmp_path))
    assert (index.entities.count(), index.vectors.count()) == (900, 601)


def test_index_probes_few_cells_on_clustered_vectors_and_supports_cell_splitting(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(60, 16)), 40, axis=0) + rng.normal(
        0, 0.1, (2400, 16)
    )
    entities_df = make_entities_df(spark, vectors)
    VectorIndex.build(entities_df, str(tmp_path), usual_hits=5)
    index = VectorIndex(spark, str(tmp_path))
    assert index.probes.first().cells < index.centres[-1].count() / 10
    queries_df = entities_df.filter("entity_id < 200")
    expected_df = index.search(queries_df, ["entity_id"], 5)
    assert_same_rows(
        index.search(queries_df, ["entity_id"], 5, group_rows=15), expected_df
    )
    assert (
        index.search(queries_df.filter("entity_id < 2"), ["entity_id"], 700).count()
        == 1400
    )


def test_cluster_vectors_returns_valid_clustering(spark, any_tables):
    embeddings = read_normalized_embeddings(any_tables)
    rows = retrieval.cluster_vectors(spark, str(any_tables)).collect()
    assert sorted((row.entity_type, row.entity_id) for row in rows) == sorted(
        embeddings
    )
    labels = [row.cluster_id for row in rows]
    assert set(labels) <= set(range(16))
    assert all(row.cluster_size == labels.count(row.cluster_id) for row in rows)
    points = [embeddings[row.entity_type, row.entity_id] for row in rows]
    assert_valid_clustering(
        points, labels, [row.distance for row in rows], spread_left=0.7
    )


def test_reduce_vectors_maximizes_explained_variance(spark, any_tables):
    embeddings = read_normalized_embeddings(any_tables)
    rows = retrieval.reduce_vectors(spark, str(any_tables)).collect()
    assert sorted((row.entity_type, row.entity_id) for row in rows) == sorted(
        embeddings
    )
    if rows:
        points = np.array([embeddings[row.entity_type, row.entity_id] for row in rows])
        centred = points - points.mean(0)
        reduced = np.array([row.reduced for row in rows])
        squared_norms = np.square(reduced).sum(1)
        assert reduced.shape[1] == 16
        assert squared_norms + [row.residual for row in rows] == pytest.approx(
            np.square(centred).sum(1)
        )
        assert squared_norms.sum() == pytest.approx(
            np.square(np.linalg.svdvals(centred)[:16]).sum()
        )
        assert len(np.unique(reduced, axis=0)) <= len(np.unique(points, axis=0))


def test_projection_output_is_unchanged_after_save_and_load(spark, tmp_path):
    entities_df = make_entities_df(spark, np.random.default_rng(0).normal(size=(50, 8)))
    fitted = Projection.learn(entities_df, "embedding", size=8, kept=3)
    fitted.save(spark, str(tmp_path / "saved"))
    loaded = Projection.load(spark, str(tmp_path / "saved"))
    assert_same_rows(
        loaded.apply(entities_df, "embedding"), fitted.apply(entities_df, "embedding")
    )
