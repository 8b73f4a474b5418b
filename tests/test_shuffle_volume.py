"""Tests for how much game log data each job shuffles and sorts. All test data is synthetic."""

import random
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from hoopmart.models.offline import HASHING_MODEL
from hoopmart.operators import joins, sieve
from hoopmart.operators.keys import top_n_per_key
from hoopmart.operators.ridge import solve_ridge
from hoopmart.plans.staging import PLAYER_LOGS, deduplicate_logs
from hoopmart.plans.vector_store import attach_vectors
from hoopmart.queries import (
    embeddings,
    ingest,
    marts,
    quality,
    retrieval,
    staging,
    store_runs,
)
from hoopmart.schemas import FEED_RESPONSES, RAW_PLAYER_LOGS, RAW_TEAM_LOGS, TableSpec
from hoopmart.session import create_small_df
from hoopmart.sources.tables import create_scratch_table
from tests import made_up
from tests.compare import assert_same_rows

ROW_COUNT = 20_000
# Shuffle budget per row: enough for a few copies of the key, but not for the stat columns.
BYTES_PER_ROW = 50
NOTES = TableSpec("marts", "notes", "Made up for the tests", key=("id",), part="id % 3")


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="module")
def long_logs(tmp_path_factory):
    """Write a season of logs with a few corrections, a next-season game and a feed-only game."""
    rng = random.Random(0)
    stat_fields = RAW_PLAYER_LOGS.fields[RAW_PLAYER_LOGS.columns.index("min") :]

    def make_log(n: int) -> dict:
        stats = {
            f.name: rng.random() if f.type == "double" else rng.randrange(40)
            for f in stat_fields
        }
        game_date = "2024-11-01" if n < ROW_COUNT - 20 else "2025-10-25"
        return made_up.make_player_log(f"g{n // 20}", n % 20, game_date, **stats)

    later_load = {"loaded_at": made_up.BASE_TIMESTAMP + timedelta(days=1)}
    feed_logs = [made_up.make_player_log("new", 1, "2025-11-01")]
    tables = dict.fromkeys(made_up.odd_tables(), []) | {
        RAW_PLAYER_LOGS: [
            *map(make_log, range(ROW_COUNT)),
            *(make_log(n) | later_load for n in range(100)),
        ],
        RAW_TEAM_LOGS: [made_up.make_team_log("g0", 1)],
        FEED_RESPONSES: [made_up.make_response(1, RAW_PLAYER_LOGS, feed_logs)],
    }
    return str(made_up.write_tables(tmp_path_factory.mktemp("long_logs"), tables))


@contextmanager
def measured(spark):
    """Yield a counter that is filled on exit with the metrics of the stages run in the block.

    The keys are ``rows`` and ``bytes`` (shuffle write), ``read`` (input rows) and ``memory``
    (peak execution memory).
    """
    sc, metrics = spark.sparkContext, Counter()

    def run_marker_stage() -> int:
        rdd = spark.range(1, numPartitions=1)._jdf.javaRDD()
        job = rdd.countAsync()
        job.get()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sc.statusTracker().getJobInfo(job.jobIds()[0]).stageIds[0]

    first_stage_id = run_marker_stage()
    yield metrics
    for stage_id in filter(
        sc.statusTracker().getStageInfo, range(first_stage_id, run_marker_stage())
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["rows"] += stage.shuffleWriteRecords()
        metrics["bytes"] += stage.shuffleWriteBytes()
        metrics["read"] += stage.inputRecords()
        metrics["memory"] += stage.peakExecutionMemory()


def make_notes_df(spark, start: int, end: int, version: int):
    text_expr = f"sha2(string(id * 10 + {version}), 512) as text"
    return spark.range(start, end).selectExpr("id", f"{version}L as version", text_expr)


def make_cache_df(spark, num_texts: int):
    embedding_expr = f"transform(sequence(1, {HASHING_MODEL.size}), n -> float(hash(id, n))) as embedding"
    model_id_expr = f"'{HASHING_MODEL.model_id}' as model_id"
    return spark.range(num_texts).selectExpr(
        "string(id) as summary", model_id_expr, embedding_expr
    )


def test_ridge_iterations_do_not_reshuffle_terms(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2000, 40)) * (rng.random((2000, 40)) < 0.25)
    targets = rng.normal(size=2000)
    terms = [(int(i), int(j), weights[i, j]) for i, j in zip(*weights.nonzero())]
    with measured(spark) as metrics:
        solution_df = solve_ridge(
            create_small_df(
                spark, terms, "equation bigint, unknown bigint, weight double"
            ),
            create_small_df(
                spark, enumerate(targets), "equation bigint, target double"
            ),
            penalty=10,
            tolerance=1e-4,
        )
    expected = np.linalg.solve(
        weights.T @ weights + 10 * np.eye(40), weights.T @ targets
    )
    assert [row.value for row in sorted(solution_df.collect())] == pytest.approx(
        expected, abs=1e-4
    )
    assert 0 < metrics["rows"] < 2 * len(terms)


@pytest.mark.parametrize(
    "words", [1, sieve.SIEVE_WORDS], ids=["a full sieve", "a roomy sieve"]
)
def test_deduplication_is_independent_of_prefilter_size(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    key_exprs = [
        "string(nullif(id % 900 div 9, 0)) as game_id",
        "nullif(id % 9, 0) as player_id",
    ]
    raw_df = spark.range(950).selectExpr(
        *key_exprs, "timestamp_seconds(id) as loaded_at"
    )
    raw_df = raw_df.unionByName(raw_df.filter("game_id in ('3', '50')"))
    expected_df = top_n_per_key(raw_df, PLAYER_LOGS.table.key, "loaded_at desc")
    assert_same_rows(deduplicate_logs(raw_df, PLAYER_LOGS), expected_df)


def test_partitioned_write_does_not_sort(spark):
    notes_df = make_notes_df(spark, 0, ROW_COUNT, 1)
    with measured(spark) as metrics:
        table = create_scratch_table(spark, NOTES).replace(notes_df)
    assert metrics["memory"] == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert_same_rows(table.read(), notes_df)


def test_large_upsert_shuffles_only_keys_of_new_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    newer_df = make_notes_df(spark, -5, 5, 3)
    table = create_scratch_table(spark, NOTES).replace(
        newer_df.union(make_notes_df(spark, 5, 10, 1)).coalesce(1)
    )
    with measured(spark) as metrics:
        table.upsert(make_notes_df(spark, 0, ROW_COUNT, 2), version="version")
    assert_same_rows(
        table.read(), newer_df.union(make_notes_df(spark, 5, ROW_COUNT, 2))
    )
    assert 0 < metrics["bytes"] < ROW_COUNT * BYTES_PER_ROW


@pytest.mark.parametrize(
    "broadcast_bytes, version",
    [(0, "version"), (0, None), (joins.BROADCAST_BYTES, None)],
)
def test_bulk_upsert_does_not_shuffle_retained_rows(
    spark, monkeypatch, broadcast_bytes, version
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    table = create_scratch_table(spark, NOTES).replace(
        make_notes_df(spark, 0, ROW_COUNT, 1).coalesce(1)
    )
    incoming_df = make_notes_df(spark, ROW_COUNT - 10, 2 * ROW_COUNT, 2)
    with measured(spark) as metrics:
        table.upsert(incoming_df, version=version)
    assert_same_rows(
        table.read(), make_notes_df(spark, 0, ROW_COUNT - 10, 1).union(incoming_df)
    )
    assert metrics["bytes"] < ROW_COUNT * BYTES_PER_ROW
    assert metrics["read"] < 9 * ROW_COUNT


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 400, joins.BROADCAST_BYTES],
    ids=["many", "few of many stored", "few"],
)
def test_upsert_handles_null_and_duplicate_keys_at_any_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)

    def make_df(text: str, *key_versions: tuple):
        schema = "id string, version bigint, text string"
        return create_small_df(
            spark, [(*pair, text) for pair in key_versions], schema
        ).coalesce(1)

    retained = [(None, 1), ("newer", 3), ("twins", 1), ("twins", 1)]
    replaced = [("blank", None), ("twice", 1), ("twice", 1), ("tie", 2)]
    upserted = [
        ("twice", 2),
        ("blank", 2),
        (None, 2),
        ("x", 2),
        ("y", None),
        ("tie", 2),
    ]
    table = create_scratch_table(spark, replace(NOTES, part="'all'"))
    table.replace(make_df("old", *retained, *replaced))
    table.upsert(make_df("new", *upserted, ("newer", 2)), version="version")
    table.upsert(make_df("new"), version="version")
    assert_same_rows(
        table.read(), make_df("old", *retained).union(make_df("new", *upserted))
    )
    assert table.edition().number == 2


def test_attach_vectors_shuffles_cached_vectors_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    cache_df = make_cache_df(spark, 2000)
    with measured(spark) as metrics:
        result_rows = attach_vectors(
            cache_df.select("summary"), cache_df, HASHING_MODEL
        ).collect()
    assert sorted(result_rows) == sorted(cache_df.drop("model_id").collect())
    assert 0 < metrics["bytes"] < 1.5 * 2000 * HASHING_MODEL.size * 4


@pytest.mark.parametrize(
    "share", [2, joins.MIN_SHARE_ROWS], ids=["a hot text", "no hot text"]
)
def test_attach_vectors_returns_cached_vector_or_null_per_record(
    spark, monkeypatch, share
):
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", share)
    cache_df = make_cache_df(spark, 3).replace("2", None, "summary")
    vectors_by_text = dict(cache_df.drop("model_id").dropna().collect())
    records = list(enumerate(["0"] * 20 + ["1", "uncached", None]))
    records_df = create_small_df(spark, records, "id bigint, summary string")
    result_df = attach_vectors(records_df, cache_df.union(cache_df), HASHING_MODEL)
    assert sorted(result_df.collect()) == [
        (n, text, vectors_by_text.get(text)) for n, text in records
    ]


@pytest.mark.parametrize(
    "query",
    [
        ingest.backfill_seasons,
        quality.stat_corrections,
        store_runs.feed_to_vector_store,
        quality.not_null_checks,
        embeddings.refresh_embeddings,
        marts.nightly_refresh,
        retrieval.answer_from_box_scores,
        marts.run_models,
        staging.stage_player_logs,
        staging.incremental_player_staging,
        staging.lookback_staging,
    ],
    ids=lambda query: query.__name__,
)
def test_stat_columns_are_not_shuffled_for_rows_with_unique_keys(
    spark, long_logs, query
):
    with measured(spark) as metrics:
        query(spark, long_logs).write.format("noop").mode("overwrite").save()
    assert 0 < metrics["bytes"] < ROW_COUNT * BYTES_PER_ROW
