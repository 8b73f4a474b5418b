"""Tests that streams recover from a failure at any write without losing or duplicating rows."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hoopmart import schemas
from hoopmart.models.offline import HASHING_MODEL, hashed_word_counts
from hoopmart.plans.marts import TEAM_SEASONS, build_mart, mart_figures
from hoopmart.schemas import RAW_TEAM_LOGS, TEAM_STAGING
from hoopmart.sources.tables import StoredTable, create_scratch_table
from hoopmart.streaming import feed, game_logs, retrieval
from hoopmart.streaming.arrivals import FileStreamSource, replay_table
from tests import made_up
from tests.compare import assert_same_rows, to_sorted_rows
from tests.made_up import BASE_TIMESTAMP, make_response, make_team_log, make_vector

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(7)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that adds a file to the landing directory and reopens the stream source.

    All sources share one checkpoint, so each behaves like a restarted consumer.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def add_file(spec, *rows) -> FileStreamSource:
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(
            made_up.make_arrow_table(spec, list(rows)), landing_dir / file_name
        )
        return FileStreamSource(
            spark, spec, str(landing_dir), str(tmp_path / "progress")
        )

    return add_file


@pytest.fixture
def stop_and_resume(monkeypatch):
    """Return a helper that fails a stream just after it commits the given table, then reruns it."""
    original_publish = StoredTable._publish

    def run_with_restart(run_stream, spec):
        def publish_and_fail(table, *args):
            original_publish(table, *args)
            if table.spec == spec:
                raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_publish", publish_and_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_stream()
        run_stream()

    return run_with_restart


@pytest.mark.parametrize(
    "stopped_at", [TEAM_STAGING, schemas.TEAM_MART], ids=lambda spec: spec.name
)
def test_correction_removes_game_from_old_season(
    spark, land, stop_and_resume, stopped_at
):
    staging = create_scratch_table(spark, TEAM_STAGING)
    mart = create_scratch_table(spark, schemas.TEAM_MART)
    first_source = land(
        RAW_TEAM_LOGS,
        make_team_log("a", 1, season_id="22023"),
        make_team_log("b", 1, pts=80),
    )
    game_logs.stream_team_mart(first_source, staging, mart)
    stale_log = make_team_log("b", 1, pts=1, loaded_at=BASE_TIMESTAMP - timedelta(1))
    second_source = land(
        RAW_TEAM_LOGS,
        make_team_log("a", 1, pts=90, loaded_at=LATER_TIMESTAMP),
        stale_log,
    )
    stop_and_resume(
        lambda: game_logs.stream_team_mart(second_source, staging, mart), stopped_at
    )
    stats_df = mart.read().select("season", "games_played", "avg_points")
    assert to_sorted_rows(stats_df) == [("2024-25", 2, 85.0)]

    snapshot = staging.edition()
    game_logs.stream_team_mart(second_source, staging, mart)
    assert staging.edition() == snapshot


def test_correction_reaggregates_only_affected_groups(spark, land, monkeypatch):
    staging = create_scratch_table(spark, TEAM_STAGING)
    mart = create_scratch_table(spark, schemas.TEAM_MART)
    games = [("a", "22023"), ("b", "22023"), ("c", "22024")]
    logs = [
        make_team_log(g, team_id, season_id=s, pts=80 + team_id)
        for g, s in games
        for team_id in (1, 2, 3)
    ]
    game_logs.stream_team_mart(land(RAW_TEAM_LOGS, *logs), staging, mart)
    aggregated_rows = []

    def mart_figures_spy(staged_df, model):
        aggregated_rows.extend(
            to_sorted_rows(staged_df.select("team_id", "season", "game_id"))
        )
        return mart_figures(staged_df, model)

    monkeypatch.setattr(game_logs, "mart_figures", mart_figures_spy)
    corrected_log = make_team_log(
        "b", 1, season_id="22024", pts=99, loaded_at=LATER_TIMESTAMP
    )
    game_logs.stream_team_mart(land(RAW_TEAM_LOGS, corrected_log), staging, mart)
    assert aggregated_rows == [
        (1, "2023-24", "a"),
        (1, "2024-25", "b"),
        (1, "2024-25", "c"),
    ]
    assert_same_rows(mart.read(), build_mart(staging.read(), TEAM_SEASONS))


def test_multi_file_table_is_replayed_in_place(spark, land):
    table_dir = [
        land(RAW_TEAM_LOGS, make_team_log(game_id, 1)).folder for game_id in "abc"
    ][-1]
    source = replay_table(spark, RAW_TEAM_LOGS, table_dir)
    batch_sizes = []
    source.drain(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    assert (source.folder, batch_sizes) == (table_dir, [1, 1, 1])


def test_game_result_exists_only_while_game_has_exactly_two_teams(
    spark, land, stop_and_resume
):
    staging = create_scratch_table(spark, TEAM_STAGING)
    results = create_scratch_table(spark, schemas.GAME_RESULTS_MART)
    steps = [
        (make_team_log("g", 1, matchup="A vs. B", pts=90), []),
        (make_team_log("g", 2, matchup="B @ A", pts=80), [(10,)]),
        (
            make_team_log("g", 2, matchup="B @ A", pts=95, loaded_at=LATER_TIMESTAMP),
            [(-5,)],
        ),
        (make_team_log("g", 3), []),
    ]
    for log, expected_margins in steps:
        source = land(RAW_TEAM_LOGS, log)
        stop_and_resume(
            lambda: game_logs.stream_game_results(source, staging, results),
            TEAM_STAGING,
        )
        assert to_sorted_rows(results.read().select("margin")) == expected_margins


def test_weekly_counts_persist_across_restart(spark, land, stop_and_resume):
    weekly_loads = create_scratch_table(spark, schemas.WEEKLY_LOADS_MART)
    game_logs.stream_weekly_loads(
        land(RAW_TEAM_LOGS, make_team_log("a", 1, "2024-12-31")), weekly_loads
    )
    source = land(
        RAW_TEAM_LOGS, make_team_log("b", 1, "TBD"), make_team_log("c", 1, "2024-12-01")
    )
    stop_and_resume(
        lambda: game_logs.stream_weekly_loads(source, weekly_loads), weekly_loads.spec
    )
    assert to_sorted_rows(weekly_loads.read().drop("week_start")) == [(3, 1, 1, 31)]


@pytest.mark.parametrize(
    "stopped_at", [RAW_TEAM_LOGS, schemas.FEED_LEDGER], ids=lambda spec: spec.name
)
def test_feed_rows_are_appended_exactly_once(
    warehouse, land, stop_and_resume, stopped_at
):
    logs = [make_team_log("a", 1)] * 2
    first_response = make_response(1, RAW_TEAM_LOGS, logs)
    feed.stream_feed(land(schemas.FEED_RESPONSES, first_response), warehouse)
    source = land(
        schemas.FEED_RESPONSES,
        make_response(2, RAW_TEAM_LOGS, logs),
        make_response(3, RAW_TEAM_LOGS, None),
        make_response(4, RAW_TEAM_LOGS, logs, season_type="Playoffs"),
    )
    stop_and_resume(lambda: feed.stream_feed(source, warehouse), stopped_at)
    assert to_sorted_rows(warehouse.read(schemas.FEED_LEDGER).drop("endpoint")) == [
        (1, "loaded", 2),
        (2, "loaded", 2),
        (3, "rejected", 0),
        (4, "skipped", 0),
    ]
    assert warehouse.read(RAW_TEAM_LOGS).count() == 4


def test_embeds_each_text_once_and_skips_superseded_records(
    spark, land, stop_and_resume
):
    embedded_count = spark.sparkContext.accumulator(0)

    def embed_spy(texts):
        embedded_count.add(len(texts))
        return hashed_word_counts(texts)

    def make_record(record_id: int, entity_id: int, summary: str) -> dict:
        entity = {"entity_type": "team", "entity_id": entity_id, "entity_name": "Aces"}
        return entity | {"record_id": record_id, "summary": summary}

    model = replace(HASHING_MODEL, embed=embed_spy)
    spec = schemas.PENDING_SUMMARIES
    vectors = create_scratch_table(spark, schemas.STREAMED_VECTORS)
    cache = create_scratch_table(spark, schemas.VECTOR_CACHE)
    retrieval.stream_embeddings(
        land(spec, make_record(5, 1, "five")), vectors, cache, model
    )
    source = land(
        spec,
        make_record(4, 1, "four"),
        make_record(6, 2, "five"),
        make_record(7, 3, "seven"),
    )
    stop_and_resume(
        lambda: retrieval.stream_embeddings(source, vectors, cache, model), cache.spec
    )
    assert to_sorted_rows(vectors.read().select("entity_id", "record_id")) == [
        (1, 5),
        (2, 6),
        (3, 7),
    ]
    assert embedded_count.value == 2


def test_logged_question_is_not_answered_again(spark, land, stop_and_resume):
    call_count = spark.sparkContext.accumulator(0)

    def fake_chat(messages, max_tokens):
        call_count.add(1)
        return "made up"

    stored_row = {
        "entity_type": "team",
        "entity_id": 1,
        "entity_name": "Aces",
        "summary": "text",
    }
    store_df = made_up.make_input_df(
        spark, schemas.VECTOR_STORE, [stored_row | {"embedding": make_vector(1)}]
    )
    answer_log = create_scratch_table(spark, schemas.ANSWER_LOG)
    question = {"question_id": 1, "question": "who?", "embedding": make_vector(1)}
    source = land(schemas.QUESTIONS, question, question, {"question_id": 2})
    stop_and_resume(
        lambda: retrieval.stream_answers(source, store_df, answer_log, fake_chat),
        answer_log.spec,
    )
    assert to_sorted_rows(answer_log.read().select("question_id", "hit_count")) == [
        (1, 1),
        (2, 0),
    ]
    assert call_count.value == 1


def test_batch_ids_are_unique_across_consumers(land, tmp_path):
    batch_ids = []
    source = land(RAW_TEAM_LOGS, make_team_log("a", 1))
    for consumer in (source, replace(source, progress=str(tmp_path / "other"))):
        consumer.drain(lambda _, batch_id: batch_ids.append(batch_id))
    assert len(set(batch_ids)) == 2
