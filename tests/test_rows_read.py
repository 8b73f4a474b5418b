"""Tests for how many rows each job scans. All test data is synthetic."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hoopmart.jobs.embed import diff_against_store
from hoopmart.jobs.store_runs import run_full_pipeline
from hoopmart.jobs.transform import update_staging_incrementally
from hoopmart.models.offline import HASHING_MODEL
from hoopmart.plans.staging import PLAYER_LOGS, TEAM_LOGS, stage_logs
from hoopmart.schemas import (
    FEED_RESPONSES,
    RAW_PLAYER_LOGS,
    RAW_TEAM_LOGS,
    VECTOR_STORE,
)
from hoopmart.sources.inputs import input_schema
from hoopmart.sources.tables import create_scratch_table
from tests.compare import to_sorted_rows
from tests.made_up import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_input_df,
    make_player_log,
    make_response,
    make_team_log,
)
from tests.test_shuffle_volume import measured

HISTORY_SIZE = 2000


@pytest.fixture
def logs_in_files(spark, tmp_path):
    """Return a helper that writes one Parquet file per list of player logs and reads them back."""
    input_dir = tmp_path / "with space"
    input_dir.mkdir()

    def write_and_read(*batches: list[dict]):
        for index, logs in enumerate(batches):
            pq.write_table(
                make_arrow_table(RAW_PLAYER_LOGS, logs), input_dir / f"{index}.parquet"
            )
        return spark.read.schema(input_schema(RAW_PLAYER_LOGS)).parquet(str(input_dir))

    return write_and_read


def make_staging_table(spark, model, logs):
    return create_scratch_table(spark, model.table).replace(
        stage_logs(make_input_df(spark, model.raw, logs), model)
    )


def test_incremental_run_scans_old_loads_once_and_skips_old_seasons(
    spark, logs_in_files
):
    old_logs = [make_player_log(f"g{n}", 1, "2023-11-01") for n in range(HISTORY_SIZE)]
    old_logs += [
        make_player_log("latest", 1, "2024-11-01"),
        make_player_log("undated", 1, "TBD"),
    ]
    new_logs = [
        make_player_log("new", 1, "2024-11-02", loaded_at=BASE_TIMESTAMP + timedelta(1))
    ]
    staging = make_staging_table(spark, PLAYER_LOGS, old_logs)
    raw_df = logs_in_files(old_logs, new_logs)
    with measured(spark) as metrics:
        update_staging_incrementally(staging, raw_df, PLAYER_LOGS)
    assert staging.read().count() == len(old_logs + new_logs)
    assert HISTORY_SIZE < metrics["read"] < 1.1 * HISTORY_SIZE


@pytest.mark.parametrize("source", ["files", "distinct rows of files", "memory"])
def test_skipping_old_loads_preserves_edge_case_rows(spark, logs_in_files, source):
    def make_log(
        game_id: str | None, game_date: str | None, load_day: int | None
    ) -> dict:
        return make_player_log(
            game_id,
            1,
            game_date,
            pts=load_day,
            loaded_at=load_day and BASE_TIMESTAMP + timedelta(load_day),
        )

    batches = [
        [make_log("staged", "2024-11-01", 1), make_log("dated later", None, 1)],
        [make_log("unstamped", "2024-11-02", None)],
        [
            make_log("withdrawn", "2024-11-02", 2),
            make_log(None, "2024-11-02", 2),
            make_log("old", None, 1),
        ],
        [make_log("twice", "2024-11-03", 3), make_log("dated later", "2024-11-03", 3)],
        [make_log("twice", "2024-11-03", 3)],
        [make_log("withdrawn", None, 4)],
    ]
    raw_df = logs_in_files(*batches)
    source_dfs = {
        "files": raw_df,
        "distinct rows of files": raw_df.distinct(),
        "memory": make_input_df(spark, RAW_PLAYER_LOGS, sum(batches, [])),
    }
    staging = make_staging_table(spark, PLAYER_LOGS, batches[0])
    for logs_df in (source_dfs[source].limit(0), source_dfs[source]):
        update_staging_incrementally(staging, logs_df, PLAYER_LOGS)
    staged_rows = to_sorted_rows(staging.read().select("game_id", "points"))
    assert staged_rows == [(None, 2), ("dated later", 3), ("staged", 1), ("twice", 3)]


def test_team_watermark_is_computed_across_all_seasons(spark):
    logs = [
        make_team_log("a", 1, "2024-11-01"),
        make_team_log("b", 1, "2024-12-01", season_id="22019"),
    ]
    staging = make_staging_table(spark, TEAM_LOGS, logs)
    late_df = make_input_df(
        spark, RAW_TEAM_LOGS, [make_team_log("late", 1, "2024-11-15")]
    )
    update_staging_incrementally(staging, late_df, TEAM_LOGS)
    assert staging.read().count() == len(logs)


def test_full_pipeline_outcomes_do_not_rescan_vector_store(spark, warehouse):
    stored_row = {
        "entity_type": "team",
        "entity_id": 1,
        "embedding": [1.0] * HASHING_MODEL.size,
    }
    warehouse.table(VECTOR_STORE).replace(
        make_input_df(spark, VECTOR_STORE, [stored_row, stored_row])
    )
    logs = [
        make_team_log("g", team_id, "2025-11-01", season_id="22025")
        for team_id in (1, 2)
    ]
    responses_df = make_input_df(
        spark, FEED_RESPONSES, [make_response(1, RAW_TEAM_LOGS, logs)]
    )
    _, upserted_df = run_full_pipeline(
        warehouse, responses_df, "2025-26", HASHING_MODEL
    )
    assert to_sorted_rows(upserted_df) == [
        ("team", 1, "updated"),
        ("team", 2, "inserted"),
    ]
    assert upserted_df.inputFiles() == []


def test_only_changed_records_count_as_violations(spark):
    def make_records_df(*rows: tuple):
        records = (dict(zip(VECTOR_STORE.columns, ("team", *row))) for row in rows)
        return make_input_df(spark, VECTOR_STORE, list(records))

    unchanged = (1, None, "text")
    null_key = (None, "A", "text")
    null_summary = (2, "B", None)
    store = create_scratch_table(spark, VECTOR_STORE).replace(
        make_records_df(unchanged, unchanged, null_key, null_summary)
    )
    incoming_df = make_records_df(
        unchanged, null_key, null_summary, null_summary, (3, "C", "")
    ).drop("embedding", "embedded_at")
    diff = diff_against_store(incoming_df, store)
    reasons = to_sorted_rows(diff.changed.select("entity_id", "reason"))
    assert reasons == [(None, "new"), (2, "changed"), (2, "changed"), (3, "new")]
    assert diff.breaching == 3
    assert diff_against_store(incoming_df.limit(0), store).breaching == 0
