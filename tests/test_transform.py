"""Tests for the staging, mart and summary models and the jobs that run them."""

from dataclasses import replace
from datetime import timedelta

import pytest

from hoopmart.jobs import transform
from hoopmart.plans import summaries
from hoopmart.plans.marts import MART_MODELS, PLAYER_SEASONS, TEAM_SEASONS, build_mart
from hoopmart.plans.staging import PLAYER_LOGS, STAGING_MODELS, TEAM_LOGS, stage_logs
from hoopmart.queries.common import attach_raw_logs
from hoopmart.schemas import (
    FEED_RESPONSES,
    RAW_PLAYER_LOGS,
    RAW_TEAM_LOGS,
    TEAM_MART,
    TEAM_STAGING,
    VECTOR_STORE,
)
from hoopmart.sources.tables import StoredTable, create_scratch_table
from tests.compare import assert_same_rows, to_sorted_rows
from tests.made_up import (
    BASE_TIMESTAMP,
    make_input_df,
    make_player_log,
    make_response,
    make_team_log,
)

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(1)


def build_team_mart(spark, logs):
    return build_mart(
        stage_logs(make_input_df(spark, RAW_TEAM_LOGS, logs), TEAM_LOGS), TEAM_SEASONS
    )


def test_team_mart_and_summary(spark):
    common_fields = {"team_abbreviation": "AAA", "reb": 40, "ast": 20}
    games = [("vs.", 110, 10, 1.0), ("@", 99, -2, 0.1), ("vs.", 104, 1, None)]
    logs = [
        make_team_log(
            str(i),
            1,
            matchup=matchup,
            pts=points,
            plus_minus=margin,
            fg_pct=fg_pct,
            **common_fields,
        )
        | {"wl": "W" if margin > 0 else "L"}
        for i, (matchup, points, margin, fg_pct) in enumerate(games)
    ]
    mart_df = summaries.with_team_summary(
        build_team_mart(spark, [*logs, make_team_log("0", 2)])
    )
    populated_row, sparse_row = mart_df.orderBy("team_id").collect()
    assert populated_row.avg_fg_pct == 0.55
    assert populated_row.summary == (
        "The Team 1 (AAA) have a 2-1 record (66.7% win rate) in the 2024-25 season, averaging 104.3"
        " PPG, 40.0 RPG, 20.0 APG, +3.0 net rating. Home win rate: 100.0%, Away win rate: 0.0%."
        " Ranked 1 in win percentage, 1 in net rating."
    )
    assert (sparse_row.losses, sparse_row.home_win_pct, sparse_row.scoring_rank) == (
        1,
        None,
        2,
    )
    assert "N/A net rating. Home win rate: N/A," in sparse_row.summary


@pytest.mark.parametrize(
    "nulls_first, shooting_ranks",
    [(False, [None, 2, None, 3, 5]), (True, [None, 3, None, 4, 1])],
)
def test_players_below_min_games_affect_ranking_but_get_null_rank(
    spark, nulls_first, shooting_ranks
):
    stints = [
        (1, 1, 1, (40, 25, 5, 1)),
        (2, 1, 10, (20, 15, 5, 2)),
        (3, 1, 2, (8, 10, 0, 0)),
        (3, 2, 10, (20, 20, 0, 0)),
        (4, 2, 10, (0, 0, 0, 0)),
    ]
    logs = [
        make_player_log("out", 2, min=0, pts=99),
        make_player_log("hurt", 2, min=None),
    ] + [
        make_player_log(
            f"{team_id}-{game}",
            player_id,
            team_id=team_id,
            pts=pts,
            fga=fga,
            fta=fta,
            tov=tov,
        )
        for player_id, team_id, num_games, (pts, fga, fta, tov) in stints
        for game in range(num_games)
    ]
    staged_df = stage_logs(make_input_df(spark, RAW_PLAYER_LOGS, logs), PLAYER_LOGS)
    mart_df = build_mart(staged_df, replace(PLAYER_SEASONS, nulls_first=nulls_first))
    columns = mart_df.orderBy("player_id", "team_id").toArrow().to_pydict()
    assert columns["true_shooting_pct"] == [0.735, 0.581, 0.4, 0.5, None]
    assert columns["possession_actions_per_game"] == [28.2, 19.2, 10.0, 20.0, 0.0]
    assert columns["ppg_rank"] == [None, 2, None, 2, 5]
    assert columns["ts_pct_rank"] == shooting_ranks


@pytest.mark.parametrize(
    "lookback_days, entered", [(0, ["25"]), (1, ["24", "25", "first"])]
)
def test_incremental_staging_loads_only_games_after_watermark(
    spark, lookback_days, entered
):
    staging_table = create_scratch_table(spark, TEAM_STAGING)
    initial_logs = [make_team_log("first", 1, "2024-10-24")]
    new_logs = [
        make_team_log(day, 1, f"2024-10-{day}") for day in ("23", "24", "25", "xx")
    ]
    backdated_logs = [
        make_team_log("w", 1, "2024-10-30"),
        make_team_log("w", 1, "2024-10-01", loaded_at=LATER_TIMESTAMP),
    ]
    for run_no, logs in enumerate(
        [[], initial_logs, initial_logs + new_logs + backdated_logs]
    ):
        raw_df = make_input_df(spark, RAW_TEAM_LOGS, logs)
        transform.update_staging_incrementally(
            staging_table, raw_df, TEAM_LOGS, lookback_days, run_no
        )
    assert to_sorted_rows(
        staging_table.read().filter("run_no = 2").select("game_id")
    ) == list(zip(entered))


def test_model_output_is_identical_across_materializations_and_reruns(
    warehouse, odd_tables
):
    attach_raw_logs(warehouse, str(odd_tables))
    specs = [model.table for model in (*STAGING_MODELS, *MART_MODELS)]
    expected_report = transform.run_models(warehouse)
    expected_dfs = [warehouse.read(spec) for spec in specs]
    for views in ((), transform.MODEL_NAMES, ()):
        assert_same_rows(transform.run_models(warehouse, views), expected_report)
        for spec, expected_df in zip(specs, expected_dfs):
            catalog_df = warehouse.spark.table(warehouse.name_of(spec))
            assert {spec.name in file for file in catalog_df.inputFiles()} == {
                not views
            }
            assert_same_rows(warehouse.read(spec), expected_df)


@pytest.mark.parametrize(
    "stopped_at", [RAW_TEAM_LOGS, TEAM_STAGING, TEAM_MART], ids=lambda spec: spec.name
)
def test_interrupted_nightly_refresh_can_be_rerun(
    spark, warehouse, monkeypatch, stopped_at
):
    old_log = make_team_log("old", 1, "2024-11-01", pts=80)
    new_log = make_team_log("new", 1, "2025-11-01", season_id="22025", pts=90)
    warehouse.table(TEAM_STAGING).replace(
        stage_logs(make_input_df(spark, RAW_TEAM_LOGS, [old_log]), TEAM_LOGS)
    )
    vector_store = warehouse.table(VECTOR_STORE).replace(
        make_input_df(spark, VECTOR_STORE, [{"entity_id": 1}])
    )
    responses_df = make_input_df(
        spark, FEED_RESPONSES, [make_response(1, RAW_TEAM_LOGS, [new_log])]
    )
    original_write = StoredTable._write

    def write_then_interrupt(table, *args, **kwargs):
        folders = original_write(table, *args, **kwargs)
        if table.spec == stopped_at:
            raise InterruptedError
        return folders

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", write_then_interrupt)
        transform.nightly_refresh(warehouse, responses_df)
    transform.nightly_refresh(warehouse, responses_df)
    assert_same_rows(
        warehouse.read(TEAM_MART), build_team_mart(spark, [old_log, new_log])
    )
    assert vector_store.edition().number == 1


def test_all_data_tests_run_before_failure_is_raised(spark):
    def make_staged_dfs(entity_id) -> dict:
        log_by_model = {
            TEAM_LOGS: make_team_log("g", entity_id),
            PLAYER_LOGS: make_player_log("g", entity_id),
        }
        return {
            model: stage_logs(make_input_df(spark, model.raw, [row]), model)
            for model, row in log_by_model.items()
        }

    assert (
        transform.run_data_tests(make_staged_dfs(1)).filter("status = 'pass'").count()
        == 5
    )
    with pytest.raises(
        transform.DataTestsFailed, match="player_id.*team_id"
    ) as exc_info:
        transform.run_data_tests(make_staged_dfs(None))
    assert exc_info.value.report.count() == 59
