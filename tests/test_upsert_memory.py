"""What an upsert hands to every task. All lines are made up for the tests."""

import re
from datetime import datetime

import pytest

from hoopmart.operators import joins
from hoopmart.queries import staging
from hoopmart.schemas import RAW_PLAYER_LOGS
from tests import made_up
from tests.test_queries_against_sql import compare


@pytest.fixture(scope="module")
def reloaded_logs(tmp_path_factory):
    """Lines for three runs. The second brings a correction and a postponed game."""
    versions = [
        ("corrected", "2025-01-10", datetime(2025, 1, 11)),
        ("postponed", "2025-01-12", datetime(2025, 1, 13)),
        ("corrected", "2025-01-10", datetime(2025, 1, 20)),
        ("postponed", "2025-02-01", datetime(2025, 2, 2)),
        ("new", "2026-02-01", datetime(2026, 2, 2)),
    ]
    lines = [
        made_up.make_player_log(game, 1, day, pts=points, loaded_at=loaded_at)
        for points, (game, day, loaded_at) in enumerate(versions)
    ]
    tables = dict.fromkeys(made_up.odd_tables(), []) | {RAW_PLAYER_LOGS: lines}
    return made_up.write_tables(tmp_path_factory.mktemp("reloaded_logs"), tables)


@pytest.mark.parametrize(
    "query",
    [
        staging.incremental_player_staging,
        staging.lookback_staging,
    ],
    ids=lambda query: query.__name__,
)
def test_too_many_keys_are_not_broadcast_for_having_small_files(
    spark, reloaded_logs, monkeypatch, settings, query
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "10m")
    history = spark._jsparkSession.sharedState().statusStore()

    def executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = history.executionsList().takeRight(100)
        return {
            run.executionId(): run for run in map(latest.apply, range(latest.size()))
        }

    earlier = max(executions(), default=-1)
    compare(spark, reloaded_logs, query)
    plans = [
        run.physicalPlanDescription() for n, run in executions().items() if n > earlier
    ]
    assert set(re.findall(r"(\w+Join) Left(Semi|Anti)", "\n".join(plans))) == {
        ("SortMergeJoin", "Semi"),
        ("SortMergeJoin", "Anti"),
    }
