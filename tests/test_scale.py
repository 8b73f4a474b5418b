"""Tests for physical plans and for code paths that only run on large or skewed tables."""

import pytest

from hoopmart.operators import joins
from hoopmart.operators.keys import aggregate
from hoopmart.queries import (
    embeddings,
    ingest,
    marts,
    players,
    quality,
    retrieval,
    staging,
    teams,
)
from hoopmart.schemas import FEED_RESPONSES, RAW_PLAYER_LOGS
from hoopmart.sources import feed
from hoopmart.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.test_queries_against_sql import compare

IDS_BY_QUERY_NAME = {"ids": lambda query: query.__name__}


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Simulate large tables by disabling broadcast joins and lowering the hot key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", 2)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        ingest.extract_player_logs,
        staging.merge_corrections,
        marts.player_leaderboard,
        marts.player_mart_changes,
        teams.rolling_team_form,
        teams.win_streaks,
        teams.standings_by_date,
        teams.adjusted_net_rating,
        players.player_stints,
        players.player_usage_rate,
        embeddings.embed_texts,
        embeddings.resume_embedding_run,
        retrieval.named_first_top_k,
        retrieval.answer_questions,
    ],
    **IDS_BY_QUERY_NAME,
)
def test_results_are_the_same_without_broadcasts(spark, odd_tables, as_if_huge, query):
    compare(spark, odd_tables, query)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, as_if_huge, settings, how
):
    settings("spark.sql.adaptive.enabled", "false")
    key_expr = "case id % 3 when 0 then null when 1 then -1 else id end as key"
    skewed_df = spark.range(0, 60_000, numPartitions=32).selectExpr(key_expr)
    lookup_df = spark.range(30_000).selectExpr("nullif(id, 0) as key", "id as value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, joins.join_null_safe(skewed_df, lookup_df, ["key"], how)
    )
    partition_sizes_df = aggregate(
        joined_df.selectExpr("spark_partition_id() as task"), ["task"], size="count(1)"
    )
    assert partition_sizes_df.selectExpr("max(size)").first()[0] < 16_000


@pytest.mark.parametrize(
    "query",
    [
        marts.team_mart_view,
        marts.player_leaderboard,
        teams.head_to_head,
        teams.elo_ratings,
        players.adjusted_plus_minus,
        teams.standings_by_date,
        players.season_leaders,
        players.rolling_player_form,
        quality.load_audit,
        ingest.feed_violations,
        embeddings.entity_records,
        retrieval.retrieval_name_recall,
    ],
    **IDS_BY_QUERY_NAME,
)
def test_plans_avoid_cross_joins_single_partitions_and_row_udfs(
    spark, odd_tables, query
):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    baseline_id = max(get_recent_executions(), default=-1)
    query(spark, str(odd_tables)).write.format("noop").mode("overwrite").save()
    plans = [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > baseline_id
    ]
    assert plans
    for plan in plans:
        for operator in (
            "CartesianProduct",
            "NestedLoopJoin",
            "BatchEvalPython",
            "FlatMapGroups",
        ):
            assert operator not in plan
        # Only a global aggregate may use a single partition, as it receives one row per upstream task.
        assert "SinglePartition" not in plan or (
            "Keys: []" in plan and "Window" not in plan
        )


def test_top_k_search_applies_limit_before_its_only_shuffle(spark, sample_tables):
    post_shuffle, pre_shuffle = get_physical_plan(
        retrieval.cosine_top_k(spark, str(sample_tables))
    ).split("Exchange")
    assert "Window" in post_shuffle and "WindowGroupLimit" in pre_shuffle


def test_scans_prune_columns_and_push_down_filters(spark, odd_tables, settings):
    settings("spark.sql.maxMetadataStringLength", "10000")
    assert "embedding:" not in get_physical_plan(
        embeddings.detect_changes(spark, str(odd_tables))
    )
    assert "fg_pct" not in get_physical_plan(teams.game_results(spark, str(odd_tables)))
    season_df = feed.filter_responses(
        read_input(spark, odd_tables, FEED_RESPONSES), RAW_PLAYER_LOGS, "2025-26"
    )
    assert "EqualTo(season,2025-26)" in get_physical_plan(
        feed.parse_responses(season_df, RAW_PLAYER_LOGS)
    )


def test_response_body_is_parsed_once_per_feed_scan(spark, odd_tables):
    plan = get_physical_plan(ingest.feed_violations(spark, str(odd_tables)))
    assert plan.count("from_json(") == plan.count("FileScan")
