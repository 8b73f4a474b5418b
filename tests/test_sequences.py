"""Tests that ranks and ordered windows match Spark's window functions at any chunk size."""

import random

import pytest

from hoopmart.functions.measures import GAMES, total
from hoopmart.operators import keys
from hoopmart.operators.ranking import with_unique_rank, with_ranks
from hoopmart.operators.sequences import OrderedGroups
from hoopmart.session import create_small_df
from tests.compare import assert_same_rows

WINDOW_SPEC = "partition by team order by day, id"
parametrize_chunk_sizes = pytest.mark.parametrize("chunk_rows", [2, 7, 60, 10_000])


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    data = [
        (
            rng.choice(["hot", "hot", None, f"team {rng.randrange(30)}"]),
            rng.choice([None, 1, 1, 1, 2, 3]),
            row_id,
            rng.choice([None, 1.0, 1.0, 1.0, 1.0, 2.0, 7.0]),
        )
        for row_id in range(900)
    ]
    return create_small_df(spark, data, "team string, day int, id bigint, value double")


@parametrize_chunk_sizes
def test_row_numbers(rows, chunk_rows):
    groups = OrderedGroups(rows, ["team"], ["day", "id"], chunk_rows)
    assert groups.is_cut == (chunk_rows < 400)
    expected_df = rows.selectExpr(
        "*", f"bigint(row_number() over ({WINDOW_SPEC})) as position"
    )
    assert_same_rows(groups.numbered("position"), expected_df)


@parametrize_chunk_sizes
def test_run_ids_for_consecutive_equal_values(rows, chunk_rows):
    is_run_start = f"row_number() over ({WINDOW_SPEC}) = 1 or not value <=> lag(value) over ({WINDOW_SPEC})"
    expected_df = rows.selectExpr("*", f"{is_run_start} as starts").selectExpr(
        *rows.columns, f"count_if(starts) over ({WINDOW_SPEC}) as run"
    )
    groups = OrderedGroups(rows, ["team"], ["day", "id"], chunk_rows)
    assert_same_rows(groups.runs("value", "run"), expected_df)


@parametrize_chunk_sizes
@pytest.mark.parametrize("length", [1, 2, 10])
def test_trailing_windows(rows, chunk_rows, length):
    over_clause = f"over ({WINDOW_SPEC} rows {length - 1} preceding)"
    expected_df = rows.selectExpr(
        "*", f"count(1) {over_clause} as games", f"sum(id) {over_clause} as ids"
    )
    groups = OrderedGroups(rows, ["team"], ["day", "id"], chunk_rows)
    assert_same_rows(
        groups.trailing(length, {"games": GAMES, "ids": total("sum(id)")}), expected_df
    )


def test_skewed_group_with_single_date_is_split_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 2 = 0, 0, id) as team", "1 as day", "id"
    )
    numbered_df = OrderedGroups(
        skewed_df, ["team"], ["day", "id"], chunk_rows=5_000
    ).numbered("position")
    positions_df = numbered_df.selectExpr("spark_partition_id() as task", "position")
    partition_stats = keys.aggregate(
        positions_df, ["task"], size="count(1)", last="max(position)"
    ).collect()
    assert max(row.last for row in partition_stats) == 150_000
    assert max(row.size for row in partition_stats) < 75_000


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("nulls", ["first", "last"])
def test_ranks(rows, within, nulls):
    window_spec = (
        f"{'partition by team' if within else ''} order by value desc nulls {nulls}"
    )
    expected_df = rows.selectExpr(
        "*", f"bigint(rank() over ({window_spec})) as standing"
    )
    assert_same_rows(
        with_ranks(rows, {"standing": "value"}, within, nulls == "first"), expected_df
    )


def test_unique_rank_orders_nulls_last(rows):
    order_by = "value desc nulls last, team nulls last, id"
    expected_df = rows.selectExpr(
        f"bigint(row_number() over (order by {order_by})) as place", "*"
    )
    assert_same_rows(with_unique_rank(rows, "value", ["team", "id"]), expected_df)
