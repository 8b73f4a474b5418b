"""Helpers for selecting, merging and aggregating rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from hoopmart.functions.measures import Measure, build_measure_exprs, collect_aggregates


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: str,
    n: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by the SQL clause ``order_by``.

    ``position`` optionally names an output column for the row number. Spark applies the limit on
    both sides of the shuffle, so each task shuffles at most ``n`` rows even for a hot key.
    """
    row_number_expr = f"row_number() over (partition by {', '.join(key)} order by {order_by}) as _pick"
    top_rows = rows.selectExpr("*", row_number_expr).filter(f"_pick <= {n}")
    if position:
        top_rows = top_rows.withColumn(position, F.expr("bigint(_pick)"))
    return top_rows.drop("_pick")


def merge_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: DataFrame,
    version_col: str | None = None,
) -> DataFrame:
    """Replace the ``target`` rows that match ``keys`` with ``source``.

    ``keys`` must include every key in ``source``. With ``version_col``, the row with the highest
    version is kept for each key, preferring the source on a tie.
    """
    key = keys.columns
    if version_col:
        matched = target.join(keys, key, "left_semi").selectExpr("*", "true as _stored")
        combined = matched.unionByName(source.selectExpr("*", "false as _stored"))
        source = top_n_per_key(combined, key, f"{version_col} desc, _stored").drop(
            "_stored"
        )
    return (
        target.join(keys, key, "left_anti").unionByName(source).select(target.columns)
    )


def with_merge_outcome(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add the merge ``outcome`` of each ``source`` row: inserted, updated or unchanged."""
    content = f"struct({', '.join(compare_cols)})"
    existing = target.selectExpr(*key, f"{content} as _stored")
    return source.join(existing, list(key), "left").selectExpr(
        *source.columns,
        f"case when _stored is null then 'inserted' when _stored <=> {content} then 'unchanged'"
        " else 'updated' end as outcome",
    )


def repartition_distinct_values(
    rows: DataFrame, column: str, num_partitions: int
) -> DataFrame:
    """Return the distinct values of ``column`` in exactly ``num_partitions`` partitions.

    Use this to parallelize expensive per-value work.
    """
    # Repartitioning by the column itself would be merged into the shuffle of ``distinct``, whose
    # partitions adaptive query execution (AQE) coalesces when they are small.
    return rows.select(column).distinct().repartition(num_partitions, xxhash64(column))


def union_all(frames: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union ``frames`` by column name. With ``fill_missing``, missing columns are set to null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), frames)


def explode_structs(
    rows: DataFrame, array_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode ``array_col`` into one row per struct, with ``passthrough_cols`` and its fields.

    With a plain ``inline``, Spark infers a filter on the array and pushes it down, which
    re-evaluates the array's upstream expressions for every reference to an intermediate column.
    """
    elements = rows.selectExpr(
        *passthrough_cols, f"explode_outer({array_col}) as _element"
    )
    return (
        elements.filter("_element is not null")
        .select("*", "_element.*")
        .drop("_element")
    )


def aggregate(rows: DataFrame, key: Sequence[str], /, **calls: str) -> DataFrame:
    """Group by ``key`` and compute one column for each named SQL aggregate."""
    return rows.groupBy(*key).agg(
        *(F.expr(f"{expr} as {name}") for name, expr in calls.items())
    )


def summarize(
    rows: DataFrame, key: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Group by ``key`` and compute one column for each named measure."""
    return aggregate(rows, key, **collect_aggregates(measures)).selectExpr(
        *key, *build_measure_exprs(measures)
    )
