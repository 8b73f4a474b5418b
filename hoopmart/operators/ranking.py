"""Ranking by rounded metrics without a global sort of the input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hoopmart.operators.joins import lookup_join, measure_size_bytes
from hoopmart.operators.keys import aggregate
from hoopmart.operators.sequences import OrderedGroups
from hoopmart.session import materialize


def with_ranks(
    rows: DataFrame,
    ranks: Mapping[str, str],
    partition_by: Sequence[str] = (),
    nulls_first: bool = False,
) -> DataFrame:
    """Add a descending rank for each entry of ``ranks``, which maps output name to metric column.

    Ties share a rank and leave gaps. A ``rank()`` window would sort a whole season, or the whole
    table, in one task. Since a rank is one plus the number of higher-ranked rows, and rounded
    metrics have low cardinality, this counts rows per value and sorts only those counts.
    ``rows`` is scanned twice.
    """
    metrics_sql = ", ".join(ranks.values())
    values = rows.selectExpr(
        *partition_by, f"posexplode(array({metrics_sql})) as (_figure, _value)"
    )
    counts = aggregate(values, [*partition_by, "_figure", "_value"], _rows="count(1)")
    rank_expr = rank_from_counts(
        "_rows", "_value", [*partition_by, "_figure"], nulls_first
    )
    rank_lookup = materialize(counts.selectExpr("*", f"{rank_expr} as _rank"))
    size = measure_size_bytes(rank_lookup)
    for metric_idx, (name, metric) in enumerate(ranks.items()):
        metric_ranks = rank_lookup.filter(f"_figure = {metric_idx}")
        metric_ranks = metric_ranks.selectExpr(
            *partition_by, f"_value as {metric}", f"_rank as {name}"
        )
        rows = lookup_join(rows, metric_ranks, [*partition_by, metric], size=size)
    return rows


def with_unique_rank(
    rows: DataFrame, metric: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add ``place``, a 1-based row number ordered by ``metric`` descending, then ``tie_breakers``.

    Nulls sort last in every column. ``place`` is the metric's rank plus the row's offset among
    tied rows, so it has no gaps or duplicates.
    """
    ranked = with_ranks(rows, {"_first_place": metric})
    order_by = [
        expr for column in tie_breakers for expr in (f"isnull({column})", column)
    ]
    numbered = OrderedGroups(ranked, ["_first_place"], order_by).numbered("_among_ties")
    return numbered.selectExpr("_first_place + _among_ties - 1 as place", *rows.columns)


def rank_from_counts(
    count_col: str,
    value_col: str,
    partition_by: Sequence[str] = (),
    nulls_first: bool = False,
) -> str:
    """Build a SQL expression that ranks ``value_col``, given one row per value with its count."""
    partition = f"partition by {', '.join(partition_by)} " if partition_by else ""
    order = f"order by {value_col} desc nulls {'first' if nulls_first else 'last'}"
    return f"sum({count_col}) over ({partition}{order} rows unbounded preceding) - {count_col} + 1"
