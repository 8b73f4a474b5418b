"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.llm.hot_groups import with_group_min
from hoopmart.llm.scratch import Save


def find_connected_components(edges_df: DataFrame, checkpoint: Save) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each row of ``edges_df`` connects a ``larger`` and a ``smaller`` node. The number of iterations
    is logarithmic in component size, the edge count never grows, and each iteration is
    checkpointed.
    """
    edges_df = checkpoint(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = checkpoint(_small_star_step(_large_star_step(edges_df)))
    return edges_df.selectExpr("larger as node", "smaller as root")


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    bidirectional_df = edges_df.selectExpr(
        "stack(2, larger, smaller, smaller, larger) as (node, neighbour)"
    )
    larger_neighbours_df = with_group_min(bidirectional_df, "node", "neighbour").filter(
        "neighbour > node"
    )
    return larger_neighbours_df.selectExpr(
        "neighbour as larger", "least(node, minimum) as smaller"
    ).distinct()


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_df = with_group_min(edges_df, "larger", "smaller").selectExpr(
        "if(smaller = minimum, larger, smaller) as larger", "minimum as smaller"
    )
    return rewired_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, larger, true, smaller, false) as (node, is_leaf)"
    )
    not_converged = expr("bool_or(is_leaf) and count(1) > 1").alias("unsettled")
    return endpoints_df.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()
