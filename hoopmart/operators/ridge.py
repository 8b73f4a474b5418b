"""Distributed sparse ridge regression with a guaranteed error bound, for any number of unknowns.

Uses the conjugate gradient method (Hestenes and Stiefel, 1952) with a diagonal preconditioner.
Every vector is a DataFrame, and each iteration collects only a few sums to the driver. The matrix
is packed once into cached blocks of equations that are never reshuffled: an iteration sends each
block one value per unknown it references, and receives one back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from hoopmart.operators.joins import ROW_BYTES, lookup_join
from hoopmart.operators.keys import aggregate
from hoopmart.session import materialize_with_metrics, materialize_as_table

MAX_ITERATIONS = 500
BLOCKS_PER_TASK = 16

# `sizes` holds the term count of each equation, and `slots` each term's index into `unknowns`.
_BLOCK_SCHEMA = "unknowns array<bigint>, sizes binary, slots binary, weights binary"


def solve_ridge(
    terms: DataFrame, targets: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the ``value`` of each ``unknown``, to within ``tolerance`` of the exact solution.

    ``terms`` has one ``weight`` per ``equation`` and bigint ``unknown``, and ``targets`` has one
    ``target`` per equation. The solution minimizes the sum of squared errors plus ``penalty`` times
    the sum of squared values. No eigenvalue of the normal equations is below ``penalty``, so a
    residual norm below ``penalty * tolerance`` guarantees the error bound.
    """
    equations = aggregate(
        terms.filter("unknown is not null and weight is not null"),
        ["equation"],
        terms="collect_list(struct(unknown, double(weight) as weight))",
        anchor="min(xxhash64(unknown))",
    )
    equations = materialize_as_table(equations.join(targets, "equation"))
    unknowns = aggregate(
        equations.selectExpr("inline(terms)", "target", "anchor"),
        ["unknown"],
        residual="sum(weight * target)",
        diagonal=f"sum(weight * weight) + {penalty}D",
        circle="min(anchor)",
    )
    unknowns, metrics = materialize_with_metrics(unknowns, rows="count(1)")
    blocks = _build_equation_blocks(equations, unknowns, metrics["rows"])
    blocks, metrics = materialize_with_metrics(blocks, rows="count(1)")
    block_unknowns = blocks.selectExpr("block", "explode(unknowns) as unknown")
    state = unknowns.join(
        aggregate(block_unknowns, ["unknown"], blocks="collect_list(block)"), "unknown"
    )
    state = state.drop("circle").selectExpr(
        "*", "0D as value", "residual / diagonal as direction"
    )

    cores = terms.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        2, min(metrics["rows"], cores), math.ceil(metrics["rows"] / BLOCKS_PER_TASK)
    )
    matrix = blocks.drop("unknowns").repartition(tasks, "block").persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        matrix.count()
        return _iterate_until_converged(
            state,
            partial(_with_matrix_product, matrix, tasks, penalty),
            penalty * tolerance,
        )
    finally:
        matrix.unpersist()


def _build_equation_blocks(
    equations: DataFrame, unknowns: DataFrame, unknown_count: int
) -> DataFrame:
    """Group equations that share many unknowns into numbered blocks.

    The grouping affects only performance, not correctness. An equation's ``anchor`` is the minimum
    hash of its unknowns, and an unknown's ``circle`` (its cluster id) is the minimum anchor among
    its equations. Equations are sorted by the cluster id of their anchor.
    """
    anchors = unknowns.selectExpr("xxhash64(unknown) as anchor", "circle")
    clusters = aggregate(anchors, ["anchor"], circle="min(circle)")
    sort_cols = ["circle", "anchor", "equation"]
    clustered = lookup_join(
        equations, clusters, ["anchor"], size=unknown_count * ROW_BYTES
    )
    ordered = clustered.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    packed = ordered.select("terms").mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
    return packed.withColumn("block", monotonically_increasing_id())


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of equations into one sparse matrix block."""
    for batch in batches:
        term_unknowns, weights = (
            field.to_numpy() for field in batch["terms"].flatten().flatten()
        )
        unknowns, col_idx = np.unique(term_unknowns, return_inverse=True)
        yield pa.record_batch(
            {
                "unknowns": pa.array([unknowns], pa.list_(pa.int64())),
                "sizes": [
                    batch["terms"].value_lengths().to_numpy().astype("<i4").tobytes()
                ],
                "slots": [col_idx.astype("<i4").tobytes()],
                "weights": [weights.astype("<f8").tobytes()],
            }
        )


def _with_matrix_product(
    matrix: DataFrame, tasks: int, penalty: float, state: DataFrame
) -> DataFrame:
    """Add ``product``: the matrix of the normal equations multiplied by ``direction``."""
    directions = state.selectExpr("explode(blocks) as block", "unknown", "direction")
    entries_expr = "collect_list(struct(unknown, direction))"
    block_vectors = aggregate(
        directions.repartition(tasks, "block"), ["block"], entries=entries_expr
    )
    blocks = matrix.join(block_vectors.hint("shuffle_hash"), "block")
    partial_products = blocks.mapInArrow(
        _multiply_blocks, "unknown bigint, share double"
    )
    totals = state.join(
        aggregate(partial_products, ["unknown"], total="sum(share)"), "unknown"
    )
    return totals.selectExpr(
        *state.columns, f"total + {penalty}D * direction as product"
    )


def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each block's partial matrix-vector product, as one ``share`` per unknown."""
    for batch in batches:
        for i in range(batch.num_rows):
            sizes, col_idx, weights = (
                np.frombuffer(batch[name][i].as_py(), dtype)
                for name, dtype in (
                    ("sizes", "<i4"),
                    ("slots", "<i4"),
                    ("weights", "<f8"),
                )
            )
            unknowns, direction = (
                f.to_numpy() for f in batch["entries"][i].values.flatten()
            )
            order = np.argsort(unknowns)
            row_idx = np.repeat(np.arange(len(sizes)), sizes)
            fitted = np.bincount(row_idx, weights * direction[order][col_idx])
            partial_product = np.bincount(col_idx, weights * fitted[row_idx])
            yield pa.record_batch(
                {"unknown": unknowns[order], "share": partial_product}
            )


def _iterate_until_converged(
    initial_state: DataFrame,
    with_product: Callable[[DataFrame], DataFrame],
    max_norm: float,
) -> DataFrame:
    """Run conjugate gradient iterations until the residual norm is at most ``max_norm``."""
    state, metrics = materialize_with_metrics(
        initial_state, squared="coalesce(sum(residual * residual), 0)"
    )
    norm_sq = metrics["squared"]
    for _ in range(MAX_ITERATIONS):
        if norm_sq <= max_norm**2:
            return state.select("unknown", "value")
        # The next residual is `residual - step * product`. Its norms are derived from sums
        # collected while the product is materialized, so each iteration is a single Spark query.
        state, metrics = materialize_with_metrics(
            with_product(state),
            curvature="sum(direction * product)",
            plain=_squared_norm_terms_sql("1"),
            scaled=_squared_norm_terms_sql("diagonal"),
        )
        step = metrics["scaled"][0] / metrics["curvature"]
        norm_sq, scaled_norm_sq = (
            _squared_norm_after_step(metrics[name], step)
            for name in ("plain", "scaled")
        )
        next_direction = expr(
            f"residual / diagonal + {scaled_norm_sq / metrics['scaled'][0]!r}D * direction"
        )
        state = state.selectExpr(
            "unknown",
            "blocks",
            "diagonal",
            "direction",
            f"value + {step!r}D * direction as value",
            f"residual - {step!r}D * product as residual",
        ).withColumn("direction", next_direction)
    raise ArithmeticError(f"the regression did not converge in {MAX_ITERATIONS} steps")


def _squared_norm_terms_sql(divisor: str) -> str:
    terms = ("residual * residual", "residual * product", "product * product")
    return f"array({', '.join(f'sum({term} / {divisor})' for term in terms)})"


def _squared_norm_after_step(terms: list[float], step: float) -> float:
    return terms[0] - 2 * step * terms[1] + step * step * terms[2]
