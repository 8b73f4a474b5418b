"""Joins between a large, possibly skewed table and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hoopmart.operators.keys import aggregate
from hoopmart.session import materialize, get_shuffle_partitions

BROADCAST_BYTES = 32 << 20
# Size of a row in a broadcast hash table, excluding its strings and arrays.
ROW_BYTES = 64

MIN_SHARE_ROWS = 20_000
SHARES_PER_TASK = 4


def total_bytes_expr(rows: DataFrame) -> str:
    """Build a SQL aggregate for the size of ``rows`` in bytes.

    Supports numeric, string and numeric array columns.
    """
    size_exprs = [f"{ROW_BYTES}L"]
    for name, dtype in rows.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8L * coalesce(array_size({name}), 0)")
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def measure_size_bytes(rows: DataFrame) -> int:
    """Measure the size of ``rows`` in bytes."""
    return rows.selectExpr(total_bytes_expr(rows)).first()[0]


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_BYTES


def hot_key_threshold(rows: DataFrame, total: int) -> int:
    """Return the maximum number of rows of one key that a task should get, given ``total`` rows.

    The threshold is a fraction of the average rows per task. The number of hot keys and of their
    salt buckets is therefore bounded by the task count rather than the data volume.
    """
    return max(
        MIN_SHARE_ROWS,
        total // (SHARES_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the left side's key columns."""
    aliases = {column: f"_right_{column}" for column in key}
    condition = " and ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table`` on ``key``, using null-safe equality.

    ``table`` is materialized and measured, unless the caller has done so and passes its ``size``.
    A small table is broadcast to avoid shuffling ``rows``. Otherwise hot keys are salted.
    """
    if size is None:
        table = materialize(table)
        size = measure_size_bytes(table)
    if fits_broadcast(size):
        return join_null_safe(rows, broadcast(table), key, how)
    return salted_join(rows, table.hint("merge"), key, hot_keys(rows, key), how)


def hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the keys whose row count exceeds :func:`hot_key_threshold`, or None if none do.

    ``_shares`` holds the number of salt buckets for each key.
    """
    counts = aggregate(rows, key, _rows="count(1)")
    # Collapse all low-frequency keys into one row, so that the same pass yields the total count.
    candidate_expr = (
        f"if(_rows > {MIN_SHARE_ROWS}, struct({', '.join(key)}), null) as _key"
    )
    counts = materialize(
        aggregate(counts.selectExpr("*", candidate_expr), ["_key"], _rows="sum(_rows)")
    )
    stats = counts.selectExpr(
        "sum(_rows) as total", "max(if(_key is null, 0, _rows)) as largest"
    )
    total, max_key_rows = stats.na.fill(0).first()
    threshold = hot_key_threshold(rows, total)
    if max_key_rows <= threshold:
        return None
    hot = counts.filter(f"_key is not null and _rows > {threshold}")
    return hot.selectExpr("_key.*", f"ceil(_rows / {threshold}) as _shares")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting the ``hot`` keys in ``rows`` and replicating them in ``table``.

    The salt is derived from the row's source partition id. Unlike a hash it can separate identical
    rows, and unlike a random number it is deterministic across task retries.
    """
    if hot is None:
        return join_null_safe(rows, table, key, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = join_null_safe(df, broadcast(hot), key, "left")
        return joined.selectExpr(*df.columns, f"{salt_expr} as _salt")

    salted = add_salt(rows, "spark_partition_id() % coalesce(_shares, 1)")
    replicated = add_salt(table, "explode(sequence(0L, coalesce(_shares, 1) - 1))")
    return join_null_safe(salted, replicated.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )
