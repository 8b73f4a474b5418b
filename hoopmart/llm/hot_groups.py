"""Add group aggregates to rows of skewed data, where one key may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hoopmart.operators.joins import hot_key_threshold, salted_join
from hoopmart.session import get_shuffle_partitions


def with_group_sizes(df: DataFrame, sizes_df: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to the materialized ``sizes_df``, which holds each relevant ``key``'s ``size``.

    Keys above the hot-key threshold are salted. There are at most a few such keys per task.
    """
    threshold = hot_key_threshold(df, sizes_df.agg(F.sum("size")).first()[0] or 0)
    hot_keys_df = sizes_df.filter(col("size") > threshold).selectExpr(
        key, f"ceil(size / {threshold}) as _shares"
    )
    return salted_join(df, sizes_df, [key], hot_keys_df)


def with_group_min(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add a ``minimum`` column with the smallest ``value_col`` among rows with the same ``key``.

    Every key is salted, so the rows of a hot key are spread across tasks.
    """
    salt = pmod(xxhash64(value_col), lit(get_shuffle_partitions(df.sparkSession)))
    salted_df = df.withColumn("salt", salt).repartition(key, "salt")
    partial_min_df = salted_df.groupBy(key, "salt").agg(
        F.min(value_col).alias("minimum")
    )
    group_min_df = partial_min_df.withColumn(
        "minimum", F.min("minimum").over(Window.partitionBy(key))
    )
    return salted_df.join(group_min_df.hint("merge"), [key, "salt"]).drop("salt")
