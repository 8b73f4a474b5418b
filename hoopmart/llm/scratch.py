"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hoopmart.session import new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Save = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table, which is retained because the returned DataFrame reads it."""
    return _write(df, new_scratch_path(df.sparkSession, "result"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a function like :func:`materialize` that writes to a new directory, deleted on exit."""
    scratch_dir = new_scratch_path(spark, "steps")
    table_ids = itertools.count()
    try:
        yield lambda df: _write(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up shuffle files that are no longer needed."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
