"""SparkSession setup, shared scratch storage and job execution helpers."""

from __future__ import annotations

import json
import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS_PER_TASK = 16

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_active_unsorted_writes: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Any other Spark 4 session works too."""
    builder = SparkSession.builder.appName("hoopmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, on storage shared by all executors.

    On a cluster, set it with ``spark.checkpoint.dir``. Only a local-mode session without that
    setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hoopmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as scratch Parquet files and read them back.

    Unlike a checkpoint, the result has accurate size statistics and supports pruning. Iterative
    self-joins need this: a checkpoint inherits its size estimate, which would square each iteration.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a function that fetches its metrics after it is written.

    Metrics are named SQL aggregates that yield numbers, strings or arrays of either. They need no
    extra pass over the data.
    """
    observation = Observation()
    struct_args = ", ".join(
        f"'{name}', {agg_expr}" for name, agg_expr in metrics.items()
    )
    metrics_json = to_json(
        expr(f"named_struct({struct_args})"), {"ignoreNullFields": "false"}
    )
    rows = rows.observe(observation, metrics_json.alias("totals"))
    return rows, lambda: json.loads(observation.get["totals"])


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize_as_table` and also return ``metrics`` (see :func:`observe_metrics`)."""
    rows, get_metrics = observe_metrics(rows, **metrics)
    return materialize_as_table(rows), get_metrics()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so partitioned writes skip the per-task sort.

    Spark only exposes this as a session config, so it is reference-counted and unset when the last
    thread exits. A value already set on the session is left unchanged. Any partitioned write that
    may run concurrently with another must also use this context: if planned without a sort, it
    fails when the config is unset before it starts.
    """
    with _writers_lock:
        if manages_config := spark in _active_unsorted_writes or not spark.conf.get(
            MAX_FILE_WRITERS_KEY, None
        ):
            spark.conf.set(MAX_FILE_WRITERS_KEY, MAX_FILE_WRITERS_PER_TASK)
            _active_unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if manages_config:
            with _writers_lock:
                _active_unsorted_writes[spark] -= 1
                if not _active_unsorted_writes[spark]:
                    del _active_unsorted_writes[spark]
                    spark.conf.unset(MAX_FILE_WRITERS_KEY)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism, only if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow so reads need no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel[Result](
    spark: SparkSession, func: Callable[..., Result], *iterables: Iterable
) -> list[Result]:
    """Like ``map``, but run the Spark jobs concurrently. Wait for all calls, even if one fails."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in zip(*iterables)
        ]
    return [future.result() for future in futures]
