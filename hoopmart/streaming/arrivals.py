"""A checkpointed streaming source that reads incoming Parquet files in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hoopmart.schemas import TableSpec
from hoopmart.session import new_scratch_path, ensure_min_partitions, unsorted_writes
from hoopmart.sources.inputs import input_schema

REPLAY_BATCHES = 3
STATE_PARTITIONS = 4

# Called with a micro-batch and its batch ID, which is stable across retries.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of the files that land in ``folder`` for the table ``spec``.

    ``progress`` is the checkpoint location, where a single consumer tracks its processed files.
    """

    spark: SparkSession
    spec: TableSpec
    folder: str
    progress: str
    files_per_batch: int | None = None

    def drain(self, handler: BatchHandler) -> None:
        """Process all files that arrived since the last checkpoint with ``handler``, then stop."""
        self._run(self._stream(self.spark), "append", handler)

    def drain_totals(
        self, aggregate: Callable[[DataFrame], DataFrame], handler: BatchHandler
    ) -> None:
        """Like :meth:`drain`, but pass ``handler`` a small running ``aggregate`` of all rows so far.

        Every state partition is checkpointed after each batch, so the stream runs in a separate
        session with few shuffle partitions. Partial aggregation still happens map-side.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
        self._run(aggregate(self._stream(session)), "complete", handler)

    def _stream(self, session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(input_schema(self.spec))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def _run(
        self, stream_df: DataFrame, output_mode: str, handler: BatchHandler
    ) -> None:
        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch_df, f"{query_id}-{batch_number}")

        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=self.progress
        ).awaitTermination()


def replay_table(
    spark: SparkSession, spec: TableSpec, path: str, num_batches: int = REPLAY_BATCHES
) -> FileStreamSource:
    """Replay the table at ``path`` unchanged as a file stream, to rebuild a streaming job's output.

    Files are streamed in place. If there are fewer files than batches, the rows are first
    hash-partitioned into new files. Either way, versions of a record arrive in no guaranteed order.
    """
    df = spark.read.schema(input_schema(spec)).parquet(path)
    scratch_dir = new_scratch_path(spark, "replay")
    if (num_files := len(df.inputFiles())) >= num_batches:
        return FileStreamSource(
            spark,
            spec,
            path,
            f"{scratch_dir}/progress",
            math.ceil(num_files / num_batches),
        )
    landing_dir = f"{scratch_dir}/landing"
    bucketed_df = ensure_min_partitions(df).withColumn(
        "arrival", expr(f"pmod(xxhash64(*), {num_batches})")
    )
    with unsorted_writes(spark):
        bucketed_df.write.partitionBy("arrival").parquet(landing_dir)
    num_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    if not num_files:
        # An empty file still triggers a batch, which lets the consumer create its empty tables.
        df.write.parquet(f"{landing_dir}/arrival=0")
    return FileStreamSource(
        spark,
        spec,
        landing_dir,
        f"{scratch_dir}/progress",
        math.ceil(num_files / num_batches),
    )
