"""Test partitioned writes that share a Spark session with a concurrent table write."""

from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from hoopmart.jobs.embed import split_into_chunks
from hoopmart.schemas import RAW_TEAM_LOGS
from hoopmart.session import MAX_FILE_WRITERS_KEY, unsorted_writes
from hoopmart.sources.inputs import input_path, read_input
from hoopmart.streaming.arrivals import replay_table
from tests.compare import assert_same_rows


@pytest.fixture
def setting_survived(spark, monkeypatch):
    """End a concurrent write as a partitioned write starts; record if the config stays set."""
    original_partition_by = DataFrameWriter.partitionBy
    outcomes = []
    with ExitStack() as concurrent_write:
        concurrent_write.enter_context(unsorted_writes(spark))

        def patched_partition_by(writer, *columns):
            if columns:
                concurrent_write.close()
                outcomes.append(spark.conf.get(MAX_FILE_WRITERS_KEY, None) is not None)
            return original_partition_by(writer, *columns)

        monkeypatch.setattr(DataFrameWriter, "partitionBy", patched_partition_by)
        yield outcomes


def test_replay_table_keeps_config_when_concurrent_write_ends(
    spark, odd_tables, setting_survived
):
    arrivals = replay_table(spark, RAW_TEAM_LOGS, input_path(odd_tables, RAW_TEAM_LOGS))
    replayed_df = spark.read.parquet(arrivals.folder).drop("arrival")
    assert_same_rows(replayed_df, read_input(spark, odd_tables, RAW_TEAM_LOGS))
    assert setting_survived == [True]


def test_split_into_chunks_keeps_config_when_concurrent_write_ends(
    spark, setting_survived
):
    texts_df = spark.range(10).selectExpr("string(id) as summary")
    chunked_rows = [
        row for chunk_df in split_into_chunks(texts_df, 5) for row in chunk_df.collect()
    ]
    assert sorted(chunked_rows) == sorted(texts_df.collect())
    assert setting_survived == [True]
