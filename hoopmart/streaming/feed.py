"""Streaming ingestion of feed responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hoopmart.operators.keys import union_all
from hoopmart.schemas import FEED_LEDGER, RAW_TABLES, TableSpec
from hoopmart.session import run_in_parallel
from hoopmart.sources.feed import extract_responses
from hoopmart.sources.warehouse import Warehouse
from hoopmart.streaming.arrivals import FileStreamSource


def stream_feed(source: FileStreamSource, warehouse: Warehouse) -> None:
    """Append rows from accepted responses to the raw tables and record each response's status.

    Appends are tagged with the batch ID, so a retried batch overwrites its own rows. The ledger
    is written last and acts as the batch's commit marker.
    """
    warehouse.create_missing_tables()
    ledger = warehouse.table(FEED_LEDGER)

    def load_table(
        responses_df: DataFrame, batch_id: str, spec: TableSpec
    ) -> DataFrame:
        extracted = extract_responses(responses_df, spec)
        if extracted.any_accepted:
            warehouse.table(spec).append(
                extracted.rows.select(spec.stored_columns), batch_id
            )
        return extracted.verdicts.withColumnRenamed("source_id", "response_id")

    def process_batch(responses_df: DataFrame, batch_id: str) -> None:
        if ledger.has_batch(batch_id):
            return
        status_dfs = run_in_parallel(
            warehouse.spark, partial(load_table, responses_df, batch_id), RAW_TABLES
        )
        entries_df = responses_df.join(
            union_all(status_dfs), "response_id", "left"
        ).selectExpr(
            "response_id",
            "endpoint",
            "case accepted when true then 'loaded' when false then 'rejected'"
            " else 'skipped' end as status",
            "if(accepted, row_count, 0) as rows_loaded",
        )
        ledger.append(entries_df, batch_id)

    source.drain(process_batch)
