"""Helpers for reading rows as tuples and comparing them with brute-force results."""

from collections import Counter

import pyarrow.parquet as pq


def stored_rows(data_dir, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_texts(data_dir) -> list[tuple]:
    return stored_rows(data_dir, "documents", "doc_id", "text")


def assert_rows(actual_df, expected: list[tuple]) -> None:
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
