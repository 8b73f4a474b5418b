"""Test the reports that can be expressed in SQL against DuckDB."""

import pytest

from hoopmart.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_duckdb

REFERENCE_SQL = {
    queries.repeated_bytes: queries_sql.REPEATED_BYTES,
    queries.document_quality: queries_sql.DOCUMENT_QUALITY,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        query(spark, str(data_dir)), run_duckdb(data_dir, REFERENCE_SQL[query])
    )
