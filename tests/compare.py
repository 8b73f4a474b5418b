"""Helpers for order-insensitive comparison of results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(data_dir, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"create view {table_path.stem} as from '{table_path}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, allowing floating-point error from summation order."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"


def assert_valid_clustering(points, labels, distances, spread_left: float) -> None:
    """Assert that distances are to the assigned centroid, which is almost always the nearest.

    ``spread_left`` is the maximum ratio of the within-cluster to the total sum of squares.
    """
    if not len(points):
        return
    points, (cluster_ids, labels) = np.array(points), np.unique(
        labels, return_inverse=True
    )
    centroids = np.array(
        [points[labels == label].mean(0) for label in range(len(cluster_ids))]
    )
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distance_matrix[np.arange(len(points)), labels]
    assert np.allclose(distances, assigned_distances, atol=1e-7, rtol=0)
    assert np.mean(assigned_distances <= distance_matrix.min(1) + 1e-9) >= 0.95
    assert (
        np.square(assigned_distances).sum()
        <= spread_left * np.square(points - points.mean(0)).sum()
    )


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(value):
    if isinstance(value, list):
        return (1, repr(value))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return repr(got) == repr(wanted)
