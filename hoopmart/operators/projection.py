"""Dimensionality reduction of vectors using principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoopmart.functions.vectors import from_matrix, to_matrix
from hoopmart.operators.keys import aggregate
from hoopmart.session import create_small_df

_PROJECTION_SCHEMA = "mean array<double>, directions array<array<double>>"


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: the ``mean`` vector and the orthonormal principal ``directions``."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def learn(cls, rows: DataFrame, column: str, size: int, kept: int) -> Projection:
        """Fit the top ``kept`` components in one pass. Each task emits only its Gram matrix."""

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Prepend 1 to each vector so one Gram matrix holds the count, sums and cross products.
            moments = np.zeros((size + 1, size + 1))
            for batch in filter(len, batches):
                augmented = np.insert(to_matrix(batch[column]), 0, 1.0, axis=1)
                moments += augmented.T @ augmented
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "value": moments.ravel()}
            )

        partial_sums = rows.select(column).mapInArrow(
            compute_moments, "cell bigint, value double"
        )
        totals = aggregate(partial_sums, ["cell"], total="sum(value)").toArrow()
        moments = np.zeros((size + 1, size + 1))
        moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
        moments /= max(moments[0, 0], 1)
        mean = moments[0, 1:]
        _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        return cls(mean, np.ascontiguousarray(eigenvectors.T[::-1][:kept]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        row = spark.read.schema(_PROJECTION_SCHEMA).parquet(path).first()
        return cls(np.array(row["mean"]), np.array(row["directions"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that later vectors get the same projection."""
        row = (self.mean.tolist(), self.directions.tolist())
        create_small_df(spark, [row], _PROJECTION_SCHEMA).write.parquet(path)

    def apply(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace ``column`` with its ``reduced`` coordinates and squared ``residual`` norm."""
        mean, directions = self.mean, self.directions

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                centered = to_matrix(batch[column]) - mean
                # Multiply row by row so equal vectors get identical results regardless of batching.
                reduced = (centered[:, None, :] @ directions.T)[:, 0]
                residual = np.square(centered - reduced @ directions).sum(axis=1)
                batch = batch.drop_columns(column).append_column(
                    "reduced", from_matrix(reduced)
                )
                yield batch.append_column("residual", pa.array(residual))

        passthrough_fields = rows.drop(column).schema.fields
        new_fields = StructType.fromDDL("reduced array<double>, residual double").fields
        return rows.mapInArrow(project, StructType(passthrough_fields + new_fields))
