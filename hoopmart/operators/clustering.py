"""k-means clustering over an array column, using Spark MLlib."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from hoopmart.functions.vectors import distance
from hoopmart.session import run_in_parallel, materialize

MAX_ITERATIONS = 30
NUM_INITS = 3
# A standard deviation this small relative to the mean is rounding error in a constant column.
STDDEV_EPSILON = 1e-12


def standardize(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Add an array of ``columns`` scaled to zero mean and unit variance. Constant ones become 0."""
    df = materialize(df)
    moments = df.selectExpr(
        *(f"array(avg({c}), stddev_pop({c}))" for c in columns)
    ).first()
    scaled_exprs = [
        (
            f"({column} - {mean!r}D) / {stddev!r}D"
            if stddev and stddev > STDDEV_EPSILON * abs(mean)
            else "0D"
        )
        for column, (mean, stddev) in zip(columns, moments)
    ]
    return df.selectExpr("*", f"array({', '.join(scaled_exprs)}) as {output_col}")


def has_multiple_values(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` has at least two distinct values, which Spark's k-means requires."""
    return bool(df.selectExpr(f"min({column}) != max({column})").first()[0])


def assign_clusters(
    df: DataFrame, column: str, num_clusters: int, num_inits: int = NUM_INITS
) -> DataFrame:
    """Add ``cluster_id``, ``cluster_size`` and the ``distance`` to the row's cluster centroid.

    Produces at most ``num_clusters`` clusters, from the best of ``num_inits`` differently seeded runs.
    """
    points = materialize(df.withColumn("features", array_to_vector(column)))
    if num_clusters == 1 or not has_multiple_values(points, column):
        assigned = points.withColumn("prediction", lit(0))
    else:
        estimators = [
            KMeans(k=num_clusters, maxIter=MAX_ITERATIONS, seed=seed)
            for seed in range(num_inits)
        ]
        models = run_in_parallel(
            df.sparkSession, lambda estimator: estimator.fit(points), estimators
        )
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    centroids = assigned.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("_mean"),
        expr("count(1) as cluster_size"),
    )
    return assigned.join(broadcast(centroids), "prediction").selectExpr(
        *df.columns,
        "bigint(prediction) as cluster_id",
        "cluster_size",
        f"{distance(column, '_mean')} as distance",
    )
