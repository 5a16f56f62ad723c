"""K-means clustering on an array column."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.session import run_concurrently
from highstreet.workspace import ScratchTable


def with_clusters(
    df: DataFrame,
    features_column: str,
    cluster_column: str,
    max_clusters: int,
    restarts: int = 1,
    max_iterations: int = 50,
) -> DataFrame:
    """Add a cluster ID column using the lowest-cost model from `restarts` k-means runs.

    Uses fewer than `max_clusters` clusters only if there are fewer rows or all points are identical.
    """
    features_hash = F.xxhash64(features_column)
    points_table = ScratchTable(
        df, "points", varied=F.min(features_hash) != F.max(features_hash)
    )
    num_clusters = min(max_clusters, points_table.size)
    # Spark's k-means fails when all points are identical.
    if num_clusters < 2 or not points_table.metrics["varied"]:
        return points_table.rows.withColumn(cluster_column, F.lit(0))

    points = points_table.rows.withColumn(
        "features", array_to_vector(F.col(features_column))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            predictionCol=cluster_column,
            maxIter=max_iterations,
            seed=seed,
        ).fit(points)

    models = run_concurrently(df.sparkSession, fit, range(1, restarts + 1))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
