"""k-means with a given initial assignment. MLlib only supports random initialisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 200
# Clustering has converged when at most this fraction of rows would be reassigned.
CONVERGENCE_THRESHOLD = 0.005


def refine_clusters(
    df: DataFrame, features: Sequence[Column], start: Column, k: int
) -> Column:
    """Run Lloyd's algorithm from `start`, each row's initial cluster id from 0 to `k - 1`.

    Returns a column expression on `df` whose sum of squared distances is no greater than that of
    `start`. Each iteration is one aggregation that collects up to `k` rows.
    """
    point = F.array(*features)
    assignment = start
    centroids, _ = _compute_centroids(df, features, assignment, assignment)
    for _ in range(MAX_PASSES):
        next_assignment = _nearest_centroid(
            point, _reseed_empty_clusters(df, point, centroids, k)
        )["cluster_no"]
        had_all_clusters = len(centroids) == k
        centroids, reassigned_fraction = _compute_centroids(
            df, features, next_assignment, assignment
        )
        if reassigned_fraction == 0 or (
            had_all_clusters and reassigned_fraction <= CONVERGENCE_THRESHOLD
        ):
            return assignment
        assignment = next_assignment
    raise ArithmeticError(f"The clusters did not settle in {MAX_PASSES} passes")


def _compute_centroids(
    df: DataFrame,
    features: Sequence[Column],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[dict[int, list[float]], float]:
    """Return the centroid of each non-empty cluster and the fraction of rows reassigned."""
    cluster_stats = (
        df.withColumn("_cluster", assignment)
        .groupBy("_cluster")
        .agg(
            F.array(*map(F.avg, features)).alias("centre"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("_cluster") != previous_assignment).alias("n_moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.n_moved for row in cluster_stats) / sum(
        row.n_rows for row in cluster_stats
    )
    return {row["_cluster"]: row.centre for row in cluster_stats}, reassigned_fraction


def _reseed_empty_clusters(
    df: DataFrame, point: Column, centroids: dict[int, list[float]], k: int
) -> dict[int, list[float]]:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    centroids = dict(centroids)
    for cluster_no in sorted(set(range(k)) - set(centroids)):
        distance_and_point = F.struct(
            _nearest_centroid(point, centroids)["distance"], point.alias("point")
        )
        centroids[cluster_no] = df.agg(F.max(distance_and_point)["point"]).first()[0]
    return centroids


def _nearest_centroid(point: Column, centroids: dict[int, list[float]]) -> Column:
    def build_distance_struct(cluster_no: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            (point[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(cluster_no).alias("cluster_no")
        )

    return F.array_min(
        F.array(*(build_distance_struct(*item) for item in centroids.items()))
    )
