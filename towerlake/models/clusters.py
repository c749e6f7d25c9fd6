"""Cluster regions by daily load profile to provide cold-start baselines for new regions."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.functions.sums import is_finite, stable_sum
from towerlake.runtime import run_concurrently

_HOURS = range(24)


def build_load_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each region's ``profile``: the fraction of its volume in each hour of day.

    Regions without a finite, positive total volume are excluded.
    """
    total = F.col("total")
    shares = F.transform(
        F.lit(list(_HOURS)),
        lambda hour: F.coalesce(F.try_element_at("volumes", hour), F.lit(0.0)) / total,
    )
    return (
        hourly.groupBy("region", F.hour("event_hour_utc").alias("hour"))
        .agg(stable_sum("total_data_volume_mb").alias("volume"))
        .groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "volume"))).alias(
                "volumes"
            ),
            stable_sum("volume").alias("total"),
        )
        .filter(is_finite(total) & (total > 0))
        .select("region", shares.alias("profile"))
    )


def _fit_kmeans(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Run k-means until assignments converge, so each region belongs to its nearest centroid.

    Uses the row solver because Spark's block solver fails when there are fewer distinct profiles
    than clusters.
    """
    kmeans = KMeans(k=clusters, tol=0.0, maxIter=300, seed=seed, solver="row")
    return kmeans.setPredictionCol("cluster_id").fit(points)


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, num_inits: int = 4
) -> DataFrame:
    """Add a k-means ``cluster_id`` and the Euclidean ``distance`` to the cluster centroid.

    A single run can converge to a local optimum that merges two load patterns, so the lowest-cost
    model of ``num_inits`` runs is used. Materialise ``profiles`` first, as it is read repeatedly.
    """
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    fit_jobs = (
        partial(_fit_kmeans, points, clusters, seed) for seed in range(num_inits)
    )
    best_model = min(
        run_concurrently(points.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    assigned = best_model.transform(points).drop("features")
    centroid = F.expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})")
    centroids = assigned.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with("profile", "mean", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        assigned.join(centroids, "cluster_id")
        .withColumn("distance", distance)
        .drop("mean")
    )
