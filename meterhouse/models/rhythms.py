"""Clustering of pickup zones by hourly demand profile, for example into commuter, office and nightlife zones."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.logic import all_not_null
from meterhouse.functions.numbers import trip_count
from meterhouse.sources.scratch import materialize

_ZONE = "PULocationID"
_MAX_INIT_ATTEMPTS = 20
_MAX_ITERATIONS = 1_000


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's ``trip_count`` and ``profile``, the fraction of its trips in each of the 24 hours."""
    hourly_counts = (
        trips.filter(all_not_null(_ZONE))
        .groupBy(_ZONE, "pickup_hour")
        .agg(trip_count())
    )
    total = F.sum("trip_count")
    hour_totals = (
        F.sum(F.when(F.col("pickup_hour") == hour, F.col("trip_count")).otherwise(0))
        for hour in range(24)
    )
    return hourly_counts.groupBy(_ZONE).agg(
        total.alias("trip_count"),
        F.array(*(n / total for n in hour_totals)).alias("profile"),
    )


def cluster_zones(trips: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster the zones' hourly profiles with k-means, weighted by trip count and run to convergence.

    A cluster's id is its lowest zone id. There are fewer than ``n_clusters`` clusters only if there are
    fewer distinct profiles. ``centre_distance`` measures how atypical a zone is within its cluster.
    """
    zones = materialize(hourly_profiles(trips)).right_sized()
    points = materialize(
        zones.groupBy("profile")
        .agg(F.sum("trip_count").alias("weight"))
        .sortWithinPartitions("profile")
    )
    if points.size <= n_clusters:
        assignments = zones.withColumns(
            {"cluster": F.col("profile"), "centre_distance": F.lit(0.0)}
        )
    else:
        model = _fit_kmeans(
            points.rows.withColumn("features", array_to_vector(F.col("profile"))),
            n_clusters,
        )
        centroid = F.lit([centroid.tolist() for centroid in model.clusterCenters()])[
            F.col("cluster")
        ]
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        assignments = model.transform(
            zones.withColumn("features", array_to_vector(F.col("profile")))
        )
        assignments = assignments.withColumn("centre_distance", distance)
    cluster_ids = assignments.groupBy("cluster").agg(F.min(_ZONE).alias("cluster_id"))
    labelled_zones = assignments.join(F.broadcast(cluster_ids), "cluster")
    return labelled_zones.select(_ZONE, "trip_count", "cluster_id", "centre_distance")


def _fit_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    k_means = KMeans(
        k=n_clusters,
        tol=1e-9,
        maxIter=_MAX_ITERATIONS,
        weightCol="weight",
        predictionCol="cluster",
    )
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = k_means.setSeed(seed).setInitSteps(2 + seed).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"K-means did not settle in {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"None of {_MAX_INIT_ATTEMPTS} starts of k-means left {n_clusters} clusters with members"
    )
