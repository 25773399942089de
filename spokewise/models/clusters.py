"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.counts import count_trips
from spokewise.operators.usage import with_hour
from spokewise.storage.scratch import materialize

_HOURS = range(24)
_MAX_STARTS = 20
_MAX_ITERATIONS = 1000


def station_usage_clusters(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster origin stations with at least `min_trips` trips by their hourly share of departures.

    `cluster` is the lowest station id in the cluster, and `distance` is the Euclidean distance to
    its centroid. There are fewer than `n_clusters` only if there are fewer distinct profiles.
    """
    profiles = materialize(_build_hourly_profiles(trips, min_trips))
    distinct_profiles = profiles.groupBy("profile").agg(F.count("*").alias("stations"))
    if distinct_profiles.count() <= n_clusters:
        assignments = profiles.withColumn("prediction", F.xxhash64("profile"))
    else:
        features = array_to_vector(F.col("profile"))
        model = _fit_kmeans(
            distinct_profiles.withColumn("features", features), n_clusters
        )
        assignments = model.transform(profiles.withColumn("features", features))
    centroids = assignments.groupBy("prediction").agg(
        F.min("start_station").alias("cluster"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    joined = assignments.join(centroids, "prediction")
    return joined.select(
        "start_station", "trips", "cluster", distance.alias("distance")
    )


def _build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    counts = count_trips(with_hour(trips), "start_station", "hour")
    stations = counts.groupBy("start_station").agg(
        F.sum("trips").alias("trips"),
        F.map_from_entries(F.collect_list(F.struct("hour", "trips"))).alias("by_hour"),
    )
    profile = F.transform(
        F.lit(list(_HOURS)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("trips"),
    )
    eligible_stations = stations.filter(F.col("trips") >= min_trips)
    return eligible_stations.select("start_station", "trips", profile.alias("profile"))


def _fit_kmeans(distinct_profiles: DataFrame, n_clusters: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    k_means = KMeans(
        k=n_clusters, tol=1e-9, maxIter=_MAX_ITERATIONS, weightCol="stations"
    )
    for seed in range(_MAX_STARTS):
        model = k_means.setSeed(seed).setInitSteps(2 + seed).fit(distinct_profiles)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means did not converge in {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"k-means found no {n_clusters} non-empty clusters in {_MAX_STARTS} starts"
    )
