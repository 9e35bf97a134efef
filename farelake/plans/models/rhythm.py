"""Clustering of zones by hourly pickup profile, e.g. into commuter, office and nightlife areas."""

from functools import partial
from itertools import batched

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import YELLOW
from farelake.operators.zones import enrich_totals_with_zones
from farelake.sources.tables import read_services, read_zones
from farelake.workspace import checkpoint_dataframe, run_concurrently

CONCURRENT_RESTARTS = 4
MAX_RESTARTS = 32
MAX_ITERATIONS = 500
# k-means samples its initial centroids per partition, so fixed partitioning makes the result reproducible.
PROFILE_PARTITIONS = 2


def build_hourly_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int
) -> DataFrame:
    """Return ``trips`` and 24 hourly ``shares`` for each zone in the lookup with at least ``min_trips`` pickups."""
    per_zone = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy("pickup_locationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pickup_locationid")
        .agg(
            F.expr("sum(count) AS trips"),
            F.expr("map_from_entries(collect_list(struct(hour, count))) AS by_hour"),
        )
    )
    return enrich_totals_with_zones(
        per_zone.filter(F.col("trips") >= min_trips), zones, ends=["pickup"]
    ).selectExpr(
        "pickup_locationid AS locationid",
        "trips",
        "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / trips) AS shares",
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id``, the cluster's smallest zone id. ``num_clusters`` is capped at the distinct profile count."""
    partitioned = profiles.repartition(
        PROFILE_PARTITIONS, "locationid"
    ).sortWithinPartitions("locationid")
    profiles = checkpoint_dataframe(
        partitioned.withColumn("features", array_to_vector("shares"))
    )
    num_clusters = min(num_clusters, profiles.select("shares").distinct().count())
    if num_clusters > 1:
        assignments = _fit_best_kmeans(profiles, num_clusters).transform(profiles)
    else:
        assignments = profiles.withColumn("prediction", F.lit(0))
    cluster_id = F.min("locationid").over(Window.partitionBy("prediction"))
    return assignments.select("locationid", "trips", cluster_id.alias("cluster_id"))


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost converged model with no empty clusters."""
    for seeds in batched(range(MAX_RESTARTS), CONCURRENT_RESTARTS):
        estimators = [
            KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=MAX_ITERATIONS)
            for seed in seeds
        ]
        models = run_concurrently(
            profiles.sparkSession,
            *[partial(kmeans.fit, profiles) for kmeans in estimators],
        )
        converged = [
            model for model in models if model.summary.numIter < MAX_ITERATIONS
        ]
        valid = [
            model
            for model in converged
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ]
        if valid:
            return min(valid, key=lambda model: round(model.summary.trainingCost, 9))
    raise RuntimeError(
        f"k-means settled on no division into {num_clusters} non-empty clusters"
    )


def cluster_zones_by_rhythm(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster the zones with at least ``min_trips`` yellow pickups by their hourly pickup profile."""
    profiles = build_hourly_profiles(
        read_services(spark, data_dir, [YELLOW]), read_zones(spark, data_dir), min_trips
    )
    return cluster_profiles(profiles, num_clusters)
