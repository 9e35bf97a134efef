"""Data quality tests for the staging models and their keys."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES, SERVICES
from farelake.functions.macros import PAYMENT_TYPES, trip_key
from farelake.operators.combine import union_all
from farelake.operators.joins import join_null_safe, prefilter_by_broadcast
from farelake.operators.zones import enrich_trips_with_zones
from farelake.plans.warehouse.staging import read_staged
from farelake.sources.tables import with_service_column, read_services, read_zones
from farelake.workspace import materialize_to_parquet

# Failure condition for each row-level test. A row passes if the condition evaluates to null.
ROW_TESTS = {
    "vendorid_not_null": "vendorid IS NULL",
    "pickup_not_null": "pickup_datetime IS NULL",
    "payment_type_accepted": f"payment_type NOT IN {tuple(PAYMENT_TYPES)}",
    "pickup_zone_known": "pickup_locationid IS NOT NULL AND pickup_listed IS NULL",
    "dropoff_zone_known": "dropoff_locationid IS NOT NULL AND dropoff_listed IS NULL",
    "dropoff_not_before_pickup": "dropoff_datetime < pickup_datetime",
}

# The natural key hashed into ``tripid``. Grouping by these columns is equivalent and shuffles far less data.
TRIP_KEY = ("vendorid", "pickup_datetime")
ROWS_PER_TASK = 500_000


def check_staged_trips(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Run the row-level tests and ``tripid_unique`` in one scan. Return one row per test, even for empty input."""
    enriched = enrich_trips_with_zones(
        staged, zones.withColumn("listed", F.lit(True)), ["listed"], how="left"
    )
    per_key = enriched.groupBy(*TRIP_KEY).agg(
        F.expr("count(*) AS trips"),
        *[
            F.expr(f"count_if({condition}) AS {test}")
            for test, condition in ROW_TESTS.items()
        ],
    )
    totals = per_key.selectExpr(
        "coalesce(sum(trips), 0) AS rows_checked",
        "coalesce(sum(if(trips > 1, trips, 0)), 0) AS tripid_unique",
        *[f"coalesce(sum({test}), 0) AS {test}" for test in ROW_TESTS],
    )
    results = totals.unpivot("rows_checked", None, "test_name", "failures")
    return results.selectExpr(
        "test_name", "rows_checked", "failures", "failures = 0 AS passed"
    )


def find_duplicate_trip_keys(
    trips: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the duplicate ``tripid`` values per service. ``distinct_rows`` is 1 when the rows are exact duplicates.

    Records are compared in partitions of about ``rows_per_task`` rows. Spark would size partitions by compressed
    bytes, leaving millions of keys in one task's memory. Hot keys above that row count are spread across tasks.
    """
    key_cols = ["service", *TRIP_KEY]
    record_cols = [name for name in trips.columns if name != "file_month"]
    num_partitions = max(
        math.ceil(trips.count() / rows_per_task),
        trips.sparkSession.sparkContext.defaultParallelism,
    )
    duplicate_keys = materialize_to_parquet(
        trips.groupBy(key_cols).count().filter("count > 1")
    )
    # Partition by a hash column: using the key itself causes a second shuffle if part of it is constant (one service).
    trips = prefilter_by_broadcast(trips, duplicate_keys.select(key_cols)).withColumn(
        "_key_hash", F.hash(*key_cols)
    )
    # Safe to broadcast: there are fewer hot keys than partitions.
    hot_keys = F.broadcast(
        duplicate_keys.filter(F.col("count") > rows_per_task).select(key_cols)
    )
    hot_key_trips = join_null_safe(trips, hot_keys, key_cols, "left_semi")
    repartitioned = join_null_safe(trips, hot_keys, key_cols, "left_anti").repartition(
        num_partitions, "_key_hash"
    )
    # dense_rank reuses the existing partitioning, whereas a second distinct count would add a shuffle.
    ranked = repartitioned.withColumn(
        "_rank",
        F.dense_rank().over(
            Window.partitionBy("_key_hash", *key_cols).orderBy(record_cols)
        ),
    )

    def summarize_duplicates(df: DataFrame, distinct_rows: Column) -> DataFrame:
        counts = {
            "row_count": F.count("*"),
            "distinct_rows": distinct_rows.cast("bigint"),
            "file_months": F.count_distinct("file_month"),
        }
        per_key = df.groupBy("_key_hash", *key_cols).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
        return per_key.filter("row_count > 1").selectExpr(
            "service", f"{trip_key(*TRIP_KEY)} AS tripid", *counts
        )

    return union_all(
        [
            summarize_duplicates(ranked, F.max("_rank")),
            summarize_duplicates(
                hot_key_trips, F.count_distinct(F.struct(record_cols))
            ),
        ]
    )


def find_unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return null and unmatched location ids per service and trip end, with trip counts and file month ranges."""
    trip_ends = trips.selectExpr(
        "service",
        "file_month",
        "stack(2, 'pickup', pickup_locationid, 'dropoff', dropoff_locationid) AS (trip_end, locationid)",
    )
    location_stats = trip_ends.groupBy("service", "trip_end", "locationid").agg(
        F.count("*").alias("trips"),
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
    )
    return location_stats.join(zones, "locationid", "left_anti").select(
        location_stats.columns
    )


def staging_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test both cab staging models for uniqueness, nulls, accepted values, valid zone ids and timestamp order."""
    zones = read_zones(spark, data_dir)
    return union_all(
        with_service_column(
            service, check_staged_trips(read_staged(spark, data_dir, [service]), zones)
        )
        for service in CAB_SERVICES
    )


def tripid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the surrogate keys shared by multiple trips of the same service."""
    return find_duplicate_trip_keys(read_services(spark, data_dir, CAB_SERVICES))


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the location ids whose trips are silently dropped by an inner join to the zone lookup."""
    return find_unmatched_locations(
        read_services(spark, data_dir, SERVICES), read_zones(spark, data_dir)
    )
