"""Reports on trip duration, peak concurrency and wait time between trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import SERVICES, YELLOW
from farelake.functions.clock import (
    SECONDS_PER_DAY,
    to_date,
    from_epoch_seconds,
    to_epoch_seconds,
    with_duration,
)
from farelake.operators.quantiles import MEDIAN_RANK, nearest_rank, values_at_ranks
from farelake.operators.timelines import (
    compute_daily_peak_concurrency,
    compute_time_to_next_event,
)
from farelake.operators.zones import ROUTE_KEYS, enrich_totals_with_zones
from farelake.sources.tables import read_services, read_zones, with_source_id_names


def compute_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact median and p90 of positive durations per service and route between zones in the lookup."""
    valid_trips = (
        with_duration(trips)
        .filter("duration_seconds > 0")
        .dropna(subset=list(ROUTE_KEYS))
    )
    ranks = {"median_seconds": MEDIAN_RANK, "p90_seconds": nearest_rank(9, 10)}
    route_stats = values_at_ranks(
        valid_trips, ["service", *ROUTE_KEYS], "duration_seconds", ranks
    ).withColumnRenamed("n", "trips")
    return enrich_totals_with_zones(route_stats, zones).select(route_stats.columns)


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute peak trip concurrency and its timestamp per service and pickup day, excluding trips longer than a day."""
    valid_trips = with_duration(trips).filter(
        F.col("duration_seconds").between(1, SECONDS_PER_DAY)
    )
    intervals = valid_trips.select(
        "service",
        to_epoch_seconds("pickup_datetime").alias("pickup"),
        to_epoch_seconds("dropoff_datetime").alias("dropoff"),
    )
    peaks = compute_daily_peak_concurrency(
        intervals, "service", "pickup", "dropoff"
    ).withColumn("peak_at", from_epoch_seconds("second"))
    return peaks.select(
        "service",
        to_date("peak_at").alias("pickup_date"),
        F.col("peak").alias("peak_trips"),
        "peak_at",
    )


def compute_pickup_waits(trips: DataFrame) -> DataFrame:
    """Compute the dropoff count and median wait until the next pickup, per zone and dropoff hour.

    ``followed`` counts the dropoffs that have a subsequent pickup in the same zone.
    """

    def select_events(trip_end: str) -> DataFrame:
        valid_trips = trips.filter(
            f"{trip_end}_locationid IS NOT NULL AND {trip_end}_datetime IS NOT NULL"
        )
        return valid_trips.select(
            f"{trip_end}_locationid", to_epoch_seconds(f"{trip_end}_datetime")
        ).toDF("locationid", "second")

    group_cols = ["locationid", "dropoff_hour"]
    hour = F.expr(f"int(pmod(second, {SECONDS_PER_DAY}) DIV 3600)")
    dropoffs = select_events("dropoff")
    waits = compute_time_to_next_event(
        dropoffs, select_events("pickup"), "locationid", "second"
    ).withColumn("dropoff_hour", hour)
    medians = values_at_ranks(
        waits,
        group_cols,
        "wait",
        {"median_wait_seconds": MEDIAN_RANK},
        weight="arrivals",
    )
    counts = (
        dropoffs.withColumn("dropoff_hour", hour)
        .groupBy(group_cols)
        .agg(F.count("*").alias("dropoffs"))
    )
    return counts.join(
        medians.withColumnRenamed("n", "followed"), group_cols, "left"
    ).fillna({"followed": 0})


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile travel time between zones, per service."""
    return with_source_id_names(
        compute_travel_times(
            read_services(spark, data_dir, SERVICES), read_zones(spark, data_dir)
        )
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent trips, a lower bound on the active fleet size."""
    return compute_peak_concurrency(read_services(spark, data_dir, SERVICES))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long a yellow cab waits between a dropoff and the next pickup in the same zone."""
    return compute_pickup_waits(read_services(spark, data_dir, [YELLOW]))
