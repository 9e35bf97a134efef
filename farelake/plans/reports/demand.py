"""Trip demand reports by location and time. Trips are aggregated before any joins or window functions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES, SERVICES, YELLOW, Service
from farelake.functions.clock import to_date, iso_weekday, truncate_to_month
from farelake.functions.labels import coalesce_unknown, zone_pair_label
from farelake.functions.predicates import between_days
from farelake.operators.ranking import share_of
from farelake.operators.zones import ROUTE_KEYS, enrich_totals_with_zones
from farelake.sources.tables import read_services, read_zones, with_source_id_names

FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2021, 7, 31)


def compute_service_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each service's share of pickups per month and borough. Missing boroughs are labelled ``Unknown``."""
    dated_trips = trips.filter("pickup_datetime IS NOT NULL")
    per_zone = dated_trips.groupBy(
        truncate_to_month("pickup_datetime").alias("pickup_month"),
        "pickup_locationid",
        "service",
    ).count()
    return (
        enrich_totals_with_zones(per_zone, zones, ["borough"], ["pickup"], "left")
        .groupBy(
            "pickup_month",
            coalesce_unknown("pickup_borough").alias("borough"),
            "service",
        )
        .agg(F.sum("count").alias("trips"))
        .withColumn("share", share_of("trips", "pickup_month", "borough"))
    )


def count_trips_by_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per (pickup, dropoff) pair of ids found in the zone lookup, and add a readable ``route`` label."""
    routes = enrich_totals_with_zones(
        trips.groupBy(*ROUTE_KEYS).agg(F.count("*").alias("trips")), zones, ["zone"]
    )
    return routes.select(
        *ROUTE_KEYS,
        zone_pair_label("pickup_zone", "dropoff_zone").alias("route"),
        "trips"
    )


def rank_top_destinations(
    trips: DataFrame, zones: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each pickup zone's ``top_n`` destinations with their share of its trips. Break ties by ascending id."""
    rank_window = Window.partitionBy("pickup_locationid").orderBy(
        F.desc("trips"), "dropoff_locationid"
    )
    ranked = count_trips_by_route(trips, zones).select(
        "pickup_locationid",
        F.row_number().over(rank_window).alias("place"),
        "dropoff_locationid",
        "route",
        "trips",
        share_of("trips", "pickup_locationid").alias("share"),
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_volume_trend(
    trips: DataFrame, services: Sequence[Service], first_day: date, last_day: date
) -> DataFrame:
    """Count trips per service for every day in the range, with a 7-day moving average and week-over-week change."""
    daily_counts = (
        trips.filter(between_days("pickup_datetime", first_day, last_day))
        .groupBy("service", to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count("*").alias("trips"))
    )
    date_spine = (
        trips.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.lit([service.name for service in services])).alias("service")
        )
        .withColumn(
            "pickup_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
    )
    service_window = Window.partitionBy("service").orderBy("pickup_date")
    return (
        date_spine.join(daily_counts, ["service", "pickup_date"], "left")
        .fillna({"trips": 0})
        .withColumn(
            "avg_7_days", F.avg("trips").over(service_window.rowsBetween(-6, 0))
        )
        .withColumn(
            "change_vs_last_week",
            F.col("trips") - F.lag("trips", 7).over(service_window),
        )
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow per zone and hour of the week.

    Each trip end is counted independently, provided its own location id and timestamp are non-null.
    """
    trip_ends = trips.selectExpr(
        """stack(2, pickup_locationid, pickup_datetime, true, dropoff_locationid, dropoff_datetime, false)
           AS (locationid, moment, is_pickup)"""
    )
    return (
        trip_ends.dropna()
        .groupBy(
            "locationid",
            iso_weekday("moment").alias("iso_weekday"),
            F.hour("moment").alias("hour_of_day"),
        )
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .selectExpr("*", "dropoffs - pickups AS net_inflow")
    )


def service_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yellow, green and for-hire shares of pickups per borough and month."""
    return compute_service_shares(
        read_services(spark, data_dir, SERVICES), read_zones(spark, data_dir)
    )


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three yellow trip destinations for each pickup zone."""
    return with_source_id_names(
        rank_top_destinations(
            read_services(spark, data_dir, [YELLOW]), read_zones(spark, data_dir)
        )
    )


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each service's daily trip count over the backfilled months, including days with no trips."""
    return compute_volume_trend(
        read_services(spark, data_dir, SERVICES), SERVICES, FIRST_DAY, LAST_DAY
    )


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net cab inflow per zone and hour of the week to identify surpluses and shortages."""
    return compute_net_flow(read_services(spark, data_dir, CAB_SERVICES))
