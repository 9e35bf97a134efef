"""Basic summary reports, each a single aggregation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES, SERVICES
from farelake.functions.clock import to_date, truncate_to_day
from farelake.functions.labels import month_label, year_label
from farelake.functions.money import mean_money, sum_money
from farelake.operators.ranking import largest_first, top_k
from farelake.operators.zones import ROUTE_KEYS, enrich_totals_with_zones
from farelake.plans.reports.demand import count_trips_by_route
from farelake.plans.warehouse.staging import read_staged
from farelake.sources.tables import read_services, read_zones


def _count_trips(trips: DataFrame, *group_cols: str | Column) -> DataFrame:
    return trips.groupBy(*group_cols).agg(F.count("*").alias("trips"))


def total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips across all three services."""
    return _count_trips(read_services(spark, data_dir, SERVICES))


def trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's trips per file month, with the labels used in directory, file and monthly table names."""
    return _count_trips(
        read_services(spark, data_dir, SERVICES), "service", "file_month"
    ).select(
        "service",
        year_label("file_month").alias("year"),
        month_label("file_month").alias("period"),
        month_label("file_month", "_").alias("table_suffix"),
        "trips",
    )


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips across all services per pickup date, without filtering out implausible dates."""
    return _count_trips(
        read_services(spark, data_dir, SERVICES),
        to_date("pickup_datetime").alias("pickup_date"),
    )


def busiest_days(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Find the ``top_n`` days with the most trips."""
    return top_k(
        trips_per_day(spark, data_dir).filter("pickup_date IS NOT NULL"), "trips", top_n
    )


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cab service's daily revenue, keyed by a midnight timestamp as charting tools expect."""
    by_day = read_services(spark, data_dir, CAB_SERVICES).groupBy(
        "service", truncate_to_day("pickup_datetime").alias("day")
    )
    return by_day.agg(sum_money("total_amount").alias("revenue"))


def pickups_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's pickups per location id, including nulls and ids missing from the zone lookup."""
    return _count_trips(
        read_services(spark, data_dir, SERVICES), "service", "pickup_locationid"
    )


def _count_pickups_by(
    spark: SparkSession, data_dir: str, group_col: Column
) -> DataFrame:
    pickups = pickups_per_zone(spark, data_dir)
    zones = read_zones(spark, data_dir)
    enriched = enrich_totals_with_zones(pickups, zones, ["borough", "zone"], ["pickup"])
    return enriched.groupBy(group_col).agg(F.sum("trips").alias("trips"))


def pickups_per_zone_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per lowercased zone name, combining ids that share a name just as a lookup by name does."""
    return _count_pickups_by(spark, data_dir, F.lower("pickup_zone").alias("zone"))


def boroughs_by_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by pickup count in descending order."""
    return largest_first(
        _count_pickups_by(spark, data_dir, F.col("pickup_borough").alias("borough")),
        "trips",
    )


def zones_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of pickup location ids per service and file month."""
    by_month = read_services(spark, data_dir, SERVICES).groupBy("service", "file_month")
    return by_month.agg(F.count_distinct("pickup_locationid").alias("zones"))


def route_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every route travelled between zones in the lookup, with its readable label and trip count."""
    return count_trips_by_route(
        read_services(spark, data_dir, SERVICES), read_zones(spark, data_dir)
    )


def average_fare_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average cab fare per pair of location ids."""
    by_route = read_services(spark, data_dir, CAB_SERVICES).groupBy(*ROUTE_KEYS)
    totals = by_route.agg(
        sum_money("fare_amount").alias("fares"), F.count("fare_amount").alias("priced")
    )
    return totals.select(
        *ROUTE_KEYS, mean_money("fares", "priced").alias("average_fare")
    )


def longest_distance_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum metered cab distance per pickup date, which helps detect faulty meters."""
    by_day = read_services(spark, data_dir, CAB_SERVICES).groupBy(
        to_date("pickup_datetime").alias("pickup_date")
    )
    return by_day.agg(F.max("trip_distance").alias("longest_distance"))


def trips_per_payment_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cab trips per payment code and description, which exposes unmapped codes."""
    return _count_trips(
        read_staged(spark, data_dir, CAB_SERVICES),
        "payment_type",
        "payment_type_description",
    )


def trips_per_hail_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cab trips per service, trip type and e-hail fee. Yellow trips are all street hails without a fee."""
    return _count_trips(
        read_staged(spark, data_dir, CAB_SERVICES), "service", "trip_type", "ehail_fee"
    )
