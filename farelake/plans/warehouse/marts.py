"""The cab trips fact table and the revenue mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES
from farelake.functions.clock import truncate_to_month
from farelake.functions.labels import coalesce_unknown
from farelake.functions.money import sum_money
from farelake.operators.zones import enrich_totals_with_zones, enrich_trips_with_zones
from farelake.plans.warehouse.staging import publish_cab_views, register_sources
from farelake.sources.catalog import create_run_database, replace_table
from farelake.sources.tables import read_services, read_zones

REVENUE_AMOUNTS = ("fare_amount", "tip_amount", "tolls_amount", "total_amount")


def replace_fact_trips(
    staged_trips: DataFrame, zones: DataFrame, table: str
) -> DataFrame:
    """Overwrite ``table`` with trips whose pickup and dropoff are both in ``zones``, adding borough and zone names."""
    return replace_table(
        enrich_trips_with_zones(staged_trips, zones, ["borough", "zone"]), table
    )


def replace_zone_revenue(trips: DataFrame, zones: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with trip counts, revenue and averages per service, known pickup zone and pickup month."""
    group_keys = ["service", "pickup_locationid", "revenue_month"]
    totals = (
        trips.withColumn("revenue_month", truncate_to_month("pickup_datetime"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("trips"),
            *[sum_money(amount).alias(amount) for amount in REVENUE_AMOUNTS],
            F.avg("passenger_count").alias("avg_passenger_count"),
            F.avg("trip_distance").alias("avg_trip_distance"),
        )
    )
    measures = totals.columns[len(group_keys) :]
    enriched = enrich_totals_with_zones(totals, zones, ["zone"], ["pickup"])
    return replace_table(
        enriched.select(
            *group_keys, coalesce_unknown("pickup_zone").alias("pickup_zone"), *measures
        ),
        table,
    )


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the fact table from the yellow and green staging models."""
    sources = register_sources(spark, data_dir, CAB_SERVICES)
    staged_trips = publish_cab_views(spark, sources, is_test_run=False)
    return replace_fact_trips(
        staged_trips, read_zones(spark, data_dir), f"{sources.database}.fact_trips"
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the revenue mart, aggregated by service, pickup zone and month."""
    table = f"{create_run_database(spark, 'warehouse')}.monthly_zone_revenue"
    return replace_zone_revenue(
        read_services(spark, data_dir, CAB_SERVICES), read_zones(spark, data_dir), table
    )
