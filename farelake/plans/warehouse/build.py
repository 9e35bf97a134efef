"""End-to-end pipeline for the cab feeds: CSV files, lake, external tables, warehouse tables and staging views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES, GREEN, ZONES, Feed, Service
from farelake.functions.money import sum_money
from farelake.months import MonthRange
from farelake.operators.zones import enrich_totals_with_zones
from farelake.plans.ingest.landing import ALL_MONTHS, land_months
from farelake.plans.warehouse.staging import CAB_VIEW, publish_cab_views, source_name
from farelake.sources.catalog import (
    NamedSources,
    create_external_table,
    create_run_database,
)
from farelake.sources.day_tables import DayTable, listing_once_per_core
from farelake.sources.intake import Delivery
from farelake.sources.lake import SOURCE_MONTH, Lake
from farelake.sources.stored import StoredTable, check_row_count
from farelake.sources.tables import read_trips, trip_archive_path
from farelake.workspace import new_folder, run_concurrently


def register_external(table: StoredTable, feed: Feed, database: str) -> str:
    """Create or replace the external table over a feed's Parquet files, and return its name."""
    name = f"{database}.external_{'taxi_zone' if feed is ZONES else source_name(feed)}"
    create_external_table(
        table.spark, name, table.path, table.columns, table.partition_by
    )
    return name


def revenue_by_file_and_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per file month and pickup borough. The borough is null when unknown."""
    per_zone = trips.groupBy(
        "file_month", F.col("pulocationid").alias("pickup_locationid")
    ).agg(F.count("*").alias("trips"), sum_money("total_amount").alias("total_amount"))
    return (
        enrich_totals_with_zones(per_zone, zones, ["borough"], ["pickup"], "left")
        .groupBy("file_month", F.col("pickup_borough").alias("borough"))
        .agg(F.sum("trips").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )


def source_table(
    spark: SparkSession, service: Service, sources: NamedSources
) -> DayTable:
    """Return a staging model's source table, partitioned by pickup day and clustered by pickup zone."""
    return DayTable(
        spark, sources.resolve(source_name(service)), service.pickup, ["pulocationid"]
    )


def build_cab_warehouse(
    source: str, lake: Lake, database: str, only: MonthRange | None = None
) -> list[Delivery]:
    """Load the yellow and green files at ``source`` through every layer, up to the staging views of ``database``.

    Each layer is overwritten and its row count reconciled with the previous layer, so reruns after an interruption are
    idempotent. With ``only``, just those months are landed, and existing tables rewrite just the affected partitions.
    """
    sources = NamedSources(database)
    with listing_once_per_core(lake.spark):
        results = run_concurrently(
            lake.spark,
            *[
                partial(_build_source, service, source, lake, sources, only)
                for service in CAB_SERVICES
            ],
        )
        staged = publish_cab_views(lake.spark, sources, is_test_run=False)
        check_row_count(
            f"view {CAB_VIEW}",
            staged.count(),
            sum(landed_count for _, landed_count in results),
        )
    return [delivery for deliveries, _ in results for delivery in deliveries]


def _build_source(
    service: Service,
    source: str,
    lake: Lake,
    sources: NamedSources,
    only: MonthRange | None,
) -> tuple[list[Delivery], int]:
    deliveries = land_months(service, only or ALL_MONTHS, source, lake)
    landed_count = lake.trips(service).read().count()
    external_table_name = register_external(
        lake.trips(service), service, sources.database
    )
    trips = lake.spark.table(external_table_name).select(
        *service.columns, *SOURCE_MONTH
    )
    table = source_table(lake.spark, service, sources)
    if only and table.exists():
        months = (delivery.month for delivery in deliveries)
        month_filter = F.expr(
            " OR ".join(
                f"source_year = {year} AND source_month = {month}"
                for year, month in months
            )
        )
        table.replace_where(month_filter, trips.filter(month_filter))
    else:
        check_row_count(
            f"table {external_table_name}", table.replace(trips), landed_count
        )
    return deliveries, landed_count


def partition_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the green source table, partitioned by pickup day and clustered by pickup zone, and return it."""
    table = source_table(
        spark, GREEN, NamedSources(create_run_database(spark, "warehouse"))
    )
    table.replace(read_trips(spark, data_dir, GREEN).select(*GREEN.columns))
    return table.read()


def files_to_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for the yellow and green files since 2019, and return the union of both staging views."""
    database = create_run_database(spark, "warehouse")
    build_cab_warehouse(
        trip_archive_path(data_dir), Lake(spark, new_folder(spark, "lake")), database
    )
    return spark.table(f"{database}.{CAB_VIEW}")
