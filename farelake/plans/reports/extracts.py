"""Row-level extracts for drilling down into a metric or exporting to a spreadsheet or BI tool."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES, CHARGE_COLUMNS, FHV, GREEN, SERVICES, YELLOW
from farelake.functions.clock import with_duration
from farelake.functions.predicates import between_days, equals_ignore_case, on_day
from farelake.operators.combine import union_all
from farelake.operators.zones import (
    ROUTE_KEYS,
    enrich_trips_with_zones,
    build_pickup_pushdown_filter,
)
from farelake.plans.ingest.scans import scan_as_text
from farelake.plans.reports.headlines import ORIGIN_ZONE, VOLUME_DAY
from farelake.plans.warehouse.fhv import BASES, FIRST_DAY, LAST_DAY
from farelake.plans.warehouse.staging import read_staged, stage_trips
from farelake.sources.tables import (
    with_service_column,
    read_services,
    read_trips,
    read_zones,
    trip_archive_path,
)

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")


def trip_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trip's pickup and dropoff times and locations for all three services, using standard column names."""
    return read_services(spark, data_dir, SERVICES).select(
        "service", *TIME_COLUMNS, *ROUTE_KEYS
    )


def trip_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cab trip's surrogate key with its natural key (vendor and pickup time)."""
    return read_staged(spark, data_dir, CAB_SERVICES).select(
        "service", "tripid", "vendorid", "pickup_datetime"
    )


def _stage_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw cab files as string columns and apply the staging models."""
    source = trip_archive_path(data_dir)
    return union_all(
        with_service_column(
            service, stage_trips(scan_as_text(spark, source, service), service)
        )
        for service in CAB_SERVICES
    )


def trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw cab trip's ids, codes and counts cast to integers, including values formatted like 1.0."""
    code_cols = (
        "vendorid",
        "ratecodeid",
        *ROUTE_KEYS,
        "passenger_count",
        "payment_type",
    )
    return _stage_from_text(spark, data_dir).select("service", *code_cols)


def trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw cab trip's wall-clock timestamps, parsed from strings, and its duration."""
    return with_duration(
        _stage_from_text(spark, data_dir).select("service", *TIME_COLUMNS)
    )


def fare_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cab trip's distance, charges and total as exact decimals, for accounting."""
    measure_cols = ("trip_distance", *CHARGE_COLUMNS, "total_amount")
    return read_staged(spark, data_dir, CAB_SERVICES).select(
        "service", "pickup_datetime", *measure_cols
    )


def trips_of_day(
    spark: SparkSession, data_dir: str, day: date = VOLUME_DAY
) -> DataFrame:
    """List the yellow trips that started on the given day."""
    return read_trips(spark, data_dir, YELLOW).filter(on_day(YELLOW.pickup, day))


def trips_from_zone(
    spark: SparkSession, data_dir: str, zone: str = ORIGIN_ZONE
) -> DataFrame:
    """List the yellow trips whose pickup zone name matches ``zone`` (case-insensitive)."""
    trips = read_services(spark, data_dir, [YELLOW]).select(
        *TIME_COLUMNS, *ROUTE_KEYS, "total_amount"
    )
    matching_zones = read_zones(spark, data_dir).filter(
        equals_ignore_case("zone", zone)
    )
    return enrich_trips_with_zones(
        trips.filter(build_pickup_pushdown_filter(matching_zones)),
        matching_zones,
        ["zone"],
        ["pickup"],
    )


def fhv_trips_in_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """List the for-hire trips that started in the date range, including all of ``last_day``."""
    return read_trips(spark, data_dir, FHV).filter(
        between_days(FHV.pickup, first_day, last_day)
    )


def trips_of_bases(
    spark: SparkSession, data_dir: str, bases: Sequence[str] = BASES
) -> DataFrame:
    """List the for-hire trips dispatched by the given bases, using an exact match on the base number."""
    return read_trips(spark, data_dir, FHV).filter(
        F.col("dispatching_base_num").isin(*bases)
    )


def trips_of_bases_in_period(
    spark: SparkSession,
    data_dir: str,
    bases: Sequence[str] = BASES,
    date_range: tuple[date, date] = (FIRST_DAY, LAST_DAY),
) -> DataFrame:
    """List the given bases' trips that started in the date range, regardless of source file."""
    return trips_of_bases(spark, data_dir, bases).filter(
        between_days(FHV.pickup, *date_range)
    )


def green_pickups_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the green pickups that match the zone lookup, enriched with borough, zone name and service zone."""
    pickups = read_services(spark, data_dir, [GREEN]).select(
        "pickup_datetime", "pickup_locationid", "trip_type"
    )
    return enrich_trips_with_zones(
        pickups,
        read_zones(spark, data_dir),
        ["borough", "zone", "service_zone"],
        ["pickup"],
    )


def fhv_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged for-hire trips whose pickup and dropoff match the zone lookup, with each borough and zone."""
    staged = stage_trips(read_trips(spark, data_dir, FHV), FHV)
    return enrich_trips_with_zones(
        staged, read_zones(spark, data_dir), ["borough", "zone"]
    )
