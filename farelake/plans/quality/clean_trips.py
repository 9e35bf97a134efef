"""Validation and deduplication of cab trips into a clean table and a table of rejected rows with their reasons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.predicates import between_days
from farelake.operators.combine import union_all
from farelake.operators.joins import join_lookup
from farelake.operators.zones import ROUTE_KEYS, enrich_trips_with_zones
from farelake.plans.warehouse.staging import stage_cab_tripdata
from farelake.sources.catalog import create_run_database, replace_table
from farelake.sources.stored import check_row_count
from farelake.sources.tables import read_zones
from farelake.workspace import run_concurrently, materialize_to_parquet

PICKUP_DATE_RANGE = (date(2019, 1, 1), date(2021, 7, 31))
COPIES_PER_BLOCK = 100_000

_REFUND_MATCH_KEY = (
    "service",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_KEYS,
    "total_amount",
)


def validate_trips(
    staged: DataFrame, zones: DataFrame, days: tuple[date, date]
) -> DataFrame:
    """Return each distinct staged row with its number of ``copies`` and its first rejection ``reason``, null if valid.

    A ``refund`` has a negative total, and a ``refunded`` trip has a matching refund. ``bad_time`` is a null timestamp,
    a dropoff before the pickup, or a pickup outside ``days``. ``unknown_zone`` is a null id or one not in ``zones``.
    """
    refunds = (
        staged.filter("total_amount < 0")
        .withColumn("total_amount", F.abs("total_amount"))
        .select(*_REFUND_MATCH_KEY)
    )
    deduplicated = staged.groupBy(*staged.columns).agg(F.count("*").alias("copies"))
    with_refund_flag = join_lookup(
        deduplicated,
        materialize_to_parquet(refunds.distinct().withColumn("reversed", F.lit(True))),
        _REFUND_MATCH_KEY,
        "left",
    )
    enriched = enrich_trips_with_zones(
        with_refund_flag,
        zones.select("locationid", F.lit(True).alias("listed")).distinct(),
        ["listed"],
        how="left",
    )
    has_valid_times = between_days("pickup_datetime", *days) & (
        F.col("dropoff_datetime") >= F.col("pickup_datetime")
    )
    reason = (
        F.when(F.col("total_amount") < 0, "refund")
        .when(F.col("reversed"), "refunded")
        .when(~has_valid_times.eqNullSafe(True), "bad_time")
        .when(F.isnull("pickup_listed") | F.isnull("dropoff_listed"), "unknown_zone")
    )
    return enriched.select(*staged.columns, "copies", reason.alias("reason"))


def publish_trips(
    staged: DataFrame,
    zones: DataFrame,
    clean_table: str,
    rejected_table: str,
    days: tuple[date, date] = PICKUP_DATE_RANGE,
) -> None:
    """Create or replace both tables and check that their row counts sum to the staged count. Reruns overwrite them.

    One row from each set of duplicates is checked by :func:`validate_trips`; the rest are rejected as a ``copy``.
    """
    validated = materialize_to_parquet(validate_trips(staged, zones, days))
    clean = validated.filter("reason IS NULL").select(*staged.columns)
    invalid = validated.filter("reason IS NOT NULL")
    rejected = union_all([invalid, _explode_duplicates(validated)]).select(
        *staged.columns, "reason"
    )
    counts = run_concurrently(
        staged.sparkSession,
        lambda: replace_table(clean, clean_table, ["service"]).count(),
        lambda: replace_table(rejected, rejected_table, ["reason"]).count(),
    )
    check_row_count(f"{clean_table} with {rejected_table}", sum(counts), staged.count())


def _explode_duplicates(validated: DataFrame) -> DataFrame:
    """Emit one row per extra copy, in blocks repartitioned across cores to avoid skew from heavily duplicated rows."""
    block_start = F.expr(f"explode(sequence(2, copies, {COPIES_PER_BLOCK})) AS first")
    blocks = (
        validated.filter("copies > 1")
        .select("*", block_start)
        .repartition(validated.sparkSession.sparkContext.defaultParallelism)
    )
    copy_index = F.expr(
        f"explode(sequence(first, least(first + {COPIES_PER_BLOCK - 1}, copies)))"
    )
    return blocks.select("*", copy_index).withColumn("reason", F.lit("copy"))


def publish_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean and rejected cab trip tables, and return their union."""
    database = create_run_database(spark, "warehouse")
    tables = f"{database}.clean_trips", f"{database}.trips_set_aside"
    staged = stage_cab_tripdata(spark, data_dir)
    publish_trips(staged, read_zones(spark, data_dir), *tables)
    return union_all(map(spark.table, tables)).select(*staged.columns, "reason")
