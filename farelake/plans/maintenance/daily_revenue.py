"""Incrementally maintain a daily summary of yellow taxi trips, rereading only the reissued months.

A day's pickups can come from several files, and a maximum cannot be updated by subtraction. Partial aggregates per
file month and day (contributions) are therefore stored alongside the summary.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import YELLOW
from farelake.functions.clock import to_date, truncate_to_month
from farelake.functions.money import MONEY_TYPE, sum_money
from farelake.operators.joins import join_lookup, join_null_safe
from farelake.plans.maintenance.reissues import (
    VERSION_KEY,
    with_null_issued_at,
    get_pending_versions,
)
from farelake.sources.stored import StoredTable
from farelake.sources.tables import read_reissues, read_trips
from farelake.workspace import checkpoint_dataframe, new_folder, run_concurrently

SUMMARY_COLUMNS = {
    "pickup_date": "date",
    "trips": "bigint",
    "total_amount": MONEY_TYPE,
    "largest_tip": "double",
}


class DailyRevenue:
    """The daily summary table and its partial aggregates, stored under one directory."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.summary = StoredTable(
            spark,
            f"{base_path}/summary",
            {**SUMMARY_COLUMNS, "pickup_month": "date"},
            ["pickup_month"],
        )
        self.contributions = StoredTable(
            spark,
            f"{base_path}/contributions",
            {**SUMMARY_COLUMNS, "file_month": "date", "issued_at": "timestamp_ntz"},
            ["file_month"],
        )

    def read(self) -> DataFrame:
        return self.summary.read().select(*SUMMARY_COLUMNS)

    def build(self, trips: DataFrame) -> None:
        """Fully rebuild both tables from the originally published trips."""
        contributions = checkpoint_dataframe(
            _aggregate_contributions(with_null_issued_at(trips))
        )
        run_concurrently(
            self.spark,
            lambda: self.contributions.overwrite(
                contributions.repartition("file_month")
            ),
            lambda: self.summary.overwrite(_aggregate_daily_totals(contributions)),
        )

    def apply_issues(self, reissues: DataFrame) -> None:
        """Upsert or delete only the days affected by the latest version of each reissued month.

        The contributions are overwritten last. Until then they still include the days that a new version removes, so
        a retry after a failure recomputes the same days.
        """
        pending_versions = get_pending_versions(reissues, self.contributions)
        incoming = checkpoint_dataframe(
            _aggregate_contributions(
                join_lookup(reissues, pending_versions, VERSION_KEY, "left_semi")
            )
        )
        existing = self.contributions.read()
        superseded = existing.join(pending_versions, "file_month", "left_semi")
        affected_days = checkpoint_dataframe(
            _with_pickup_month(
                superseded.unionByName(incoming).select("pickup_date").distinct()
            )
        )
        merged = existing.join(pending_versions, "file_month", "left_anti").unionByName(
            incoming
        )
        self.summary.upsert(
            _aggregate_daily_totals(
                join_null_safe(merged, affected_days, ["pickup_date"], "left_semi")
            ),
            affected_days,
        )
        self.contributions.overwrite_partitions(incoming.repartition("file_month"))


def _aggregate_contributions(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*VERSION_KEY, to_date(YELLOW.pickup).alias("pickup_date")).agg(
        F.count("*").alias("trips"),
        sum_money("total_amount").alias("total_amount"),
        F.max("tip_amount").alias("largest_tip"),
    )


def _aggregate_daily_totals(contributions: DataFrame) -> DataFrame:
    grouped_by_day = (
        _with_pickup_month(contributions)
        .repartition("pickup_month")
        .groupBy("pickup_month", "pickup_date")
    )
    return grouped_by_day.agg(
        F.sum("trips").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.max("largest_tip").alias("largest_tip"),
    )


def _with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_month", truncate_to_month("pickup_date"))


def refresh_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, apply the reissued months, and return the result."""
    revenue = DailyRevenue(spark, new_folder(spark, "daily_revenue"))
    revenue.build(read_trips(spark, data_dir, YELLOW))
    revenue.apply_issues(read_reissues(spark, data_dir))
    return revenue.read()
