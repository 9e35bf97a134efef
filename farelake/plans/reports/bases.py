"""For-hire market reports by dispatching base. Base numbers are normalized for case and padding."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import FHV
from farelake.functions.clock import truncate_to_month
from farelake.functions.labels import normalize_base_name
from farelake.operators.joins import join_lookup
from farelake.operators.numbering import exclusive_running_sum
from farelake.sources.tables import read_trips
from farelake.workspace import checkpoint_dataframe


def _count_monthly_trips(trips: DataFrame, time_col: str, month_col: str) -> DataFrame:
    """Count trips per month and ``base``. Aggregate first to normalize each raw value once per month, not per trip."""
    raw_counts = (
        trips.filter(F.isnotnull(time_col))
        .groupBy(truncate_to_month(time_col).alias(month_col), "dispatching_base_num")
        .count()
    )
    normalized = raw_counts.withColumn(
        "base", normalize_base_name("dispatching_base_num")
    ).filter("trim(dispatching_base_num) != ''")
    return normalized.groupBy(month_col, "base").agg(F.sum("count").alias("trips"))


def compute_market_shares(trips: DataFrame) -> DataFrame:
    """Compute each base's share and rank per pickup month, and the cumulative share of all bases at least as large.

    Bases with equal trip counts are ranked as one group. A month of N trips has at most sqrt(2N) such groups,
    regardless of the number of bases.
    """
    base_counts = checkpoint_dataframe(
        _count_monthly_trips(trips, "pickup_datetime", "pickup_month")
    )
    tie_groups = base_counts.groupBy("pickup_month", "trips").agg(
        F.count("*").alias("bases"), F.sum("trips").alias("step_trips")
    )
    month_window = Window.partitionBy("pickup_month")
    month_total = F.sum("step_trips").over(month_window)
    ranked = tie_groups.select(
        "pickup_month",
        "trips",
        (F.col("trips") / month_total).alias("share"),
        (exclusive_running_sum("bases", ["pickup_month"], [F.desc("trips")]) + 1)
        .cast("int")
        .alias("place"),
        (
            F.sum("step_trips").over(month_window.orderBy(F.desc("trips")))
            / month_total
        ).alias("cumulative_share"),
    )
    return join_lookup(
        base_counts, checkpoint_dataframe(ranked), ["pickup_month", "trips"]
    )


def compute_cohort_retention(trips: DataFrame) -> DataFrame:
    """Compute monthly retention of bases, with cohorts defined by each base's first file month."""
    active_bases = _count_monthly_trips(trips, "file_month", "active_month")
    cohorts = active_bases.withColumn(
        "cohort_month", F.min("active_month").over(Window.partitionBy("base"))
    )
    months_since = "(year(active_month) - year(cohort_month)) * 12 + month(active_month) - month(cohort_month)"
    return (
        cohorts.groupBy("cohort_month", F.expr(months_since).alias("months_since"))
        .agg(F.count("*").alias("active_bases"))
        .withColumn(
            "cohort_size",
            F.max("active_bases").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.expr("active_bases / cohort_size"))
    )


def base_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the for-hire bases in each month and report market concentration."""
    return compute_market_shares(read_trips(spark, data_dir, FHV))


def base_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many for-hire bases keep reporting in the months after their first file month."""
    return compute_cohort_retention(read_trips(spark, data_dir, FHV))
