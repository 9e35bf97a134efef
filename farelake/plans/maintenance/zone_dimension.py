"""SCD Type 2 history of the zone lookup, and point-in-time revenue reporting by zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import YELLOW, ZONES
from farelake.functions.clock import to_date
from farelake.functions.money import sum_money
from farelake.sources.stored import StoredTable
from farelake.sources.tables import read_trips, read_zone_snapshots
from farelake.workspace import new_folder

HISTORY_COLUMNS = {
    **ZONES.columns,
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the dimension table. ``valid_to`` is exclusive; ``last_seen`` is the latest snapshot containing a row."""
    return StoredTable(
        spark, path, {**HISTORY_COLUMNS, "last_seen": "date"}, ["is_current"]
    )


def _snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. There is at most one per day, so the list is small enough to collect."""
    return sorted(
        day for [day] in snapshots.select("snapshot_date").distinct().collect()
    )


def _date_array(dates: list[date]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(repr(day.isoformat()) for day in dates)}) AS array<date>)"
    )


def merge_snapshots(history: StoredTable, snapshots: DataFrame) -> None:
    """Merge full snapshots of the zone lookup into the history table, closing and opening validity periods.

    All snapshots are merged in one pass. Those at or before the table's high-water mark are skipped, so the merge is
    idempotent.
    """
    history.recover()
    [[high_water_mark]] = history.read().agg(F.max("last_seen")).collect()
    if high_water_mark:
        snapshots = snapshots.filter(F.col("snapshot_date") > high_water_mark)
    dates = _snapshot_dates(snapshots)
    if dates:
        history.rewrite(
            [["true"], ["false"]],
            lambda existing: _extend_history(existing, snapshots, _date_array(dates)),
        )


def _extend_history(
    existing: DataFrame, snapshots: DataFrame, dates: Column
) -> DataFrame:
    """Update validity periods using gaps and islands, with current rows as step 0 and new snapshots as 1, 2, ..."""
    version_columns = list(ZONES.columns)
    current_rows = existing.filter("is_current").selectExpr(
        *version_columns, "valid_from", "last_seen", "0 AS step"
    )
    snapshot_rows = snapshots.distinct().select(
        *version_columns,
        F.col("snapshot_date").alias("valid_from"),
        F.col("snapshot_date").alias("last_seen"),
        F.array_position(dates, F.col("snapshot_date")).alias("step"),
    )
    island_id = F.col("step") - F.row_number().over(
        Window.partitionBy(version_columns).orderBy("step")
    )
    periods = (
        current_rows.unionByName(snapshot_rows)
        .withColumn("run", island_id)
        .groupBy(*version_columns, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.get(dates, F.max("step").cast("int")).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
    return existing.filter("NOT is_current").unionByName(periods.drop("run"))


def revenue_as_of_pickup(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate yellow trips and revenue by borough and zone, using the latest snapshot as of each pickup date.

    Trips are pre-aggregated by zone and day, so neither the as-of lookup nor the join runs on individual trips.
    """
    daily_totals = trips.groupBy(
        "pulocationid", to_date(YELLOW.pickup).alias("day")
    ).agg(F.count("*").alias("trips"), sum_money("total_amount").alias("total_amount"))
    as_of_date = F.array_max(
        F.filter(_date_array(_snapshot_dates(snapshots)), lambda d: d <= F.col("day"))
    )
    zones = snapshots.selectExpr(
        "snapshot_date",
        "locationid AS pulocationid",
        "borough",
        "zone",
        "true AS listed",
    )
    return (
        daily_totals.withColumn("snapshot_date", as_of_date)
        .join(zones, ["snapshot_date", "pulocationid"], "left")
        .fillna({"listed": False})
        .groupBy("pulocationid", "listed", "borough", "zone")
        .agg(F.sum("trips").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the zone lookup snapshots into a history table and return its validity periods."""
    history = history_table(spark, new_folder(spark, "zone_history"))
    merge_snapshots(history, read_zone_snapshots(spark, data_dir))
    return history.read().select(*HISTORY_COLUMNS)


def revenue_by_zone_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yellow revenue using the zone names in effect on each trip's pickup date."""
    return revenue_as_of_pickup(
        read_trips(spark, data_dir, YELLOW), read_zone_snapshots(spark, data_dir)
    )
