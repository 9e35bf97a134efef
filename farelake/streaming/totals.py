"""Streaming aggregations of yellow trips. Late data updates past hours and days, with no lateness cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.feeds import YELLOW
from farelake.functions.clock import to_date, truncate_to_hour, truncate_to_month
from farelake.functions.labels import zone_pair_label
from farelake.functions.money import MONEY_TYPE
from farelake.functions.predicates import in_file_month
from farelake.operators.zones import ROUTE_KEYS
from farelake.plans.reports.headlines import (
    ZONE_PAIR,
    add_up_zone_pairs,
    daily_tips,
    zone_pair_totals,
)
from farelake.sources.stored import StoredTable
from farelake.sources.tables import (
    read_zones,
    trip_columns,
    trips_path,
    with_standard_names,
)
from farelake.streaming.batches import (
    AVAILABLE_NOW,
    Trigger,
    append_batch,
    merge_batch,
    read_trip_stream,
    start,
)
from farelake.workspace import (
    by_default,
    checkpoint_dataframe,
    new_folder,
    run_concurrently,
)

PRICE_SHARDS = 8
TIP_STATE_PARTITIONS = 8


def demand_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of trip and passenger counts per hour and pickup zone."""
    columns = {
        "window_start": "timestamp_ntz",
        "pulocationid": "bigint",
        "trips": "bigint",
        "passengers": "bigint",
    }
    return StoredTable(
        spark, f"{target}/demand", {**columns, "month": "date"}, ["month"]
    )


def rejected_trips_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of trips excluded from demand because the pickup time is null or outside the file's month."""
    return StoredTable(
        spark,
        f"{target}/set_aside",
        {**trip_columns(YELLOW), "batch_id": "int"},
        ["batch_id"],
    )


def track_hourly_demand(
    trips: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that updates :func:`demand_table` and :func:`rejected_trips_table`."""
    spark = trips.sparkSession
    demand = demand_table(spark, target)
    rejected_trips = rejected_trips_table(spark, target)

    def aggregate_demand(counts: DataFrame) -> DataFrame:
        grouped = counts.groupBy("window_start", "pulocationid")
        totals = grouped.agg(
            F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers")
        )
        return totals.withColumn("month", truncate_to_month("window_start"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = in_file_month(YELLOW.pickup)
        pickups = batch_df.filter(is_valid).select(
            truncate_to_hour(YELLOW.pickup).alias("window_start"),
            "pulocationid",
            F.expr("1 AS trips"),
            F.expr("coalesce(passenger_count, 0) AS passengers"),
        )
        run_concurrently(
            spark,
            lambda: append_batch(rejected_trips, batch_df.filter(~is_valid), batch_id),
            lambda: merge_batch(
                demand, aggregate_demand(pickups), batch_id, aggregate_demand
            ),
        )

    return start(trips, write_batch, target, trigger)


def tips_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table holding the trip count and maximum tip ``m`` per pickup day ``d``."""
    columns = {"d": "timestamp_ntz", "trips": "bigint", "m": "double", "year": "int"}
    return StoredTable(spark, f"{target}/tips", columns, ["year"])


def track_daily_tips(
    trips: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that updates :func:`tips_table`.

    At one row per day, the aggregate is small enough for Spark's state store. Update mode emits the full values for
    each changed day, so replaying a micro-batch is idempotent.
    """
    table = tips_table(trips.sparkSession, target)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates = checkpoint_dataframe(
            batch_df.withColumn("year", F.year(to_date("d")))
        )
        table.upsert(updates.repartition("year"), updates.select("year", "d"))

    with by_default(
        trips.sparkSession, "spark.sql.shuffle.partitions", TIP_STATE_PARTITIONS
    ):
        return start(
            daily_tips(with_standard_names(trips, YELLOW)),
            write_batch,
            target,
            trigger,
            output_mode="update",
        )


def prices_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of average prices per zone name pair, with the exact sums needed for incremental updates."""
    dimensions = dict.fromkeys((*ZONE_PAIR, "route"), "string")
    metrics = {
        "trips": "bigint",
        "average_total_amt": "double",
        "priced": "bigint",
        "revenue": MONEY_TYPE,
    }
    return StoredTable(
        spark, f"{target}/prices", {**dimensions, **metrics, "shard": "int"}, ["shard"]
    )


def track_zone_pair_prices(
    trips: DataFrame, zones: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that updates :func:`prices_table`. Trips with a null or unmatched zone are excluded."""
    table = prices_table(trips.sparkSession, target)

    def add_route_and_shard(totals: DataFrame) -> DataFrame:
        shard = F.pmod(F.hash("pickup_zone"), PRICE_SHARDS)
        return totals.withColumns(
            {"route": zone_pair_label(*ZONE_PAIR), "shard": shard}
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = add_route_and_shard(zone_pair_totals(batch_df, zones))
        merge_batch(
            table,
            totals,
            batch_id,
            lambda df: add_route_and_shard(add_up_zone_pairs(df)),
        )

    return start(
        with_standard_names(trips, YELLOW).select(*ROUTE_KEYS, "total_amount"),
        write_batch,
        target,
        trigger,
    )


def _yellow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_stream(spark, trips_path(data_dir, YELLOW), YELLOW)


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available yellow trips and return hourly pickup counts per zone."""
    target = new_folder(spark, "hourly_demand")
    track_hourly_demand(_yellow_stream(spark, data_dir), target).awaitTermination()
    return demand_table(spark, target).read().drop("month")


def stream_largest_tip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available yellow trips and return the trip count and maximum tip per day."""
    target = new_folder(spark, "daily_tips")
    track_daily_tips(_yellow_stream(spark, data_dir), target).awaitTermination()
    return tips_table(spark, target).read().drop("year")


def stream_zone_pair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available yellow trips and return the average price per zone name pair."""
    target = new_folder(spark, "zone_pair_prices")
    track_zone_pair_prices(
        _yellow_stream(spark, data_dir), read_zones(spark, data_dir), target
    ).awaitTermination()
    return (
        prices_table(spark, target)
        .read()
        .select(*ZONE_PAIR, "route", "trips", "average_total_amt")
    )
