"""Record-level streaming jobs: stage and route cab trips, and deduplicate for-hire trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.feeds import CAB_SERVICES, FHV, Service
from farelake.functions.clock import truncate_to_month, to_epoch_seconds
from farelake.functions.predicates import in_file_month
from farelake.operators.combine import union_all
from farelake.operators.joins import join_null_safe, prefilter_by_broadcast
from farelake.plans.warehouse.staging import STAGED_COLUMNS, stage_trips
from farelake.sources.stored import StoredTable
from farelake.sources.tables import trips_path
from farelake.streaming.batches import (
    AVAILABLE_NOW,
    Trigger,
    append_batch,
    read_trip_stream,
    start,
)
from farelake.workspace import cached, new_folder


def staged_tables(spark: SparkSession, target_dir: str) -> StoredTable:
    """Return the staging table, partitioned so one write fills ``destination=trips`` and ``destination=strays``."""
    columns = {
        "destination": "string",
        "service": "string",
        **STAGED_COLUMNS,
        "file_month": "date",
        "batch_id": "int",
    }
    return StoredTable(
        spark, f"{target_dir}/staged", columns, ["destination", "batch_id"]
    )


def stage_arrivals(
    spark: SparkSession,
    streams: Mapping[Service, DataFrame],
    target_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stage cab trip streams, routing trips without a pickup in their source file's month to ``strays``."""
    staged_df = union_all(
        stage_trips(trips_df, service, keep=["file_month"]).withColumn(
            "service", F.lit(service.name)
        )
        for service, trips_df in streams.items()
    )
    routed_df = staged_df.withColumn(
        "destination",
        F.when(in_file_month("pickup_datetime"), "trips").otherwise("strays"),
    )
    table = staged_tables(spark, target_dir)
    return start(
        routed_df,
        lambda batch_df, batch_id: append_batch(table, batch_df, batch_id),
        target_dir,
        trigger,
    )


def unique_fhv_table(spark: SparkSession, target_dir: str) -> StoredTable:
    """Return the table of deduplicated for-hire records."""
    return StoredTable(
        spark,
        f"{target_dir}/records",
        {**FHV.columns, "pickup_month": "date"},
        ["pickup_month"],
    )


def append_new_records(table: StoredTable, batch_df: DataFrame) -> None:
    """Append the records not already in the table. A replayed batch adds only those still missing.

    Duplicates can arrive arbitrarily far apart, so Spark's streaming deduplication would have to keep every record in
    state. Because duplicates share a pickup time, only the table partitions for the batch's pickup months are read,
    and only rows matching its pickup minutes are shuffled.
    """
    deduped_df = (
        batch_df.select(*FHV.columns)
        .distinct()
        .withColumn("pickup_month", truncate_to_month(FHV.pickup))
    )
    if not table.exists():
        table.append(deduped_df.hint("rebalance", "pickup_month"))
        return
    pickup_minute = F.floor(to_epoch_seconds(FHV.pickup) / 60).alias("minute")
    with cached(deduped_df):
        existing_df = table.read(table.partitions_of(deduped_df)).select(
            *FHV.columns, pickup_minute
        )
        candidates_df = prefilter_by_broadcast(
            existing_df, deduped_df.select(pickup_minute).distinct()
        )
        table.append(
            join_null_safe(
                deduped_df, candidates_df, list(FHV.columns), "left_anti"
            ).hint("rebalance", "pickup_month")
        )


def deduplicate_arrivals(
    trips_df: DataFrame, target_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate a stream of for-hire trips, regardless of how often or how late duplicates arrive."""
    table = unique_fhv_table(trips_df.sparkSession, target_dir)
    return start(
        trips_df,
        lambda batch_df, _: append_new_records(table, batch_df),
        target_dir,
        trigger,
    )


def stream_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the yellow and green trips through staging, and return the rows for both destinations."""
    target_dir = new_folder(spark, "staged_trips")
    streams = {
        service: read_trip_stream(spark, trips_path(data_dir, service), service)
        for service in CAB_SERVICES
    }
    stage_arrivals(spark, streams, target_dir).awaitTermination()
    return staged_tables(spark, target_dir).read().drop("batch_id")


def stream_dedupe_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the for-hire trips into a deduplicated table, and return its rows."""
    target_dir = new_folder(spark, "unique_fhv_trips")
    deduplicate_arrivals(
        read_trip_stream(spark, trips_path(data_dir, FHV), FHV), target_dir
    ).awaitTermination()
    return unique_fhv_table(spark, target_dir).read().select(*FHV.columns)
