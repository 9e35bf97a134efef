"""Shared streaming helpers for reading sources, starting queries and writing micro-batches idempotently."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.feeds import Service, to_ddl
from farelake.sources.stored import StoredTable, Transform
from farelake.sources.tables import trip_columns
from farelake.workspace import checkpoint_dataframe

Trigger = Mapping[str, object]
"""Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

AVAILABLE_NOW: Trigger = {"availableNow": True}
FILES_PER_BATCH = 10_000
# By default Spark ignores files a week older than the newest, and downloads often keep their old modification times.
UNLIMITED_FILE_AGE = "36500d"


def read_trip_stream(
    spark: SparkSession,
    path: str,
    service: Service,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a service's typed trips as a stream from a directory of Parquet files or from a single file."""
    # Spark can only stream a single file if its name is written as a glob pattern.
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(trip_columns(service))).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
        f"{parent or '.'}/{{{name}}}"
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target_dir: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints under ``target_dir`` and resumes from there on restart."""
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{target_dir}/checkpoint")


def append_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch to a table partitioned by ``batch_id``. A replayed batch overwrites its previous output."""
    table.overwrite_partitions(batch_df.withColumn("batch_id", F.lit(batch_id)))


def change_id(batch_id: int) -> str:
    return f"batch-{batch_id}"


def merge_batch(
    table: StoredTable, totals_df: DataFrame, batch_id: int, aggregate: Transform
) -> None:
    """Merge a batch's ``totals_df`` into the stored aggregates exactly once, rewriting only affected partitions.

    State is kept in the table itself, so it is not limited by executor memory.
    """
    if not table.has_applied(change_id(batch_id)):
        totals_df = checkpoint_dataframe(totals_df)
        table.rewrite(
            table.partitions_of(totals_df),
            lambda existing_df: aggregate(existing_df.unionByName(totals_df)).hint(
                "rebalance", *table.partition_by
            ),
            change_id=change_id(batch_id),
        )
