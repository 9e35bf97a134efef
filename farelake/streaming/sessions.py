"""Incrementally sessionize for-hire trips by dispatching base, handling late and out-of-order data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.feeds import FHV
from farelake.functions.clock import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    truncate_to_month,
    to_epoch_seconds,
)
from farelake.functions.labels import normalize_base_name
from farelake.operators.joins import broadcast_if_small
from farelake.operators.timelines import aggregate_to_spans, sessionize
from farelake.sources.stored import StoredTable
from farelake.sources.tables import trips_path
from farelake.streaming.batches import (
    AVAILABLE_NOW,
    Trigger,
    change_id,
    read_trip_stream,
    start,
)
from farelake.workspace import checkpoint_dataframe, new_folder

GAP_SECONDS = 30 * 60
SESSION_COLUMNS = {
    "base": "string",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "trips": "bigint",
}


def sessions_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the sessions table: one row per base and session, partitioned by start and end month."""
    partition_columns = {"first_month": "date", "last_month": "date"}
    return StoredTable(
        spark,
        f"{target}/sessions",
        SESSION_COLUMNS | partition_columns,
        partition_columns,
    )


def merge_sessions(
    table: StoredTable,
    pickups: DataFrame,
    batch_id: int,
    gap_seconds: int = GAP_SECONDS,
) -> None:
    """Merge a micro-batch of (``base``, ``second``) pickups into the sessions table, exactly once.

    New pickups are sessionized together with nearby stored sessions. Each session that contains a new pickup
    replaces the stored sessions merged into it, and only the affected partitions are rewritten.
    """
    if table.has_applied(change_id(batch_id)):
        return
    new_spans = checkpoint_dataframe(
        aggregate_to_spans(pickups, "base", "second", gap_seconds)
    )
    spans = new_spans.withColumn("is_new", F.lit(True))
    if table.exists():
        spans = spans.unionByName(
            _read_candidate_sessions(table, new_spans, gap_seconds).withColumn(
                "is_new", F.lit(False)
            )
        )
    has_new_pickups = F.max("is_new").over(Window.partitionBy("base", "session"))
    affected_spans = checkpoint_dataframe(
        sessionize(spans, "base", gap_seconds)
        .withColumn("touched", has_new_pickups)
        .filter("touched")
    )
    merged_spans = affected_spans.groupBy("base", "session").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("points").alias("points"),
    )
    superseded_sessions = _spans_to_sessions(affected_spans.filter("NOT is_new"))

    def replace_superseded_sessions(stored_sessions: DataFrame) -> DataFrame:
        unchanged_sessions = stored_sessions.join(
            superseded_sessions, ["base", "first_pickup"], "left_anti"
        )
        return unchanged_sessions.unionByName(_spans_to_sessions(merged_spans)).hint(
            "rebalance", *table.partition_by
        )

    affected_partitions = table.partitions_of(
        superseded_sessions.union(_spans_to_sessions(merged_spans))
    )
    table.rewrite(
        affected_partitions, replace_superseded_sessions, change_id=change_id(batch_id)
    )


def _read_candidate_sessions(
    table: StoredTable, new_spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Read stored sessions that share a base and day with a new span, after padding both by ``gap_seconds``.

    The scan is pruned to partitions whose month range covers one of those days. Pruning by the batch's overall time
    range instead would scan the whole table whenever a single timestamp is off by years.
    """
    first_day, last_day = (
        f"floor(({bound}) / {SECONDS_PER_DAY})"
        for bound in (f"first - {gap_seconds}", f"last + {gap_seconds}")
    )
    day = F.expr(f"explode(sequence({first_day}, {last_day})) AS day")
    new_months = (
        new_spans.select(day)
        .selectExpr("CAST(trunc(date_from_unix_date(int(day)), 'MONTH') AS string)")
        .distinct()
    )
    months = [month for (month,) in new_months.collect()]
    partitions = [
        (first, last)
        for first, last in table.partitions()
        if any(first <= month <= last for month in months)
    ]
    sessions = table.read(partitions).select(
        "base",
        to_epoch_seconds("first_pickup"),
        to_epoch_seconds("last_pickup"),
        "trips",
    )
    stored_days = sessions.toDF(*new_spans.columns).select("*", day)
    candidates = stored_days.join(
        broadcast_if_small(new_spans.select("base", day).distinct()),
        ["base", "day"],
        "left_semi",
    )
    return candidates.drop("day").distinct()


def _spans_to_sessions(spans: DataFrame) -> DataFrame:
    sessions = spans.select(
        "base", from_epoch_seconds("first"), from_epoch_seconds("last"), "points"
    ).toDF(*SESSION_COLUMNS)
    return sessions.withColumns(
        {
            "first_month": truncate_to_month("first_pickup"),
            "last_month": truncate_to_month("last_pickup"),
        }
    )


def track_base_sessions(
    trips: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    gap_seconds: int = GAP_SECONDS,
) -> StreamingQuery:
    """Start a query that updates :func:`sessions_table`. A gap longer than ``gap_seconds`` starts a new session."""
    table = sessions_table(trips.sparkSession, target)
    pickups = trips.select(
        normalize_base_name("dispatching_base_num").alias("base"),
        to_epoch_seconds(FHV.pickup).alias("second"),
    )
    return start(
        pickups.dropna(),
        lambda batch_df, batch_id: merge_sessions(
            table, batch_df, batch_id, gap_seconds
        ),
        target,
        trigger,
    )


def stream_base_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available for-hire trips and return the dispatch sessions for each base."""
    target = new_folder(spark, "base_sessions")
    track_base_sessions(
        read_trip_stream(spark, trips_path(data_dir, FHV), FHV), target
    ).awaitTermination()
    return sessions_table(spark, target).read().select(*SESSION_COLUMNS)
