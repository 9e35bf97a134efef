"""Time series operators at one-second resolution.

Rows are pre-aggregated per second and windows are partitioned by day, so a window partition holds at most 86,400
rows regardless of how many input rows a key has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import SECONDS_PER_DAY


def _epoch_day(time_col: str) -> str:
    return f"floor({time_col} / {SECONDS_PER_DAY})"


def compute_daily_peak_concurrency(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return the ``peak`` number of concurrent intervals per key and day, and the first ``second`` it is reached.

    Only days on which an interval starts are reported. Intervals are half-open, ``[start, end)``, and must last at
    most a day. An interval that crosses midnight is reopened at midnight so each day can be summed independently.
    """
    deltas_expr = f"""
        inline(array(
            named_struct('second', {start_col}, 'step', 1, 'starts', true),
            named_struct('second', {end_col}, 'step', -1, 'starts', false),
            named_struct('second', {_epoch_day(end_col)} * {SECONDS_PER_DAY}, 'step', int({_epoch_day(end_col)} > {_epoch_day(start_col)}),
                         'starts', false)))"""
    deltas_per_second = (
        intervals.selectExpr(key, deltas_expr)
        .filter("step != 0")
        .groupBy(key, "second")
        .agg(F.expr("sum(step) AS step"), F.expr("max(starts) AS starts"))
        .withColumn("day", F.expr(_epoch_day("second")))
    )
    running_window = (
        Window.partitionBy(key, "day")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Encode concurrency and time in one sort key, so a single max() finds both the peak and its earliest second.
    sort_key = f"open * {SECONDS_PER_DAY} - pmod(second, {SECONDS_PER_DAY})"
    return (
        deltas_per_second.withColumn("open", F.sum("step").over(running_window))
        .filter("starts")
        .groupBy(key, "day")
        .agg(F.expr("max(open) AS peak"), F.expr(f"max({sort_key}) AS standing"))
        .selectExpr(
            key, "peak", f"(day + peak) * {SECONDS_PER_DAY} - standing AS second"
        )
    )


def compute_time_to_next_event(
    arrivals: DataFrame, events: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Compute the time from each arrival to the next event with the same key, using a forward as-of join.

    Returns one row per key and arrival second, with the number of ``arrivals`` and the ``wait`` until the first
    strictly later event. The lookahead is unbounded, and ``wait`` is null if there is no later event.
    """

    def get_next_event(partition_cols: list[str], order_col: str) -> Column:
        lookahead_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min("event").over(lookahead_window)

    timeline = arrivals.selectExpr(
        key, time_col, "1 AS arrivals", "bigint(NULL) AS event"
    ).unionByName(
        events.selectExpr(key, time_col, "0 AS arrivals", f"{time_col} AS event")
    )
    day = F.expr(f"{_epoch_day(time_col)} AS day")
    first_event = F.min("event").alias("event")
    per_second = (
        timeline.groupBy(key, time_col)
        .agg(F.sum("arrivals").alias("arrivals"), first_event)
        .select("*", day)
    )
    next_same_day = per_second.withColumn(
        "same_day", get_next_event([key, "day"], time_col)
    ).filter("arrivals > 0")
    next_later_day = (
        timeline.groupBy(key, day)
        .agg(first_event)
        .select(key, "day", get_next_event([key], "day").alias("later_day"))
    )
    return next_same_day.join(next_later_day, [key, "day"]).selectExpr(
        key, time_col, "arrivals", f"coalesce(same_day, later_day) - {time_col} AS wait"
    )


def aggregate_to_spans(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into one span (``first``, ``last``, ``points``) per key and time bucket of ``gap_seconds``.

    Events in the same bucket always belong to the same session, so this does not affect sessionization. The number
    of spans per key is bounded by the number of buckets, regardless of the event count.
    """
    buckets = events.groupBy(key, F.expr(f"floor({time_col} / {gap_seconds}) AS slot"))
    spans = buckets.agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("points"),
    )
    return spans.drop("slot")


def sessionize(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add a per-key ``session`` ID, starting a new session after more than ``gap_seconds`` of inactivity."""
    window = Window.partitionBy(key).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", (F.col("first") - max_previous_end > gap_seconds).cast("int")
    )
    return flagged_spans.withColumn(
        "session", F.coalesce(F.sum("opens").over(window), F.lit(0))
    ).drop("opens")
