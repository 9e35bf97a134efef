"""Date and time arithmetic independent of the session time zone.

Trip timestamps have no time zone. ``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_timestamp`` convert
them through the session time zone, shifting values that fall in a DST gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_date(timestamp: str) -> Column:
    return F.expr(f"CAST({timestamp} AS date)")


def truncate_to_day(timestamp: str) -> Column:
    """Truncate to midnight, keeping the ``timestamp_ntz`` type."""
    return F.expr(f"CAST(CAST({timestamp} AS date) AS timestamp_ntz)")


def truncate_to_hour(timestamp: str) -> Column:
    return truncate_to_day(timestamp) + F.expr(
        f"make_dt_interval(0, hour({timestamp}))"
    )


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(to_date(timestamp), "month")


def iso_weekday(timestamp: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(to_date(timestamp)) + 1


def seconds_between(start: str, end: str) -> Column:
    return F.expr(f"CAST({end} - {start} AS bigint)")


def to_epoch_seconds(timestamp: str) -> Column:
    """Return the seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(_EPOCH, timestamp)


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``. Inverse of :func:`to_epoch_seconds`."""
    return F.expr(f"{_EPOCH} + {seconds} * INTERVAL '1' SECOND")


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, the time from pickup to dropoff."""
    return trips.withColumn(
        "duration_seconds", seconds_between("pickup_datetime", "dropoff_datetime")
    )
