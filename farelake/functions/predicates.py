"""Filter expressions written to support predicate pushdown."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.clock import to_date, truncate_to_month


def between_days(column: str, start_date: date, end_date: date) -> Column:
    """Match timestamps or dates from ``start_date`` through the end of ``end_date``.

    On timestamps this becomes a range filter that skips Parquet row groups. Partition pruning applies only when
    ``column`` is the partition column itself, as Spark does not know which timestamp that column was derived from.
    """
    return to_date(column).between(start_date, end_date)


def on_day(column: str, day: date) -> Column:
    return between_days(column, day, day)


def in_year(column: str, year: int) -> Column:
    return between_days(column, date(year, 1, 1), date(year, 12, 31))


def equals_ignore_case(column: str, text: str) -> Column:
    """Check case-insensitive equality. Whitespace is significant and null never matches."""
    return F.lower(column) == F.lower(F.lit(text))


def in_file_month(pickup: str) -> Column:
    """Check whether the pickup is in the source file's month. A null timestamp yields false rather than null."""
    return truncate_to_month(pickup).eqNullSafe(truncate_to_month("file_month"))
