"""Formatting and normalization for zone names, periods and base numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.clock import to_date
from farelake.functions.macros import literal

UNKNOWN = "Unknown"
_BASE_NUMBER_PATTERN = r"^[Bb][0-9]{5}\z"


def coalesce_unknown(column: str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN))


def zone_pair_label(pickup_zone: str, dropoff_zone: str) -> Column:
    """Format a zone pair as ``PICKUP / DROPOFF``, using ``Unknown`` for null names."""
    return F.concat_ws(
        " / ", coalesce_unknown(pickup_zone), coalesce_unknown(dropoff_zone)
    )


def year_label(timestamp: str) -> Column:
    """Format a timestamp as ``YYYY``."""
    return F.date_format(to_date(timestamp), "yyyy")


def month_label(timestamp: str, separator: str = "-") -> Column:
    """Format a timestamp as ``YYYY-MM``, as in file names, or with a custom separator such as ``_`` for table names."""
    return F.date_format(to_date(timestamp), f"yyyy'{separator}'MM")


def normalize_base_name(base: str) -> Column:
    """Trim and uppercase a base name, returning null if the result is empty."""
    return F.expr(f"nullif(upper(trim({base})), '')")


def parse_base_number(base: str) -> str:
    """Build SQL that trims and uppercases a base number (``B`` plus five digits), yielding null if it is malformed."""
    return f"if(trim({base}) RLIKE {literal(_BASE_NUMBER_PATTERN)}, replace(trim({base}), 'b', 'B'), NULL)"
