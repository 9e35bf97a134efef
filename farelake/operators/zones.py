"""Join the zone lookup to the pickup and dropoff locations of trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import fits_broadcast, join_lookup

TRIP_ENDS = ("pickup", "dropoff")
ROUTE_KEYS = ("pickup_locationid", "dropoff_locationid")
MAX_PUSHDOWN_IDS = 1_000


def alias_zones(
    zones: DataFrame, trip_end: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Select non-null zone IDs and their attributes, prefixed with ``trip_end``, e.g. ``pickup_locationid``."""
    valid_zones = zones.filter("locationid IS NOT NULL")
    return valid_zones.selectExpr(
        *[f"{name} AS {trip_end}_{name}" for name in ("locationid", *attributes)]
    )


def build_pickup_pushdown_filter(zones: DataFrame) -> Column:
    """Build a pushdown predicate for trips ahead of a join with ``zones``. Always true if there are too many zones."""
    location_ids = [
        row.locationid
        for row in zones.select("locationid").dropna().take(MAX_PUSHDOWN_IDS + 1)
    ]
    return (
        F.col("pickup_locationid").isin(location_ids)
        if len(location_ids) <= MAX_PUSHDOWN_IDS
        else F.lit(True)
    )


def enrich_totals_with_zones(
    totals: DataFrame,
    zones: DataFrame,
    attributes: Sequence[str] = (),
    ends: Sequence[str] = TRIP_ENDS,
    how: str = "inner",
) -> DataFrame:
    """Add zone attributes to rows that are already aggregated by location ID.

    Aggregated input is small and has no hot keys, so Spark chooses the join strategy. The default inner join drops
    rows with a null or unmatched ID, but keeps rows that match a zone with no name.
    """
    for trip_end in ends:
        totals = totals.join(
            alias_zones(zones, trip_end, attributes), f"{trip_end}_locationid", how
        )
    return totals


def enrich_trips_with_zones(
    trips: DataFrame,
    zones: DataFrame,
    attributes: Sequence[str] = (),
    ends: Sequence[str] = TRIP_ENDS,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`enrich_totals_with_zones`, but for individual trips, which may be heavily skewed by zone."""
    can_broadcast = fits_broadcast(zones)
    for trip_end in ends:
        trips = join_lookup(
            trips,
            alias_zones(zones, trip_end, attributes),
            [f"{trip_end}_locationid"],
            how,
            small=can_broadcast,
        )
    return trips
