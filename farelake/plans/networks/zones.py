"""The graph of zones connected by cab trips. Trips are aggregated to one edge per route before any algorithm runs."""

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import CAB_SERVICES
from farelake.functions.clock import with_duration
from farelake.operators.graphs.communities import find_communities
from farelake.operators.graphs.paths import shortest_paths
from farelake.operators.graphs.walks import stationary_probabilities
from farelake.operators.quantiles import MEDIAN_RANK, values_at_ranks
from farelake.operators.zones import ROUTE_KEYS, enrich_totals_with_zones
from farelake.sources.tables import read_services, read_zones
from farelake.workspace import checkpoint_dataframe


def _build_edges(routes: DataFrame, zones: DataFrame, weight_column: str) -> DataFrame:
    return (
        enrich_totals_with_zones(routes, zones)
        .select(*ROUTE_KEYS, weight_column)
        .toDF("source", "target", "weight")
    )


def _build_trip_count_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return _build_edges(trips.groupBy(*ROUTE_KEYS).count(), zones, "count")


def compute_flow_ranks(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the stationary probability of each zone in the lookup under a random walk weighted by trip count."""
    scores = stationary_probabilities(
        zones.selectExpr("locationid AS node"),
        checkpoint_dataframe(_build_trip_count_edges(trips, zones)),
    )
    return scores.toDF("locationid", "score")


def find_fastest_paths(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find all-pairs shortest paths between zones in the lookup, weighting observed routes by median duration."""
    valid_trips = with_duration(trips).filter(
        "duration_seconds > 0 AND pickup_locationid != dropoff_locationid"
    )
    route_medians = values_at_ranks(
        valid_trips, ROUTE_KEYS, "duration_seconds", {"median_seconds": MEDIAN_RANK}
    )
    paths = shortest_paths(_build_edges(route_medians, zones, "median_seconds"))
    return paths.toDF("from_locationid", "to_locationid", "travel_seconds", "legs")


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect zone communities that partition the trip graph at least as well as the borough baseline."""
    boroughs = zones.selectExpr("locationid AS node", "borough AS group")
    return find_communities(_build_trip_count_edges(trips, zones), boroughs).toDF(
        "locationid", "community"
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their stationary probability in a random walk over cab trips."""
    return compute_flow_ranks(
        read_services(spark, data_dir, CAB_SERVICES), read_zones(spark, data_dir)
    )


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone travel time matrix, including pairs with no direct trips."""
    return find_fastest_paths(
        read_services(spark, data_dir, CAB_SERVICES), read_zones(spark, data_dir)
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas so that most cab trips start and end in the same area."""
    return detect_zone_communities(
        read_services(spark, data_dir, CAB_SERVICES), read_zones(spark, data_dir)
    )
