"""Connected components of for-hire bases that dispatch each other's vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FHV
from farelake.functions.labels import parse_base_number
from farelake.operators.graphs.components import connected_components
from farelake.sources.tables import read_trips
from farelake.workspace import checkpoint_dataframe


def find_affiliation_groups(trips: DataFrame) -> DataFrame:
    """Return each base with its connected component's id (the smallest base number), size and dispatched trip count.

    Malformed base numbers are ignored, so the graph has at most 100,000 nodes regardless of trip volume.
    """
    edges = trips.selectExpr(
        f"{parse_base_number('dispatching_base_num')} AS source",
        f"{parse_base_number('affiliated_base_number')} AS target",
    )
    edges = checkpoint_dataframe(edges.groupBy("source", "target").count())
    endpoints = edges.selectExpr(
        "stack(2, source, count, target, 0L) AS (node, trips)"
    ).filter("node IS NOT NULL")
    bases = connected_components(
        endpoints.groupBy("node").agg(F.sum("trips").alias("trips")), edges.dropna()
    )
    return bases.selectExpr(
        "node AS base",
        "component AS group_base",
        "count(*) OVER (PARTITION BY component) AS group_size",
        "sum(trips) OVER (PARTITION BY component) AS group_trips",
    )


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of for-hire bases that dispatch each other's vehicles, directly or transitively."""
    return find_affiliation_groups(read_trips(spark, data_dir, FHV))
