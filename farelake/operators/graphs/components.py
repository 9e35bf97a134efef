"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in component size, so long chains cost little more than short ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.workspace import materialize_to_parquet


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``: the smallest reachable ``node``, ignoring edge direction."""
    return nodes.join(find_component_roots(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its ``component`` root for each non-root endpoint of the edges (``source``, ``target``)."""
    oriented_edges = edges.selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS smaller"
    )
    oriented_edges = materialize_to_parquet(
        oriented_edges.filter("node != smaller").distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize_to_parquet(
            _small_star(materialize_to_parquet(_large_star(oriented_edges)))
        )
    return oriented_edges.withColumnRenamed("smaller", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour.

    Materialized because Spark's skew join optimization only applies if neither side comes directly from an aggregation.
    """
    return materialize_to_parquet(
        edges.groupBy("node").agg(F.min("smaller").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).toDF("smaller", "least")
    return (
        edges.join(min_neighbours, "smaller", "left")
        .selectExpr("node", "coalesce(least, smaller) AS smaller")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(smaller = least, node, smaller) AS node", "least AS smaller"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a centre."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, smaller, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_larger").alias("is_larger")
    )
    return degrees.filter("is_larger AND links > 1").isEmpty()
