"""All-pairs shortest paths (Bellman-Ford)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import fits_broadcast
from farelake.workspace import materialize_to_parquet

HOPS_PER_PASS = 3


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``, in fewest ``hops``.

    Weights must be positive integers. Distance and hops are packed into one cost, so that a single ``min`` selects the
    best path. Sources are searched independently: if the edges are small enough to broadcast, paths stay partitioned
    by source and each pass extends them by several hops without a shuffle.
    """
    edges = materialize_to_parquet(edges.filter("source != target"))
    can_broadcast = fits_broadcast(edges)
    hop_limit = edges.select("source").distinct().count() + 2
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths = edges.selectExpr(
        "source", "target", f"weight * {hop_limit} + 1 AS cost", "true AS improved"
    )
    while not paths.filter("improved").isEmpty():
        # Prune edges with a known cheaper multi-hop path, as they cannot be part of any shortest path.
        candidate_edges = _with_self_loops(paths.filter(f"mod(cost, {hop_limit}) = 1"))
        paths = paths.repartition(num_partitions, "source")
        for _ in range(HOPS_PER_PASS):
            paths = _relax_paths(
                paths,
                F.broadcast(candidate_edges) if can_broadcast else candidate_edges,
            )
        paths = materialize_to_parquet(paths)
    return paths.selectExpr(
        "source",
        "target",
        f"cost DIV {hop_limit} AS distance",
        f"int(mod(cost, {hop_limit})) AS hops",
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges plus a zero-cost self-loop for each source node."""
    self_loops = edges.selectExpr(
        "source AS via", "source AS beyond", "0L AS further"
    ).distinct()
    return self_loops.union(edges.select("source", "target", "cost"))


def _relax_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path improved in the previous step by one hop, and keep the cheapest path per source and target."""
    return (
        paths.join(edges, F.expr("if(improved, target, NULL) = via"), "left")
        .filter("NOT source <=> beyond")
        .groupBy("source", F.coalesce("beyond", "target").alias("target"))
        .agg(
            F.expr("min(cost + coalesce(further, 0)) AS cost"),
            F.expr("min(if(further > 0, NULL, cost)) AS known"),
        )
        .selectExpr("source", "target", "cost", "NOT cost <=> known AS improved")
    )
