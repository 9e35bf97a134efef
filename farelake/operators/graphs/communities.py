"""Community detection by greedy modularity optimization, moving each node to its best neighbouring community."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import fits_broadcast, join_lookup
from farelake.workspace import checkpoint_dataframe, run_concurrently

# Modularity differences below this threshold are floating-point noise.
_GAIN_EPSILON = 1e-12


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's ``community``, its ``best`` candidate, and the modularity ``gain`` of moving only that node there."""

    nodes: DataFrame
    modularity: float
    total_gain: float
    best_node: int


def find_communities(
    edges: DataFrame, seed_groups: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Assign each ``node`` with an edge to a ``community``, labelled by its smallest member. Direction is ignored.

    Optimizes two initial assignments concurrently and returns the better result: ``seed_groups`` (``node``, ``group``),
    so that the result is never worse than that baseline, and a hash-based one, which is not biased by its boundaries.
    In the result, the gains of all possible single-node moves sum to at most ``tolerance``. Output is deterministic.
    """
    symmetric_edges = edges.filter("source != target").selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)", "weight"
    )
    links = checkpoint_dataframe(
        symmetric_edges.groupBy("node", "neighbour").agg(
            F.sum("weight").alias("weight")
        )
    )
    degrees = checkpoint_dataframe(
        links.groupBy("node").agg(F.sum("weight").alias("degree"))
    )
    [[node_count, total_degree]] = degrees.selectExpr(
        "count(*)", "sum(degree)"
    ).collect()
    if node_count == 0:
        return degrees.selectExpr("node", "node AS community")

    evaluate = partial(
        _evaluate_assignment, links, total_degree, fits_broadcast(degrees)
    )
    initial_assignments = [
        degrees.join(seed_groups, "node", "left").selectExpr(
            "node", "degree", "xxhash64(group) AS community"
        ),
        degrees.selectExpr(
            "node",
            "degree",
            f"pmod(xxhash64(node), ceil(sqrt({node_count}))) AS community",
        ),
    ]
    assignments = run_concurrently(
        edges.sparkSession,
        *[
            partial(_optimize_modularity, evaluate, start, tolerance)
            for start in initial_assignments
        ],
    )
    best_assignment = max(
        assignments, key=lambda assignment: round(assignment.modularity, 9)
    ).nodes
    labels = best_assignment.groupBy("community").agg(F.min("node").alias("name"))
    return best_assignment.join(labels, "community").selectExpr(
        "node", "name AS community"
    )


def _optimize_modularity(
    evaluate: Callable[[DataFrame], _CommunityAssignment],
    start: DataFrame,
    tolerance: float,
) -> _CommunityAssignment:
    """Move all nodes in parallel, halving the fraction that moves whenever conflicting moves prevent a gain.

    In the worst case only the single best move remains, which always gains, so modularity increases monotonically.
    """
    assignment, move_fraction = evaluate(start), 1.0
    for attempt in count():
        if assignment.total_gain <= tolerance:
            return assignment
        is_selected = f"pmod(xxhash64(node, {attempt}), 1000000) + 1 <= {move_fraction * 1_000_000}D OR node = {assignment.best_node}"
        new_community = f"if(gain > {_GAIN_EPSILON} AND ({is_selected}), best, community) AS community"
        candidate = evaluate(
            assignment.nodes.selectExpr("node", "degree", new_community)
        )
        if candidate.modularity > assignment.modularity + _GAIN_EPSILON:
            assignment = candidate
        else:
            move_fraction /= 2


def _evaluate_assignment(
    links: DataFrame, total_degree: int, small: bool, nodes: DataFrame
) -> _CommunityAssignment:
    neighbours = nodes.selectExpr("node AS neighbour", "community AS option")
    community_edges = join_lookup(
        links, neighbours, ["neighbour"], small=small
    ).selectExpr("node", "option", "weight", "0 AS own")
    memberships = nodes.selectExpr(
        "node", "community AS option", "0 AS weight", "degree AS own"
    )
    candidates = (
        community_edges.unionByName(memberships)
        .groupBy("node", "option")
        .agg(F.expr("sum(weight) AS weight"), F.expr("sum(own) AS own"))
        .selectExpr("*", "sum(own) OVER (PARTITION BY option) - own AS others")
        .selectExpr("*", "sum(weight) OVER (PARTITION BY node) AS degree")
        .selectExpr(
            "*",
            f"(weight - degree * (others / {total_degree})) / {total_degree} AS fit",
        )
    )
    best_moves = candidates.groupBy("node", "degree").agg(
        F.expr("max(if(own > 0, option, NULL)) AS community"),
        F.expr("max(if(own > 0, fit, NULL)) AS own_fit"),
        F.expr("max(struct(fit, option)) AS top"),
    )
    nodes = checkpoint_dataframe(
        best_moves.selectExpr(
            "*", "top.option AS best", "2 * (top.fit - own_fit) AS gain"
        ).drop("top")
    )
    [summary] = nodes.selectExpr(
        f"sum(own_fit - pow(degree / {total_degree}, 2))",
        "sum(gain)",
        "max_by(node, struct(gain, node))",
    ).collect()
    return _CommunityAssignment(nodes, *summary)
