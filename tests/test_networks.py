"""Tests comparing the graph jobs with brute-force dense-matrix implementations."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from farelake.operators.graphs.communities import find_communities
from farelake.operators.graphs.components import connected_components
from farelake.operators.graphs.paths import shortest_paths
from farelake.operators.graphs.walks import stationary_probabilities
from farelake.plans.networks.zones import (
    fastest_zone_paths,
    zone_communities,
    zone_flow_rank,
)
from tests.building import make_df
from tests.comparing import multiset, collect_rows, run_sql

EDGE_COLUMNS = {"source": "bigint", "target": "bigint", "weight": "bigint"}
NODE_COLUMNS = {"node": "bigint"}

ROUTES_SQL = """
    SELECT pulocationid, dolocationid, count(*) AS trips,
           quantile_disc(seconds, 0.5) FILTER (seconds > 0 AND pulocationid <> dolocationid) AS median
    FROM (SELECT pulocationid, dolocationid, datediff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds
          FROM yellow_trips
          UNION ALL
          SELECT pulocationid, dolocationid, datediff('second', lpep_pickup_datetime, lpep_dropoff_datetime)
          FROM green_trips)
    SEMI JOIN taxi_zones p ON p.locationid = pulocationid
    SEMI JOIN taxi_zones d ON d.locationid = dolocationid
    GROUP BY ALL"""


def _load_edges(data_dir: str, weight_col: str) -> list[tuple[int, int, int]]:
    routes = run_sql(ROUTES_SQL, data_dir).to_pylist()
    return [
        (route["pulocationid"], route["dolocationid"], route[weight_col])
        for route in routes
        if route[weight_col]
    ]


def _load_zone_boroughs(data_dir: str) -> dict[int, str]:
    return {
        zone["locationid"]: zone["borough"]
        for zone in run_sql("FROM taxi_zones", data_dir).to_pylist()
    }


def _build_adjacency_matrix(
    nodes: list[int], edges: list[tuple[int, int, int]]
) -> np.ndarray:
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] += weight
    return matrix


def _solve_pagerank(
    nodes: list[int], edges: list[tuple[int, int, int]]
) -> dict[int, float]:
    weights = _build_adjacency_matrix(nodes, edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_flow_rank_matches_stationary_distribution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = _solve_pagerank(
        list(_load_zone_boroughs(data_dir)), _load_edges(data_dir, "trips")
    )
    assert dict(zone_flow_rank(spark, data_dir).collect()) == pytest.approx(
        expected, abs=1e-8
    )


def test_stationary_distribution_is_uniform_without_edges(spark):
    scores = stationary_probabilities(
        make_df(spark, NODE_COLUMNS, [[1], [2]]), make_df(spark, EDGE_COLUMNS, [])
    )
    assert dict(scores.collect()) == pytest.approx({1: 0.5, 2: 0.5})


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_fastest_paths_match_floyd_warshall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    zones = list(_load_zone_boroughs(data_dir))
    seconds = _build_adjacency_matrix(zones, _load_edges(data_dir, "median"))
    costs = np.where(seconds > 0, seconds * 1000 + 1, np.inf)
    for via in range(len(zones)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via]])
    expected = [
        (zones[i], zones[j], *divmod(int(costs[i, j]), 1000))
        for i, j in np.argwhere(costs < np.inf)
        if i != j
    ]
    assert collect_rows(fastest_zone_paths(spark, data_dir)) == Counter(expected)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_shortest_paths_break_ties_by_fewest_hops(spark):
    paths = shortest_paths(
        make_df(
            spark,
            EDGE_COLUMNS,
            [(1, 2, 5), (2, 3, 5), (1, 3, 10), (3, 4, 1), (1, 4, 12), (4, 4, 1)],
        )
    )
    assert collect_rows(paths.filter("source = 1")) == multiset(
        (1, 2, 5, 1), (1, 3, 10, 1), (1, 4, 11, 2)
    )


def test_connected_components_span_long_shuffled_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 220), 120)
    edges = (
        [(a, b, 1) for a, b in pairwise(chain)]
        + [(50, leaf, 1) for leaf in range(10, 50)]
        + [(1, 1, 1)]
    )
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(10, 51), 10) | {1: 1, 2: 2}
    )
    nodes = make_df(spark, NODE_COLUMNS, [[node] for node in expected])
    assert (
        dict(connected_components(nodes, make_df(spark, EDGE_COLUMNS, edges)).collect())
        == expected
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_community_modularity_beats_borough_baseline_and_is_locally_optimal(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    communities = dict(zone_communities(spark, data_dir).collect())
    edges = [edge for edge in _load_edges(data_dir, "trips") if edge[0] != edge[1]]
    zones = sorted(communities)
    assert set(zones) == {zone for edge in edges for zone in edge[:2]}
    assert all(
        label == min(zone for zone in zones if communities[zone] == label)
        for label in communities.values()
    )

    weights = (
        _build_adjacency_matrix(zones, edges) + _build_adjacency_matrix(zones, edges).T
    )
    weights /= weights.sum()
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def compute_modularity(assignments: dict) -> float:
        labels = np.array([hash(assignments[zone]) for zone in zones])
        return modularity_matrix[labels[:, None] == labels].sum()

    actual_modularity = compute_modularity(communities)
    assert actual_modularity >= compute_modularity(_load_zone_boroughs(data_dir))
    single_node_moves = (
        communities | {zone: label}
        for zone in zones
        for label in set(communities.values())
    )
    assert max(map(compute_modularity, single_node_moves)) <= actual_modularity + 0.002


def test_recovers_planted_communities_regardless_of_partition_count(spark):
    edges = [(a, b, 10) for a in range(12) for b in range(a) if a // 4 == b // 4] + [
        (0, 4, 1),
        (4, 8, 1),
    ]
    groups = make_df(
        spark, {**NODE_COLUMNS, "group": "string"}, [(node, None) for node in range(12)]
    )
    for num_partitions in (1, 5):
        actual = find_communities(
            make_df(spark, EDGE_COLUMNS, edges).repartition(num_partitions), groups
        )
        assert dict(actual.collect()) == {node: node // 4 * 4 for node in range(12)}
