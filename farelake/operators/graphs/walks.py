"""Stationary distribution of a random walk (PageRank)."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small
from farelake.workspace import checkpoint_dataframe

STEPS_PER_PASS = 8
# Extrapolation is faster but may not converge. Later passes use plain power iteration, which always converges.
EXTRAPOLATED_PASSES = 10


def stationary_probabilities(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its stationary probability as ``score``.

    With probability ``damping`` the walk follows an edge, chosen by weight. Otherwise, and always at a dangling node,
    it teleports to a random node. As teleportation is uniform, the scores are proportional to the solution of
    ``visits = 1 + inflow``, where each step is one join and one sum. Iteration stops once a step changes the visits by
    less than ``tolerance`` relative to their total.
    """
    transitions = broadcast_if_small(
        checkpoint_dataframe(_build_transitions(nodes, edges, damping))
    )
    ranks = nodes.select("node", F.lit(1 / (1 - damping)).alias("visits"))
    for pass_number in count(1):
        history = checkpoint_dataframe(_run_power_iterations(ranks, transitions))
        deltas = [
            f"(trail[{step + 1}] - trail[{step}])" for step in range(STEPS_PER_PASS)
        ]
        inner_products = ", ".join(
            f"sum({left} * {right})" for left in deltas for right in deltas
        )
        [[total, residual, gram]] = history.selectExpr(
            "sum(visits)", f"sum(abs{deltas[-1]})", f"array({inner_products})"
        ).collect()
        if total is None or residual < tolerance * total:
            return history.select(
                "node", (F.col("visits") / F.lit(total)).alias("score")
            )
        ranks = (
            _extrapolate(history, gram)
            if pass_number <= EXTRAPOLATED_PASSES
            else history
        )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's transition probability, plus one ``carries`` row per node that only propagates its history."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probability = f"{damping}D * weight / leaving AS chance"
    transitions = edges.join(out_weights, "source").selectExpr(
        "source AS node", "target", probability, "false AS carries"
    )
    return transitions.unionByName(
        nodes.selectExpr("node", "node AS target", "0D AS chance", "true AS carries")
    )


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass, returning the final ``visits`` and a ``trail`` array of all iterates, including the initial one."""
    history_columns = []
    for step in range(STEPS_PER_PASS):
        column_mapping = {
            **{name: name for name in history_columns},
            f"step_{step}": "visits",
        }
        ranks = (
            ranks.join(transitions, "node")
            .groupBy(F.expr("target AS node"))
            .agg(
                F.expr("1 + sum(visits * chance) AS visits"),
                *[
                    F.expr(f"sum(if(carries, {value}, 0)) AS {name}")
                    for name, value in column_mapping.items()
                ],
            )
        )
        history_columns = list(column_mapping)
    return ranks.select(
        "node", "visits", F.array(*history_columns, "visits").alias("trail")
    )


def _extrapolate(history: DataFrame, gram: list[float]) -> DataFrame:
    """Combine the iterates of a pass with weights that minimize the residual (reduced rank extrapolation)."""
    gram_matrix = np.reshape(gram, (STEPS_PER_PASS, STEPS_PER_PASS))
    regularized = gram_matrix + 1e-12 * np.diag(gram_matrix.diagonal())
    weights = np.linalg.solve(regularized, np.ones(STEPS_PER_PASS))
    coefficients = (weights / weights.sum()).tolist()
    weighted_sum = " + ".join(
        f"{coefficient}D * trail[{step}]"
        for step, coefficient in enumerate(coefficients, start=1)
    )
    return history.selectExpr("node", f"{weighted_sum} AS visits")
