"""Anomaly scoring for cab trips, to detect meter faults and overcharging.

Each trip is compared with its peer group on five log-scaled signals. Deviations are robust z-scores based on the
group's median and IQR, so outliers do not distort the baseline. The most anomalous trips have the fewest peers, so
trips with too few fall back to global statistics.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import CAB_SERVICES, CHARGE_COLUMNS
from farelake.functions.clock import with_duration
from farelake.operators.joins import fits_broadcast, join_lookup
from farelake.operators.quantiles import MEDIAN_RANK, nearest_rank, values_at_ranks
from farelake.operators.zones import ROUTE_KEYS
from farelake.sources.tables import read_services
from farelake.workspace import checkpoint_dataframe

MIN_PEERS = 8
CLEAR_ANOMALY_THRESHOLD = 8
# Log values are quantized to hundredths, so one step is about one percent.
STEPS = 100
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


class Signal(NamedTuple):
    """An anomaly signal: a SQL measure, its peer grouping keys, and a lower bound on the spread, in percent.

    For the global comparison, ``allowance`` is subtracted from the measure first, e.g. to adjust for trip distance.
    """

    measure: str
    peers: tuple[str, ...]
    min_spread: int
    allowance: str = "0"


def _signed_log1p(expr: str) -> str:
    return f"signum({expr}) * log1p(abs({expr}))"


_DISTANCE_BAND = f"rint({_signed_log1p('trip_distance')} * 8)"
_LOG_MILES = "log1p(abs(trip_distance))"
_TOTAL_CHARGES = " + ".join(f"coalesce({charge}, 0)" for charge in CHARGE_COLUMNS)

# Use absolute amounts so that the refund of a normal trip is not scored as an anomaly.
SIGNALS = {
    "distance": Signal(_signed_log1p("trip_distance"), ROUTE_KEYS, 15),
    "duration": Signal(
        _signed_log1p("duration_seconds / 60"), (_DISTANCE_BAND,), 15, _LOG_MILES
    ),
    "fare": Signal(
        "log1p(abs(fare_amount))", ("ratecodeid", _DISTANCE_BAND), 10, _LOG_MILES
    ),
    "tip": Signal(
        "log1p(abs(tip_amount) / (abs(fare_amount) + 1))", ("payment_type",), 15
    ),
    "total": Signal(
        f"log1p(abs(total_amount)) - log1p(least(abs({_TOTAL_CHARGES}), 1e300))",
        ("service",),
        5,
    ),
}


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the L2 norm of a trip's robust z-scores, and ``oddest_in``, its most anomalous signal.

    Normal trips score below about 4. A signal is only skipped, contributing 0, when its measure is null.
    """
    features = with_duration(trips)
    for name, signal in SIGNALS.items():
        features = features.selectExpr(
            "*",
            f"xxhash64({_peer_key(signal)}) AS {name}_peers",
            f"int(rint(({signal.measure}) * {STEPS})) AS {name}_value",
            f"int(rint(({signal.measure} - coalesce({signal.allowance}, 1)) * {STEPS})) AS {name}_overall",
        )
    peer_stats = checkpoint_dataframe(_compute_peer_stats(features))
    can_broadcast = fits_broadcast(peer_stats)
    global_stats = {
        row.signal: (row.median, row.spread)
        for row in peer_stats.filter("peers IS NULL").collect()
    }
    deviations = []
    for signal_id, (name, signal) in enumerate(SIGNALS.items()):
        columns = [
            f"{column} AS {name}_{column}" for column in ("peers", "median", "spread")
        ]
        signal_stats = peer_stats.filter(
            f"signal = {signal_id} AND n >= {MIN_PEERS}"
        ).selectExpr(*columns)
        features = join_lookup(
            features, signal_stats, [f"{name}_peers"], "left", small=can_broadcast
        )
        median, spread = global_stats.get(signal_id, (0, 0))
        peer_zscore = f"abs({name}_value - {name}_median) / greatest({name}_spread, {signal.min_spread})"
        global_zscore = (
            f"abs({name}_overall - ({median})) / {max(spread, signal.min_spread)}D"
        )
        deviations.append(
            f"coalesce({peer_zscore}, {global_zscore}, 0) AS {name}_deviation"
        )
    deviation_columns = [f"{name}_deviation" for name in SIGNALS]
    cases = " ".join(f"WHEN {name}_deviation THEN '{name}'" for name in SIGNALS)
    top_signal = (
        f"CASE greatest({', '.join(deviation_columns)}) WHEN 0 THEN NULL {cases} END"
    )
    return features.selectExpr(
        *trips.columns, "duration_seconds", *deviations
    ).selectExpr(
        *trips.columns,
        "duration_seconds",
        f"sqrt({' + '.join(f'{name} * {name}' for name in deviation_columns)}) AS anomaly_score",
        # Duration and fare are scored relative to distance, so a bad distance inflates their deviations too.
        f"if(distance_deviation > {CLEAR_ANOMALY_THRESHOLD}, 'distance', {top_signal}) AS oddest_in",
    )


def _peer_key(signal: Signal) -> str:
    # xxhash64 skips nulls, so add a null indicator per column to avoid collisions.
    return ", ".join(f"{column}, {column} IS NULL" for column in signal.peers)


def _compute_peer_stats(features: DataFrame) -> DataFrame:
    """Compute each signal's median and spread per peer group. Rows with null ``peers`` hold the global statistics."""
    stack_args = (
        f"{i}, {name}_peers, {name}_value, {i}, NULL, {name}_overall"
        for i, name in enumerate(SIGNALS)
    )
    unpivoted = features.selectExpr(
        f"stack({2 * len(SIGNALS)}, {', '.join(stack_args)}) AS (signal, peers, value)"
    )
    ranks = {"q1": nearest_rank(1, 4), "median": MEDIAN_RANK, "q3": nearest_rank(3, 4)}
    quartiles = values_at_ranks(unpivoted, ["signal", "peers"], "value", ranks)
    return quartiles.selectExpr(
        "signal", "peers", "n", "median", f"(q3 - q1) / {IQR_PER_STDDEV}D AS spread"
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cab trip by how anomalous its distance, duration and amounts are relative to its peer groups."""
    return score_anomalies(read_services(spark, data_dir, CAB_SERVICES)).select(
        "service",
        "vendorid",
        "pickup_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "duration_seconds",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "anomaly_score",
        "oddest_in",
    )
