"""Tip prediction and payment type imputation."""

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import CHARGE_COLUMNS, YELLOW
from farelake.functions.macros import CARD, CASH
from farelake.operators.quantiles import MEDIAN_RANK, values_at_ranks
from farelake.plans.models.holdout import split_by_file_month
from farelake.sources.tables import read_services, with_source_id_names

PRIOR_TRIPS = 10
# Cap for sums and products of extreme amounts, which would otherwise overflow to infinity.
_MAX_DOUBLE = f"{sys.float_info.max}D"

_OTHER_CHARGES = [
    charge
    for charge in CHARGE_COLUMNS
    if charge in YELLOW.columns and charge != "tip_amount"
]
_PRE_TIP_AMOUNT = f"least(greatest({' + '.join(f'coalesce({charge}, 0)' for charge in _OTHER_CHARGES)}, 1), {_MAX_DOUBLE})"
# Bucket pre-tip amounts by powers of two, which gives at most about a thousand buckets.
_AMOUNT_BUCKET = f"int(log2({_PRE_TIP_AMOUNT}))"
_TIP_SIGN = "coalesce(int(signum(tip_amount)), 2)"


def _map_lookup_sql(mapping: dict[int, float], key_expr: str, default: float) -> str:
    entries = ", ".join(f"{key}, {value}D" for key, value in mapping.items())
    return (
        f"coalesce(try_element_at(map({entries}), {key_expr}), {default}D)"
        if mapping
        else f"{default}D"
    )


@dataclass(frozen=True)
class TipModel:
    """Predicts tips from the median tip rate per pre-tip amount bucket, as the median minimizes absolute error.

    Rates for sparse buckets are shrunk towards the global median.
    """

    usual_rate: float
    band_rates: dict[int, float]

    @classmethod
    def fit(cls, trips: DataFrame) -> "TipModel":
        rate = f"least(rint(tip_amount / {_PRE_TIP_AMOUNT} * 1000), {_MAX_DOUBLE})"
        rates = trips.filter("tip_amount IS NOT NULL").selectExpr(
            f"explode(array({_AMOUNT_BUCKET}, NULL)) AS band", f"{rate} AS rate"
        )
        medians = values_at_ranks(
            rates, ["band"], "rate", {"median": MEDIAN_RANK}
        ).collect()
        prior = next(
            (median / 1000 for bucket, _, median in medians if bucket is None), 0.0
        )
        stats = {
            bucket: (median / 1000, n / (n + PRIOR_TRIPS))
            for bucket, n, median in medians
            if bucket is not None
        }
        return cls(
            prior,
            {
                bucket: prior + (median - prior) * weight
                for bucket, (median, weight) in stats.items()
            },
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_tip``. To avoid target leakage, neither the tip nor the total that includes it is used."""
        rate = _map_lookup_sql(self.band_rates, _AMOUNT_BUCKET, self.usual_rate)
        return trips.withColumn(
            "predicted_tip", F.expr(f"least({_PRE_TIP_AMOUNT} * {rate}, {_MAX_DOUBLE})")
        )


@dataclass(frozen=True)
class CashModel:
    """Estimates the probability of a cash payment from the sign of the tip and the pre-tip amount bucket.

    Cash tips are rarely recorded, which makes the tip a strong predictor. Probabilities for sparse combinations are
    smoothed towards those for their tip sign, which are in turn smoothed towards the global cash rate.
    """

    overall: float
    by_tip: dict[int, float]
    by_tip_and_band: dict[int, dict[int, float]]

    @classmethod
    def fit(cls, trips: DataFrame) -> "CashModel":
        features = trips.selectExpr(
            f"{_TIP_SIGN} AS tip", f"{_AMOUNT_BUCKET} AS band", "payment_type"
        )
        counts = features.rollup("tip", "band").agg(
            F.expr(f"count_if(payment_type = {CASH})"), F.expr("count(*)")
        )
        overall, by_tip, by_tip_and_bucket = 0.5, {}, {}
        for tip_sign, bucket, cash_count, total_count in counts.orderBy(
            "tip", "band"
        ).collect():
            prob = (cash_count + PRIOR_TRIPS * by_tip.get(tip_sign, overall)) / (
                total_count + PRIOR_TRIPS
            )
            if tip_sign is None:
                overall = prob
            elif bucket is None:
                by_tip[tip_sign], by_tip_and_bucket[tip_sign] = prob, {}
            else:
                by_tip_and_bucket[tip_sign][bucket] = prob
        return cls(overall, by_tip, by_tip_and_bucket)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``cash_probability`` and ``predicted_type``, the more likely payment type."""
        prob_exprs = [
            f"if({_TIP_SIGN} = {tip_sign}, {_map_lookup_sql(self.by_tip_and_band[tip_sign], _AMOUNT_BUCKET, prob)}, NULL)"
            for tip_sign, prob in self.by_tip.items()
        ]
        scored = trips.withColumn(
            "cash_probability",
            F.coalesce(*map(F.expr, prob_exprs), F.lit(self.overall)),
        )
        return scored.withColumn(
            "predicted_type",
            F.expr(f"bigint(if(cash_probability > 0.5, {CASH}, {CARD}))"),
        )


def predict_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on yellow card payments from file months before 2021, and predict tips for the later months."""
    trips = read_services(spark, data_dir, [YELLOW])
    train, holdout = split_by_file_month(
        trips.filter(f"payment_type = {CARD} AND fare_amount > 0 AND tip_amount >= 0")
    )
    return with_source_id_names(TipModel.fit(train).predict(holdout)).select(
        "vendorid",
        "pickup_datetime",
        "pulocationid",
        "fare_amount",
        "tip_amount",
        "predicted_tip",
    )


def impute_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute card or cash for yellow trips with a null payment type, and score the holdout set for validation."""
    trips = read_services(spark, data_dir, [YELLOW])
    train, holdout = split_by_file_month(
        trips.filter(F.col("payment_type").isin(CARD, CASH))
    )
    scored = CashModel.fit(train).predict(
        holdout.unionByName(trips.filter("payment_type IS NULL"))
    )
    return scored.select(
        "vendorid",
        "pickup_datetime",
        "file_month",
        "tip_amount",
        "payment_type",
        "cash_probability",
        "predicted_type",
    )
