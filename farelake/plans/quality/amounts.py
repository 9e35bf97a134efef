"""Audits of cab trip charges. All amounts are compared in whole cents."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES, CHARGE_COLUMNS, YELLOW
from farelake.functions.money import MONEY_TYPE, to_money
from farelake.operators.joins import join_lookup, prefilter_by_broadcast
from farelake.operators.quantiles import nearest_rank, values_at_ranks
from farelake.operators.zones import ROUTE_KEYS
from farelake.sources.tables import read_services, with_source_id_names
from farelake.workspace import checkpoint_dataframe


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Reconcile trip totals against the sum of their charges, per service, file month and vendor.

    Null charges are treated as 0. Trips with a null total are counted but not checked.
    """
    expected_total = reduce(
        add, (to_money(f"coalesce({charge}, 0)") for charge in CHARGE_COLUMNS)
    )
    return (
        trips.withColumn("gap", to_money("total_amount") - expected_total)
        .groupBy("service", "file_month", "vendorid")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count(gap) AS checked"),
            F.expr("count_if(gap != 0) AS mismatched"),
            F.expr(f"CAST(coalesce(sum(gap), 0) AS {MONEY_TYPE}) AS net_gap"),
            F.expr(f"CAST(coalesce(sum(abs(gap)), 0) AS {MONEY_TYPE}) AS absolute_gap"),
        )
    )


def find_fare_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_route_trips: int = 5
) -> DataFrame:
    """Return trips whose fare exceeds their route's upper fence, ``Q3 + iqr_multiplier * IQR``."""
    fares = trips.filter("fare_amount > 0").dropna(subset=list(ROUTE_KEYS))
    # Rounding is monotonic, so only the quartiles and the candidate outliers need to be rounded.
    quartiles = values_at_ranks(
        fares,
        ROUTE_KEYS,
        "fare_amount",
        {"q1": nearest_rank(1, 4), "q3": nearest_rank(3, 4)},
    )
    upper_fence = to_money("q3") + iqr_multiplier * (to_money("q3") - to_money("q1"))
    fences = quartiles.filter(F.col("n") >= min_route_trips).select(
        *ROUTE_KEYS,
        "q3",
        F.col("n").alias("route_trips"),
        upper_fence.cast(MONEY_TYPE).alias("upper_fence"),
    )
    candidates = join_lookup(fares, checkpoint_dataframe(fences), ROUTE_KEYS).filter(
        "fare_amount > q3"
    )
    outliers = candidates.withColumn("fare_amount", to_money("fare_amount")).filter(
        "fare_amount > upper_fence"
    )
    return outliers.select(
        "vendorid",
        "pickup_datetime",
        *ROUTE_KEYS,
        "fare_amount",
        "route_trips",
        "upper_fence",
    )


def reconcile_refunds(trips: DataFrame) -> DataFrame:
    """Return each refunded trip and amount, with the number of refunds that have no matching charge.

    Charges and refunds are counted per trip instead of being joined, so duplicate records cannot cause join fan-out.
    """
    trip_keys = [
        "service",
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
    ]
    counts = (
        prefilter_by_broadcast(
            trips,
            trips.filter("total_amount < 0")
            .select("pickup_datetime", "dropoff_datetime")
            .distinct(),
        )
        .withColumn("amount", to_money("abs(total_amount)"))
        .groupBy(*trip_keys, "amount")
        .agg(
            F.expr("count_if(total_amount > 0) AS charges"),
            F.expr("count_if(total_amount < 0) AS refunds"),
        )
    )
    refunded = counts.filter("refunds > 0 AND amount > 0")
    return refunded.selectExpr(
        "*", "greatest(refunds - charges, 0) AS unmatched_refunds"
    )


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per vendor and month, whether cab totals equal the sum of their charges."""
    return reconcile_totals(read_services(spark, data_dir, CAB_SERVICES))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag yellow fares that are high outliers for their route."""
    return with_source_id_names(
        find_fare_outliers(read_services(spark, data_dir, [YELLOW]))
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cab refunds to the charges they reverse, and report unmatched refunds."""
    return with_source_id_names(
        reconcile_refunds(read_services(spark, data_dir, CAB_SERVICES))
    )
