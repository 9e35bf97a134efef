"""Revenue and payment reports for cab trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES
from farelake.functions.clock import to_date, truncate_to_month
from farelake.functions.macros import payment_type_description
from farelake.functions.money import sum_money
from farelake.operators.combine import union_all
from farelake.operators.quantiles import interpolated_percentiles
from farelake.operators.ranking import share_of
from farelake.operators.zones import enrich_totals_with_zones
from farelake.sources.tables import read_services, read_zones


def compute_revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and revenue by matched pickup zone, borough and grand total; ``grain`` identifies the level."""
    per_location = trips.groupBy("pickup_locationid").agg(
        F.count("*").alias("trips"), sum_money("total_amount").alias("total_amount")
    )
    enriched = enrich_totals_with_zones(
        per_location, zones, ["borough", "zone"], ["pickup"]
    ).withColumnsRenamed({"pickup_borough": "borough", "pickup_zone": "zone"})
    sum_exprs = [
        F.expr("coalesce(sum(trips), 0) AS trips"),
        F.expr("sum(total_amount) AS total_amount"),
    ]
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS grain"
    )
    # A rollup of empty input has no grand total row, so always union in a placeholder.
    empty_total = trips.sparkSession.sql("SELECT 'total' AS grain")
    levels = union_all(
        [enriched.rollup("borough", "zone").agg(grain, *sum_exprs), empty_total]
    )
    return levels.groupBy("grain", "borough", "zone").agg(*sum_exprs)


def compute_revenue_growth(trips: DataFrame) -> DataFrame:
    """Compute revenue and year-over-year growth per service and pickup quarter."""
    pickup_date = to_date("pickup_datetime")
    quarterly_revenue = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            "service",
            F.year(pickup_date).alias("pickup_year"),
            F.quarter(pickup_date).alias("pickup_quarter"),
        )
        .agg(sum_money("total_amount").alias("revenue"))
    )
    prior_year_window = (
        Window.partitionBy("service", "pickup_quarter")
        .orderBy("pickup_year")
        .rangeBetween(-1, -1)
    )
    return quarterly_revenue.withColumn(
        "revenue_year_before", F.max("revenue").over(prior_year_window)
    ).selectExpr(
        "*",
        "try_divide(double(revenue - revenue_year_before), double(revenue_year_before)) AS growth",
    )


def compute_payment_mix(trips: DataFrame) -> DataFrame:
    """Compute trip count, share of hourly trips and tip-to-fare ratio per service, pickup hour and payment type."""
    tip_filter = "FILTER (WHERE fare_amount > 0 AND tip_amount >= 0)"
    payment_mix = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            "service",
            F.hour("pickup_datetime").alias("pickup_hour"),
            F.expr(payment_type_description("payment_type")).alias(
                "payment_type_description"
            ),
        )
        .agg(
            F.expr("count(*) AS trips"),
            F.expr(
                f"sum(tip_amount) {tip_filter} / sum(fare_amount) {tip_filter} AS tip_rate"
            ),
        )
    )
    share = share_of("trips", "service", "pickup_hour").alias("share")
    return payment_mix.select(
        "service", "pickup_hour", "payment_type_description", "trips", share, "tip_rate"
    )


def compute_fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of positive fares per service and pickup month."""
    valid_trips = trips.filter("pickup_datetime IS NOT NULL AND fare_amount > 0")
    trips_with_month = valid_trips.withColumn(
        "pickup_month", truncate_to_month("pickup_datetime")
    )
    percents = {"p50": 50, "p90": 90, "p99": 99}
    percentiles = interpolated_percentiles(
        trips_with_month, ["service", "pickup_month"], "fare_amount", percents
    )
    return percentiles.withColumnRenamed("n", "trips")


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cab trips and revenue per pickup zone, with subtotals per borough and a grand total."""
    return compute_revenue_rollup(
        read_services(spark, data_dir, CAB_SERVICES), read_zones(spark, data_dir)
    )


def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quarter's cab revenue with the same quarter of the prior year."""
    return compute_revenue_growth(read_services(spark, data_dir, CAB_SERVICES))


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cab payment mix and tip rate for each hour of the day."""
    return compute_payment_mix(read_services(spark, data_dir, CAB_SERVICES))


def monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact monthly percentiles of cab fares, which are more robust to outliers than means."""
    return compute_fare_percentiles(read_services(spark, data_dir, CAB_SERVICES))
