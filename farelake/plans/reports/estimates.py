"""Reports built on sketches and other aggregates whose size does not grow with the number of trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES, FHV, SERVICES
from farelake.functions.labels import month_label, year_label
from farelake.operators.zones import ROUTE_KEYS
from farelake.sources.stored import StoredTable
from farelake.sources.tables import read_services, read_trips, with_source_id_names
from farelake.workspace import checkpoint_dataframe, new_folder

# 2**14 registers take 8 kB and give a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 4_000


def sketch_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of trip counts and HyperLogLog sketches of bases and base routes, one row per file month."""
    columns = {
        "file_month": "date",
        "trips": "bigint",
        "bases": "binary",
        "base_routes": "binary",
    }
    return StoredTable(spark, path, columns, ["file_month"])


def store_base_sketches(trips: DataFrame, table: StoredTable) -> None:
    """Overwrite the sketch partitions for the file months present in the for-hire ``trips``."""

    def build_sketch(*columns: str) -> Column:
        # Hashing first also counts empty strings, which the sketch would otherwise skip.
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return F.hll_sketch_agg(
            F.when(F.expr(all_not_null), F.xxhash64(*columns)), SKETCH_PRECISION
        )

    monthly_sketches = trips.groupBy("file_month").agg(
        F.count("*").alias("trips"),
        build_sketch("dispatching_base_num").alias("bases"),
        build_sketch("dispatching_base_num", "pulocationid", "dolocationid").alias(
            "base_routes"
        ),
    )
    table.overwrite_partitions(monthly_sketches)


def estimate_bases(sketches: DataFrame) -> DataFrame:
    """Merge sketches into trip counts and approximate distinct bases and base routes per month, year and ``all``."""
    period = F.explode(
        F.array(month_label("file_month"), year_label("file_month"), F.lit("all"))
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("bases", "base_routes")
    ]
    return (
        sketches.withColumn("period", period)
        .groupBy("period")
        .agg(F.sum("trips").alias("trips"), *estimates)
    )


def estimate_total_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ``total_amount`` per service and pickup zone."""
    quantiles = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        trips.filter("total_amount IS NOT NULL")
        .groupBy("service", "pickup_locationid")
        .agg(F.count("*").alias("trips"), quantiles.alias("q"))
        .selectExpr(
            "service",
            "pickup_locationid",
            "trips",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips with non-null location ids.

    Cardinality is bounded by the number of id pairs, and each task partially aggregates before the shuffle. A
    heavy-hitter sketch would save nothing, so the counts are exact.
    """
    route_counts = checkpoint_dataframe(
        trips.dropna(subset=list(ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("trips"))
    )
    [[total_count]] = route_counts.selectExpr("coalesce(sum(trips), 0)").collect()
    return route_counts.filter(F.col("trips") >= min_share * total_count).selectExpr(
        "*", f"{total_count}L AS all_trips"
    )


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of for-hire trips and use them to estimate distinct bases and base routes."""
    table = sketch_table(spark, new_folder(spark, "base_sketches"))
    store_base_sketches(read_trips(spark, data_dir, FHV), table)
    return estimate_bases(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of cab trip totals for each pickup zone."""
    return with_source_id_names(
        estimate_total_quantiles(read_services(spark, data_dir, CAB_SERVICES))
    )


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that meet the minimum share of trips across all three services."""
    return with_source_id_names(
        find_frequent_routes(read_services(spark, data_dir, SERVICES))
    )
