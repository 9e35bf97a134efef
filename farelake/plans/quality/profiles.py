"""Monthly data profiles for detecting all-null columns, new codes and misdated files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import SERVICES, YELLOW
from farelake.functions.clock import truncate_to_month
from farelake.sources.tables import read_services, read_trips


def profile_numeric_columns(trips: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, plus min and max, per ``file_month`` and numeric column.

    The statistics are derived from value frequencies computed in one scan. Integers are stacked into a separate
    column because distinct large values could collide when cast to double.
    """
    stack_templates = {
        "bigint": "'{0}', {0}, double(NULL)",
        "double": "'{0}', bigint(NULL), {0}",
    }
    stack_rows = [
        stack_templates[sql_type].format(name)
        for name, sql_type in trips.dtypes
        if sql_type in stack_templates
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, whole, real)"
    unpivoted = trips.selectExpr("file_month", stack_expr)
    counts = (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .withColumn("value", F.expr("coalesce(real, double(whole))"))
    )
    return counts.groupBy("file_month", "column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )


def count_out_of_month_pickups(trips: DataFrame) -> DataFrame:
    """Count pickups per service and file month that fall before, in or after that month, or have a null timestamp."""
    return (
        trips.withColumn(
            "days_off",
            F.datediff(
                truncate_to_month("pickup_datetime"), truncate_to_month("file_month")
            ),
        )
        .groupBy("service", "file_month")
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("count_if(days_off < 0) AS before_month"),
            F.expr("count_if(days_off = 0) AS in_month"),
            F.expr("count_if(days_off > 0) AS after_month"),
            F.expr("count_if(pickup_datetime IS NULL) AS undated"),
            F.expr("min(pickup_datetime) AS first_pickup"),
            F.expr("max(pickup_datetime) AS last_pickup"),
        )
    )


def check_file_volumes(trips: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each service's trip count per file month with the median of the two months on either side.

    ``alert`` is ``missing`` for a gap between files, and ``low`` or ``high`` when the count differs from the median by
    more than ``factor`` times, which can indicate a truncated or duplicated download.
    """
    counts = trips.groupBy(
        "service", truncate_to_month("file_month").alias("file_month")
    ).agg(F.count("*").alias("trips"))
    service_window = Window.partitionBy("service").orderBy("file_month")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("file_month").over(service_window), -1), "file_month"
    )
    month_spine = counts.withColumn("until", fill_end_month).selectExpr(
        "service",
        "trips",
        "posexplode(sequence(file_month, until, INTERVAL 1 MONTH)) AS (later, file_month)",
    )
    monthly_counts = month_spine.selectExpr(
        "service", "file_month", "if(later = 0, trips, NULL) AS trips"
    )
    neighbour_counts = F.sort_array(
        F.array_compact(
            F.array(*[F.lag("trips", n).over(service_window) for n in (-2, -1, 1, 2)])
        )
    )
    median_expr = (
        "(get(around, (size(around) - 1) DIV 2) + get(around, size(around) DIV 2)) / 2"
    )
    alert_expr = f"""
        CASE WHEN trips = 0 THEN 'missing'
             WHEN trips * {factor} < usual_trips THEN 'low'
             WHEN trips > usual_trips * {factor} THEN 'high' END"""
    return (
        monthly_counts.withColumn("around", neighbour_counts)
        .selectExpr(
            "service",
            "file_month",
            "coalesce(trips, 0) AS trips",
            f"{median_expr} AS usual_trips",
        )
        .withColumn("alert", F.expr(alert_expr))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of yellow trips by file month."""
    return profile_numeric_columns(read_trips(spark, data_dir, YELLOW))


def stray_pickups_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each monthly file whose pickup timestamp is null or outside that month."""
    return count_out_of_month_pickups(read_services(spark, data_dir, SERVICES))


def file_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly files that are missing or have anomalous row counts compared with neighbouring months."""
    return check_file_volumes(read_services(spark, data_dir, SERVICES))
