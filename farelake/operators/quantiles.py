"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module instead builds a
histogram, rolls it up into coarse buckets, and sorts only the few buckets that contain a requested rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.operators.numbering import exclusive_running_sum
from farelake.workspace import checkpoint_dataframe

BUCKETS_PER_LOG_UNIT = 8


def nearest_rank(numerator: int, denominator: int) -> str:
    """Return SQL for the rank ``ceil(n * numerator / denominator)``. A fraction of 1/2 gives the lower median."""
    return f"(n * {numerator} + {denominator - 1}) DIV {denominator}"


MEDIAN_RANK = nearest_rank(1, 2)


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with its non-null count ``n`` and the values at the given ranks.

    ``ranks`` maps output columns to SQL expressions in terms of ``n``; ranks are 1-based and ascending. Each input
    row is counted ``weight`` times.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(F.expr(f"sum({weight}) AS _count"))
    )
    bucket_expr = f"bigint(signum({value_col}) * log1p(abs(double({value_col}))) * {BUCKETS_PER_LOG_UNIT})"
    histogram = checkpoint_dataframe(
        value_counts.withColumn("_bucket", F.expr(bucket_expr))
    )
    bucket_keys = [*group_cols, "_bucket"]

    bucket_sizes = histogram.groupBy(bucket_keys).agg(F.sum("_count").alias("_size"))
    bucket_offsets = bucket_sizes.withColumns(
        {
            "_before": exclusive_running_sum("_size", group_cols, ["_bucket"]),
            "n": F.sum("_size").over(Window.partitionBy(*group_cols)),
        }
    )
    target_buckets = bucket_offsets.filter(
        " OR ".join(
            f"({rank}) BETWEEN _before + 1 AND _before + _size"
            for rank in ranks.values()
        )
    )

    candidates = join_null_safe(
        histogram, broadcast_if_small(checkpoint_dataframe(target_buckets)), bucket_keys
    )
    cumulative_count = (
        F.col("_before")
        + exclusive_running_sum("_count", bucket_keys, [value_col])
        + F.col("_count")
    )
    agg_exprs = [
        F.expr(f"min(if(_reached >= ({rank}), {value_col}, NULL)) AS {name}")
        for name, rank in ranks.items()
    ]
    return (
        candidates.withColumn("_reached", cumulative_count)
        .groupBy(*group_cols, "n")
        .agg(*agg_exprs)
    )


def interpolated_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group with its non-null count ``n`` and exact, linearly interpolated percentiles."""
    ranks, percentile_exprs = {}, []
    for name, percentile in percentiles.items():
        lower_rank = f"(n - 1) * {percentile} DIV 100 + 1"
        ranks |= {
            f"{name}_below": lower_rank,
            f"{name}_above": f"least({lower_rank} + 1, n)",
        }
        fraction = f"mod((n - 1) * {percentile}, 100) / 100"
        percentile_exprs.append(
            f"{name}_below + ({name}_above - {name}_below) * ({fraction}) AS {name}"
        )
    return values_at_ranks(df, group_cols, value_col, ranks).selectExpr(
        *group_cols, "n", *percentile_exprs
    )
