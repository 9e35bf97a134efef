"""Row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclusive_running_sum(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> Column:
    """Return the running sum of ``value_col`` within each group, excluding the current row."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(running_window) - F.col(value_col)


def number_rows(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Assign consecutive zero-based row numbers per group, ordered by ``block_cols`` and then ``order_col``.

    ``block_cols`` must split each group into blocks of bounded size. Rows are numbered within their block and offset
    by the sizes of the preceding blocks, so only the block sizes are shuffled to a single task.
    """
    keyed_rows = df.withColumn("_piece", F.struct(*group_cols, *block_cols))
    block_sizes = (
        keyed_rows.groupBy("_piece")
        .agg(F.count("*").alias("_rows"))
        .select("*", "_piece.*")
    )
    offsets = block_sizes.select(
        "_piece",
        exclusive_running_sum("_rows", group_cols, block_cols).alias("_offset"),
    )
    numbered_in_block = keyed_rows.withColumn(
        output_col, F.row_number().over(Window.partitionBy("_piece").orderBy(order_col))
    )
    numbered_in_group = numbered_in_block.join(offsets, "_piece").withColumn(
        output_col, F.expr(f"_offset + `{output_col}` - 1")
    )
    return numbered_in_group.drop("_piece", "_offset")
