"""Helpers for combining DataFrames without a join."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge the columns of DataFrames with at most one row each into exactly one row. Empty inputs yield nulls."""
    unioned = union_all(dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
