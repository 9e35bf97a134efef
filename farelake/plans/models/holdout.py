"""Time-based split into training and holdout sets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_SCORED_MONTH = date(2021, 1, 1)


def split_by_file_month(
    trips: DataFrame, cutoff_month: date = FIRST_SCORED_MONTH
) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set with ``file_month`` before ``cutoff_month``, and a holdout set from then on."""
    is_train = F.col("file_month") < cutoff_month
    return trips.filter(is_train), trips.filter(~is_train)
