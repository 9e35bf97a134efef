"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from farelake.llm.arrays import slice_by_bytes
from farelake.llm.shipping import ship_library
from farelake.workspace import unique_name

SLICE_BYTES = 1 << 20


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[Column],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` using an Arrow UDF, without a shuffle.

    ``func`` takes one Arrow array per input column and returns one array or list per output column. Only ``input_cols``
    are sent to Python. They are processed in slices holding about ``slice_bytes`` of the first input, which must be a
    string column without nulls.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_slices(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in slice_by_bytes(columns[0], slice_bytes):
            results = zip(
                func(*(column[row_slice] for column in columns)), fields, strict=True
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [_to_arrow_array(*result) for result in results], fields=fields
                )
            )
            # Python workers are reused, so each would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic so the optimiser doesn't inline the UDF into downstream filters and evaluate it twice.
    udf = F.arrow_udf(process_slices, schema).asNondeterministic()
    struct_col = unique_name("computed")
    output_cols = {name: F.col(struct_col)[name] for name in schema.names}
    return (
        df.withColumn(struct_col, udf(*input_cols))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def _to_arrow_array(values: Sequence, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting by hashing ``keys``, independently of partitioning."""
    key_hash = F.xxhash64(*keys)
    return (
        df.where(F.pmod(key_hash, F.lit(max(df.count(), 1))) < max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def get_num_tasks(total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed to keep the average load at or below ``size_per_task``."""
    return max(1, math.ceil(total_size / size_per_task))


def join_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` by matching its first column to ``key``, adding its remaining columns to ``df``."""
    result_key, *output_cols = results_df.columns
    left_key = unique_name("key")
    right_key = unique_name("key")
    left_df = df.withColumn(left_key, key).drop(*output_cols)
    return left_df.join(
        results_df.withColumnRenamed(result_key, right_key),
        F.col(left_key) == F.col(right_key),
        "left",
    ).drop(left_key, right_key)
