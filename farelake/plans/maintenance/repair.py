"""Table repair jobs: small file compaction, schema normalization and deduplication."""

import math
from collections import defaultdict
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import YELLOW, to_ddl
from farelake.functions.macros import convert, literal
from farelake.functions.money import sum_money
from farelake.operators.combine import union_all
from farelake.operators.joins import join_null_safe
from farelake.sources.catalog import create_run_database, replace_table
from farelake.sources.files import LISTING_COLUMNS
from farelake.sources.stored import Partition, StoredTable
from farelake.sources.tables import read_trips
from farelake.workspace import checkpoint_dataframe, run_concurrently

TARGET_FILE_BYTES = 128 * 1024 * 1024
ROWS_PER_CHUNK = 256


def file_statistics(table: StoredTable) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` per partition, using only the file listing."""
    columns = LISTING_COLUMNS | {
        name: table.columns[name] for name in table.partition_by
    }
    files = (
        table.spark.read.format("binaryFile").schema(to_ddl(columns)).load(table.path)
    )
    return files.groupBy(*table.partition_by).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact only the partitions that have more files than needed at ``target_bytes`` per file.

    Row counts are validated before any old file is removed, and an interrupted run loses no data. Returns
    ``files_before`` and ``files_after`` for every partition.
    """
    table.recover()
    stats_before = checkpoint_dataframe(file_statistics(table))
    key_exprs = [f"CAST({column} AS string)" for column in table.partition_by]
    target_file_counts = {}
    for *partition, file_count, size_bytes in stats_before.selectExpr(
        *key_exprs, "files", "bytes"
    ).collect():
        if file_count > math.ceil(size_bytes / target_bytes):
            target_file_counts[tuple(partition)] = math.ceil(size_bytes / target_bytes)
    fragmented_partitions = list(target_file_counts)
    table.rewrite(
        fragmented_partitions,
        lambda df: df,
        expected_rows=table.read(fragmented_partitions).count(),
        layout=partial(_repartition_by_file_count, key_exprs, target_file_counts),
    )
    stats_after = file_statistics(table).selectExpr(
        *table.partition_by, "files AS files_after"
    )
    return join_null_safe(
        stats_before.selectExpr(*table.partition_by, "files AS files_before"),
        stats_after,
        table.partition_by,
    )


def _repartition_by_file_count(
    keys: list[str], wanted_files: dict[Partition, int], rows: DataFrame
) -> DataFrame:
    """Repartition to one task per output file, keeping chunks of consecutive rows together to preserve compression."""
    partition_names = [
        "/".join(value or "" for value in partition) for partition in wanted_files
    ]
    task_offsets = accumulate(wanted_files.values(), initial=0)
    map_entries = ", ".join(
        f"{literal(name)}, array({offset}, {file_count})"
        for name, offset, file_count in zip(
            partition_names, task_offsets, wanted_files.values(), strict=False
        )
    )
    task_range = f"map({map_entries})[array_join(array({', '.join(keys)}), '/', '')]"
    chunk_hash = f"hash(_metadata.file_name, _metadata.row_index DIV {ROWS_PER_CHUNK})"
    assigned_rows = rows.selectExpr(
        "*", f"{task_range}[0] + pmod({chunk_hash}, {task_range}[1]) AS _task"
    )
    return assigned_rows.repartitionById(sum(wanted_files.values()), "_task")


def compact_trips(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a taxi trip table, then report each partition's trip count, revenue and file counts."""
    file_counts = compact(table, target_bytes)
    grouped_by_partition = table.read().groupBy(*table.partition_by)
    totals = grouped_by_partition.agg(
        F.count("*").alias("trips"), sum_money("total_amount").alias("total_amount")
    )
    return join_null_safe(totals, file_counts, table.partition_by)


def unify_types(table: StoredTable) -> None:
    """Rewrite partitions with schema drift to match the table's declared schema.

    Columns are resolved by name, and missing columns become null. Partitions with the same schema share a scan.
    """
    table.recover()
    spark = table.spark
    expected_dtypes = tuple(
        (name, sql_type)
        for name, sql_type in table.columns.items()
        if name not in table.partition_by
    )
    partitions = table.partitions()
    partition_dfs = run_concurrently(
        spark,
        *[
            partial(spark.read.parquet, table.location(partition))
            for partition in partitions
        ],
    )
    drifted_by_schema = defaultdict(list)
    for partition, partition_df in zip(partitions, partition_dfs, strict=True):
        if tuple(partition_df.dtypes) != expected_dtypes:
            drifted_by_schema[tuple(partition_df.dtypes)].append(partition)
    if drifted_by_schema:
        conformed_df = union_all(
            _read_with_table_schema(table, dict(dtypes), group)
            for dtypes, group in drifted_by_schema.items()
        )
        table.rewrite(
            list(chain(*drifted_by_schema.values())),
            lambda _: conformed_df,
            expected_rows=conformed_df.count(),
        )


def _read_with_table_schema(
    table: StoredTable, stored_types: dict[str, str], partitions: list[Partition]
) -> DataFrame:
    stored_types |= {name: table.columns[name] for name in table.partition_by}
    df = StoredTable(table.spark, table.path, stored_types, table.partition_by).read(
        partitions
    )
    source_types = {name.lower(): sql_type for name, sql_type in stored_types.items()}
    return df.selectExpr(
        *[
            f"{convert(name, source_types[name], sql_type) if name in source_types else f'CAST(NULL AS {sql_type})'} AS {name}"
            for name, sql_type in table.columns.items()
        ]
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per distinct record, with its ``first_file_month`` and occurrence count (``copies``).

    All columns except ``file_month`` are compared, since different trips can share a vendor and a pickup second.
    """
    dedup_cols = [name for name in trips.columns if name != "file_month"]
    return trips.groupBy(dedup_cols).agg(
        F.min("file_month").alias("first_file_month"), F.count("*").alias("copies")
    )


def dedupe_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a deduplicated yellow taxi trip table."""
    deduplicated_trips = deduplicate_trips(read_trips(spark, data_dir, YELLOW))
    return replace_table(
        deduplicated_trips,
        f"{create_run_database(spark, 'warehouse')}.yellow_trips_deduplicated",
    )
