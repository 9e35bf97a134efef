"""Convert arbitrary CSV files to Parquet, inferring a separate schema for each file."""

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelake.functions.csv_text import null_if_missing, split_fields
from farelake.sources.downloads import Downloads, open_downloads
from farelake.sources.files import Folder, ScratchFolder
from farelake.sources.inference import SQL_TYPES, infer_columns
from farelake.sources.stored import StoredTable
from farelake.sources.tables import trip_archive_path
from farelake.workspace import (
    checkpoint_dataframe,
    new_folder,
    run_concurrently,
    unique_name,
)

_FILE_KEY = "file_key"
_FILES_PER_BATCH = 1_000


def convert_files(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Convert the file or files at ``source`` to Parquet and return the status of each.

    ``FOLDER/NAME.csv`` is written to ``FOLDER/NAME.parquet`` under ``destination``, by default next to the source.
    Existing output is moved under ``_previous``, which Spark's readers ignore. Files with another extension are
    marked ``refused``, and files containing a record with the wrong field count are marked ``failed``. Neither
    produces output or affects other files.

    A write supports only one schema, so the lines are first staged and partitioned by schema. The number of Spark
    jobs therefore scales with the number of distinct schemas rather than files, including on reruns.
    """
    downloads = open_downloads(spark, source)
    conversion_plan = checkpoint_dataframe(_plan_conversion(downloads))
    valid_files = conversion_plan.filter("status = 'converted'").selectExpr(
        "*", "md5(to_json(columns)) AS layout", f"md5(file_path) AS {_FILE_KEY}"
    )
    target = Folder(spark, destination or downloads.folder)
    scratch = ScratchFolder(spark, target.path)
    try:
        line_columns = {"line_text": "string", _FILE_KEY: "string", "layout": "string"}
        lines = StoredTable(spark, f"{scratch.path}/lines", line_columns, ["layout"])
        lines.overwrite(
            downloads.records(
                valid_files.select("file_path", "header_line_no", "layout", _FILE_KEY)
            )
        )
        for schema_batch in batched(
            valid_files.select("layout", "columns").distinct().toLocalIterator(),
            _FILES_PER_BATCH,
        ):
            run_concurrently(
                spark,
                *[
                    partial(_write_schema_group, lines, scratch, *schema)
                    for schema in schema_batch
                ],
            )
        backup_dir = f"_previous/{unique_name('run')}"
        for file_batch in batched(
            valid_files.select("layout", _FILE_KEY, "dest_path").toLocalIterator(),
            _FILES_PER_BATCH,
        ):
            run_concurrently(
                spark,
                *[
                    partial(_publish_converted_file, target, scratch, backup_dir, *file)
                    for file in file_batch
                ],
            )
    finally:
        scratch.discard()
    return conversion_plan.select(
        "file_path", "status", "dest_path", "row_count", "column_count"
    )


def _plan_conversion(downloads: Downloads) -> DataFrame:
    # Reject ".." segments to prevent path traversal outside the destination.
    csv_files = downloads.files.filter(
        "endswith(file_path, '.csv') AND NOT array_contains(split(file_path, '/'), '..')"
    )
    column_struct = "struct(column_position, column_name, inferred_type)"
    file_schemas = (
        infer_columns(downloads, csv_files)
        .groupBy("file_path", "malformed_lines", "lines")
        .agg(F.expr(f"sort_array(collect_list({column_struct})) AS columns"))
    )
    status_expr = "CASE WHEN columns IS NULL THEN 'refused' WHEN malformed_lines > 0 THEN 'failed' ELSE 'converted' END"
    return (
        downloads.files.join(file_schemas, "file_path", "left")
        .withColumn("status", F.expr(status_expr))
        .selectExpr(
            "file_path",
            "header_line_no",
            "columns",
            "status",
            r"if(status = 'converted', regexp_replace(file_path, 'csv\\z', 'parquet'), NULL) AS dest_path",
            "if(status = 'converted', lines, NULL) AS row_count",
            "if(status = 'converted', size(columns), NULL) AS column_count",
        )
    )


def _write_schema_group(
    lines: StoredTable, scratch: ScratchFolder, layout: str, columns: list[Row]
) -> None:
    """Cast and write all files that share a schema in a single job."""
    fields_expr = f"transform({split_fields('line_text')}, field -> {null_if_missing('field')}) AS fields"
    parsed_df = lines.read([[layout]]).selectExpr(_FILE_KEY, fields_expr)
    cast_exprs = [
        f"CAST(get(fields, {position}) AS {SQL_TYPES[inferred_type]})"
        for position, _, inferred_type in columns
    ]
    # Name the partition column after the scratch directory so it cannot collide with a header column.
    column_names = deduplicate_column_names([column.column_name for column in columns])
    partition_col = scratch.name
    typed_df = parsed_df.selectExpr(*cast_exprs, _FILE_KEY).toDF(
        *column_names, partition_col
    )
    typed_df.write.partitionBy(partition_col).parquet(f"{scratch.path}/{layout}")
    if all(column.inferred_type == "empty" for column in columns):
        typed_df.drop(partition_col).limit(0).write.parquet(
            f"{scratch.path}/{layout}/no_rows"
        )


def _publish_converted_file(
    target: Folder,
    scratch: ScratchFolder,
    previous: str,
    layout: str,
    key: str,
    dest_path: str,
) -> None:
    """Move a converted file to ``dest_path`` without a Spark job, backing up existing output under ``previous``."""
    staged_path = f"{scratch.name}/{layout}/{scratch.name}={key}"
    if not target.exists(staged_path):
        target.copy(f"{scratch.name}/{layout}/no_rows", staged_path)
    if target.exists(dest_path):
        target.rename(dest_path, f"{previous}/{dest_path}")
    target.rename(staged_path, dest_path)


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Return Parquet-compatible column names that are non-empty and case-insensitively unique."""
    names, seen = [], set()
    for position, name in enumerate(header):
        while not name or name.lower() in seen:
            name = f"{name or 'column'}_{position}"
        names.append(name)
        seen.add(name.lower())
    return names


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every downloaded file to Parquet and return the status of each."""
    return convert_files(
        spark, trip_archive_path(data_dir), new_folder(spark, "converted")
    )
