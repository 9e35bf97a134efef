"""An external table over CSV files whose headers differ from file to file.

Spark's built-in CSV tables map columns by position and would silently swap reordered columns. The table ``NAME`` is
therefore a catalog view backed by three helper objects:

    NAME_lines      external text table that reads the files in place
    NAME_headers    positions of the feed's columns in each file; the only materialized data
    NAME_records    every line parsed using its file's header, with a rejection reason if it is invalid
"""

from functools import reduce
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import Service, service_named
from farelake.functions.csv_text import is_blank, split_fields
from farelake.functions.macros import literal
from farelake.sources.catalog import create_external_table, create_view, replace_table
from farelake.sources.downloads import with_split_positions, summarise_splits
from farelake.sources.file_names import (
    FileNames,
    decoded_path,
    delivered_path,
    file_name,
    relative_path,
)
from farelake.sources.files import Folder, escape_glob
from farelake.sources.records import bind_headers, filter_rejected, typing_steps
from farelake.workspace import checkpoint_dataframe

# Each header is replicated once per file segment of this size, so that a large file does not skew the join.
SEGMENT_BYTES = 1024**3
FILES_PER_JOB = 10_000

_FILE_VERSION_COLUMNS = (
    "_metadata.file_modification_time AS modified",
    "_metadata.file_size AS bytes",
)


def create_external_csv_table(
    spark: SparkSession, name: str, location: str, wildcard: str, service: Service
) -> DataFrame:
    """Create or replace a table of the valid records in the files under ``location`` that match ``wildcard``.

    The schema is the service's columns plus ``file_name`` and ``file_path``. Use :func:`read_external_csv_table` to
    pick up file changes. Direct SQL queries also work, but fail on any file whose header is not yet registered.
    """
    folder = Folder(spark, location)
    lines = _refresh_lines_table(spark, name, folder)
    replace_table(
        _read_bound_headers(lines.filter("false"), folder, service), f"{name}_headers"
    )

    unregistered_file_error = f"raise_error(concat(uri, {literal(f' is new or has changed; refresh {name}')}))"
    header_join_query = f"""
        SELECT uri, file_name, file_path, line_text, line_text = first_line AS equals_header,
               coalesce(accepted, {unregistered_file_error}) AS accepted, width, positions
        FROM (SELECT _metadata.file_path AS uri, {", ".join(_FILE_VERSION_COLUMNS)},
                     _metadata.file_block_start DIV {SEGMENT_BYTES} AS segment, value AS line_text
              FROM {name}_lines WHERE {_wildcard_filter(wildcard)})
        LEFT JOIN {name}_headers USING (uri, modified, bytes, segment)
        WHERE NOT {is_blank("line_text")}"""
    steps = typing_steps(service, ["uri", "file_name", "file_path", "equals_header"])
    records_query = reduce(
        lambda query, step: f"SELECT {', '.join(step)} FROM ({query})",
        steps,
        header_join_query,
    )
    create_view(spark, f"{name}_records", records_query)
    columns = ", ".join([*service.columns, "file_name", "file_path"])
    create_view(
        spark, name, f"SELECT {columns} FROM {name}_records WHERE reason IS NULL"
    )
    properties = f"folder = {literal(folder.uri())}, wildcard = {literal(wildcard)}, service = {literal(service.name)}"
    spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({properties})")
    return read_external_csv_table(spark, name)


def read_external_csv_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and return the table, reflecting any added, replaced or removed files."""
    refresh_external_csv_table(spark, name)
    return spark.table(name)


def refresh_external_csv_table(spark: SparkSession, name: str) -> int:
    """Register the headers of new and modified files and return the number of such files. No other file is opened."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    folder = Folder(spark, properties["folder"])
    service = service_named(properties["service"])
    _refresh_lines_table(spark, name, folder)
    spark.catalog.refreshTable(f"{name}_headers")
    listing = spark.read.load(
        folder.with_hidden_folders(), "binaryFile", recursiveFileLookup=True
    )
    files = listing.filter(_wildcard_filter(properties["wildcard"])).selectExpr(
        "_metadata.file_path AS uri", *_FILE_VERSION_COLUMNS
    )
    unregistered_files = checkpoint_dataframe(
        files.subtract(spark.table(f"{name}_headers").select(*files.columns))
    )
    for batch in batched(unregistered_files.toLocalIterator(), FILES_PER_JOB):
        text_df = spark.read.text([escape_glob(unquote(row.uri)) for row in batch])
        _read_bound_headers(text_df, folder, service).write.insertInto(
            f"{name}_headers"
        )
    return unregistered_files.count()


def read_all_records(spark: SparkSession, name: str) -> DataFrame:
    """Return all of the table's underlying records, both valid and rejected."""
    return spark.table(f"{name}_records")


def bad_records(records: DataFrame) -> DataFrame:
    """Return the rejected rows of :func:`read_all_records` as ``uri``, ``line_text``, ``reason`` and ``copies``."""
    grouped = (
        filter_rejected(records)
        .groupBy("uri", "line_text", "reason", "equals_header")
        .count()
    )
    return grouped.selectExpr(
        "uri", "line_text", "reason", "count - int(equals_header) AS copies"
    ).filter("copies > 0")


def _wildcard_filter(wildcard: str) -> str:
    return FileNames.like(wildcard).matches(decoded_path("_metadata.file_path"))


def _refresh_lines_table(spark: SparkSession, name: str, folder: Folder) -> DataFrame:
    """Create or update the ``NAME_lines`` table so that it covers every file currently in the directory."""
    lines_table = f"{name}_lines"
    path_glob = folder.with_hidden_folders()
    if spark.catalog.tableExists(lines_table):
        spark.sql(f"ALTER TABLE {lines_table} SET LOCATION {literal(path_glob)}")
    else:
        create_external_table(
            spark,
            lines_table,
            path_glob,
            {"value": "string"},
            file_format="text",
            recursiveFileLookup="true",
        )
    return spark.table(lines_table)


def _read_bound_headers(
    text_df: DataFrame, folder: Folder, service: Service
) -> DataFrame:
    first_splits = summarise_splits(
        with_split_positions(
            text_df.filter("_metadata.file_block_start = 0"), *_FILE_VERSION_COLUMNS
        )
    )
    segments = first_splits.selectExpr(
        "_uri AS uri",
        "modified",
        "bytes",
        "first_line",
        f"{file_name(decoded_path('_uri'))} AS file_name",
        f"{delivered_path(relative_path('_uri', folder.absolute_path()))} AS file_path",
        f"{split_fields('first_line')} AS header",
        f"explode(sequence(0, bytes DIV {SEGMENT_BYTES})) AS segment",
    )
    return bind_headers(segments, service)
