"""Column types for CSV files that come without a declared schema. Every value counts; nothing is sampled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.csv_text import (
    lowercase_ascii,
    is_number,
    null_if_missing,
    parse_value,
    split_fields,
)
from farelake.sources.downloads import Downloads
from farelake.sources.records import (
    bind_headers,
    log_rejected_counts,
    type_lines,
    filter_valid,
)

# The type in which each inferred type is stored.
SQL_TYPES = {
    "empty": "string",
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}

MAX_COLUMNS = 2_000

# Each kind of value is a bit, so that the kinds seen in a column combine by OR in any order.
_INTEGER, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8
_TYPE_FLAG = f"""
    CASE WHEN value IS NULL THEN 0
         WHEN contains(value, ':') THEN if({parse_value("value", "timestamp_ntz")} IS NULL, {_TEXT}, {_TIME})
         WHEN NOT {is_number("value")} THEN {_TEXT}
         WHEN contains(value, '.') OR try_cast(value AS bigint) IS NULL THEN {_DECIMAL}
         ELSE {_INTEGER} END"""
_INFERRED_TYPE = f"""
    CASE WHEN kinds = 0 THEN 'empty'
         WHEN kinds = {_INTEGER} THEN 'bigint'
         WHEN kinds <= {_INTEGER | _DECIMAL} THEN 'double'
         WHEN kinds = {_TIME} THEN 'timestamp'
         ELSE 'string' END"""


def _explode_values(downloads: Downloads, files: DataFrame) -> DataFrame:
    """Each value of the well-formed records, and one row without a ``column_position`` for each other record."""
    records = downloads.records(files.select("file_path", "header_line_no", "header"))
    return (
        records.selectExpr(
            "file_path", "header", f"{split_fields('line_text')} AS fields"
        )
        .withColumn("repeats_header", F.expr("fields = header"))
        .selectExpr(
            "*",
            "posexplode_outer(if(size(fields) = size(header), fields, NULL)) AS (column_position, field)",
        )
        .selectExpr(
            "file_path",
            "repeats_header",
            "column_position",
            f"{null_if_missing('field')} AS value",
        )
    )


def _explode_header(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "file_path", "posexplode(header) AS (column_position, column_name)"
    )


def infer_columns(downloads: Downloads, files: DataFrame) -> DataFrame:
    """One row per file and header column, with its ``inferred_type``, ``null_count`` and ``value_count``.

    Lines with another number of fields than the header play no part; ``malformed_lines`` counts them per file.
    """
    values = _explode_values(downloads, files)
    declared = _explode_header(files)
    seen = values.groupBy("file_path", "column_position").agg(
        F.expr(f"bit_or({_TYPE_FLAG}) AS kinds"),
        F.expr("count(*) AS lines"),
        F.expr("count(value) AS value_count"),
    )
    malformed_lines = F.expr("sum(if(column_position IS NULL, lines, 0))").over(
        Window.partitionBy("file_path")
    )
    return (
        declared.join(seen, ["file_path", "column_position"], "full")
        .fillna(0, ["kinds", "lines", "value_count"])
        .withColumn("malformed_lines", malformed_lines)
        .filter("column_position IS NOT NULL")
        .selectExpr(
            "*",
            f"{_INFERRED_TYPE} AS inferred_type",
            "lines - value_count AS null_count",
        )
    )


def read_inferred(downloads: Downloads, tolerance: float = 0.05) -> DataFrame:
    """The records of all files as one table, with inferred types. What is left out is logged, by reason.

    Columns are matched by name and named in lower case. One is a number or a time if at most the share ``tolerance``
    of its values are something else. Records with such a value are left out, like malformed ones and repeated headers.
    """
    named = Feed("inferred", _infer_types_with_tolerance(downloads, tolerance))
    # Header names may be any text, so they are only put on at the end.
    numbered = Feed(
        "inferred",
        {f"column_{i}": sql_type for i, sql_type in enumerate(named.columns.values())},
    )
    files = bind_headers(
        downloads.files.selectExpr("*", "header AS names"), named
    ).withColumn("accepted", F.lit(True))
    lines = downloads.records(files).withColumn(
        "repeats_header", F.expr(f"{split_fields('line_text')} = names")
    )
    records = type_lines(lines.drop("names"), numbered)
    records = records.withColumn(
        "reason", F.expr("if(repeats_header, 'repeated_header', reason)")
    )
    log_rejected_counts(records, named.name)
    return filter_valid(records).select(*numbered.columns).toDF(*named.columns)


def _infer_types_with_tolerance(
    downloads: Downloads, tolerance: float
) -> dict[str, str]:
    values = _explode_values(downloads, downloads.files).filter(
        "NOT repeats_header AND value IS NOT NULL"
    )
    seen = values.groupBy(
        "file_path", "column_position", F.expr(f"{_TYPE_FLAG} AS kind")
    ).count()
    counted = _explode_header(downloads.files).join(
        seen, ["file_path", "column_position"], "left"
    )

    def nearly_all(kinds: int) -> str:
        return f"sum(if((kind & {kinds}) = 0, count, 0)) <= {tolerance}D * sum(count) THEN bit_or(kind) & {kinds}"

    kinds = f"CASE WHEN {nearly_all(_INTEGER | _DECIMAL)} WHEN {nearly_all(_TIME)} ELSE {_TEXT} END AS kinds"
    by_name = counted.groupBy(F.expr(f"{lowercase_ascii('column_name')} AS name"))
    typed = by_name.agg(F.expr(kinds), F.expr("avg(column_position) AS place"))
    columns = (
        typed.orderBy("place", "name")
        .selectExpr("name", _INFERRED_TYPE)
        .take(MAX_COLUMNS + 1)
    )
    if not columns:
        raise FileNotFoundError("there are no CSV files to infer a schema from")
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the headers hold more than {MAX_COLUMNS} different names, too many for one table"
        )
    return {name: SQL_TYPES[inferred_type] for name, inferred_type in columns}
