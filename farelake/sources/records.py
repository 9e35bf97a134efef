"""Parse CSV lines into typed records, binding columns by each file's header and tagging rejects with a reason."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from farelake.feeds import Feed
from farelake.functions.csv_text import (
    lowercase_ascii,
    null_if_missing,
    parse_value,
    split_fields,
)
from farelake.functions.macros import literal
from farelake.sources.downloads import Downloads

log = logging.getLogger(__name__)

BINDING_COLUMNS = ("accepted", "width", "positions")


def bind_headers(
    files_df: DataFrame, feed: Feed, fixed_positions: Mapping[str, int] | None = None
) -> DataFrame:
    """Replace each file's ``header`` with its ``width``, the feed's column ``positions`` and an ``accepted`` flag.

    Names are matched case-insensitively, and missing columns are read as null. A file is rejected if it lacks the
    feed's required column. ``fixed_positions`` maps columns to zero-based positions, overriding the header names;
    a file with too few columns for those positions is rejected.
    """
    overrides = fixed_positions or {}
    positions = ", ".join(
        (
            str(overrides[name])
            if name in overrides
            else f"CAST(array_position(header, {literal(name)}) - 1 AS int)"
        )
        for name in feed.columns
    )
    conditions = [f"size(header) > {position}" for position in overrides.values()]
    if feed.required_column not in overrides:
        conditions.append(f"array_contains(header, {literal(feed.required_column)})")
    other_cols = [name for name in files_df.columns if name != "header"]
    is_fixed = (
        " OR ".join(f"place = {position}" for position in overrides.values()) or "false"
    )
    normalized_header = f"transform(header, (name, place) -> if({is_fixed}, '', {lowercase_ascii('name')}))"
    return files_df.selectExpr(
        *other_cols, f"{normalized_header} AS header"
    ).selectExpr(
        *other_cols,
        f"{' AND '.join(conditions)} AS accepted",
        "size(header) AS width",
        f"array({positions}) AS positions",
    )


def typing_steps(
    feed: Feed, passthrough_cols: Sequence[str], as_text: bool = False
) -> list[list[str]]:
    """Build the projections that parse ``line_text`` with a bound header into typed columns and a ``reason``.

    With ``as_text``, values are still validated but are returned as raw strings.

    Two details matter for performance. ``explode(array(x))`` is equivalent to ``x`` but blocks predicate pushdown;
    without it, a downstream filter would split the line again for every field it references. The lambda in the same
    projection as the parsed values excludes them from whole-stage code generation, which would produce a method too
    large for the JVM to compile.
    """
    raw_values = {name: f"texts[{i}]" for i, name in enumerate(feed.columns)}
    parse_exprs = [
        f"{parse_value(raw_values[name], sql_type)} AS {name}"
        for name, sql_type in feed.columns.items()
    ]
    time_cols = [
        name for name, sql_type in feed.columns.items() if sql_type == "timestamp_ntz"
    ]
    reason = f"""
        CASE WHEN NOT accepted THEN 'bad_header'
             WHEN fields != width THEN 'field_count'
             WHEN filled = {" + ".join(f"int({name} IS NOT NULL)" for name in feed.columns)} THEN NULL
             WHEN {" OR ".join(f"({name} IS NULL AND {raw_values[name]} IS NOT NULL)" for name in time_cols) or "false"}
                  THEN 'bad_timestamp'
             ELSE 'bad_number' END"""
    ordered_fields = (
        f"transform(positions, position -> {null_if_missing('get(fields, position)')})"
    )
    output_exprs = [
        f"{raw_values[name]} AS {name}" if as_text else name for name in feed.columns
    ]
    base_cols = [*passthrough_cols, "line_text", "accepted", "width"]
    return [
        ["*", f"explode(array({split_fields('line_text')})) AS fields"],
        [*base_cols, f"{ordered_fields} AS texts", "size(fields) AS fields"],
        ["*", "size(filter(texts, text -> text IS NOT NULL)) AS filled", *parse_exprs],
        [
            *passthrough_cols,
            "line_text",
            f"explode(array({reason})) AS reason",
            *output_exprs,
        ],
        [
            *passthrough_cols,
            "if(reason IS NULL, NULL, line_text) AS line_text",
            "reason",
            *feed.columns,
        ],
    ]


def read_records(
    downloads: Downloads, bound_files_df: DataFrame, feed: Feed, as_text: bool = False
) -> DataFrame:
    """Read every record of the files bound by :func:`bind_headers`, with its ``line_no`` and the feed's typed columns.

    ``reason`` is null for valid records. For rejected records it is the first match among ``bad_header``,
    ``field_count``, ``bad_timestamp`` and ``bad_number``, and ``line_text`` contains the raw line.
    """
    return type_lines(downloads.records(bound_files_df), feed, as_text)


def type_lines(lines_df: DataFrame, feed: Feed, as_text: bool = False) -> DataFrame:
    """Apply :func:`typing_steps` to lines that include their file's header binding. Other columns pass through."""
    passthrough_cols = [
        name for name in lines_df.columns if name not in ("line_text", *BINDING_COLUMNS)
    ]
    return reduce(
        lambda df, exprs: df.selectExpr(*exprs),
        typing_steps(feed, passthrough_cols, as_text),
        lines_df,
    )


def filter_valid(records_df: DataFrame) -> DataFrame:
    return records_df.filter("reason IS NULL").drop("reason", "line_text")


def filter_rejected(records_df: DataFrame) -> DataFrame:
    return records_df.filter("reason IS NOT NULL")


def log_rejected_counts(records_df: DataFrame, dataset: str) -> None:
    """Log the number of rejected lines per reason. Triggers a full scan of the records."""
    for reason, line_count in sorted(
        filter_rejected(records_df).groupBy("reason").count().collect()
    ):
        log.warning("%s: %d lines left out as %s", dataset, line_count, reason)
