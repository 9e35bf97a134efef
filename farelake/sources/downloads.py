"""Read downloaded CSV files as numbered lines from a directory or a Parquet archive."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import to_ddl
from farelake.functions.csv_text import is_blank, split_fields
from farelake.operators.joins import broadcast_if_small, join_lookup
from farelake.operators.layout import list_input_files, with_fixed_splits
from farelake.operators.numbering import exclusive_running_sum
from farelake.sources.file_names import FileNames, decoded_path, relative_path
from farelake.sources.files import Folder, escape_glob
from farelake.workspace import checkpoint_dataframe

LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
# Files are shuffled in blocks of this many lines rather than as whole files.
LINES_PER_BLOCK = 50_000


class Downloads(ABC):
    """A set of CSV files."""

    folder: str
    """The base directory that file paths are relative to."""

    @property
    @abstractmethod
    def files(self) -> DataFrame:
        """One row per file: ``file_path``, ``header_line_no`` and ``header`` (the raw column names)."""

    @abstractmethod
    def _lines_of(self, files: DataFrame) -> DataFrame:
        """Return every line of the given files, with ``line_no``, ``line_text`` and the columns of ``files``."""

    def records(self, files: DataFrame) -> DataFrame:
        """Return the non-blank lines after each header, with ``line_no``, ``line_text`` and the per-file columns.

        ``files`` must be derived from :attr:`files` and retain ``file_path`` and ``header_line_no``. Its columns are
        computed once per file instead of once per line. Files filtered out of it produce no records.
        """
        lines = self._lines_of(files)
        return lines.filter(
            f"line_no > header_line_no AND NOT {is_blank('line_text')}"
        ).drop("header_line_no")


class LineArchive(Downloads):
    """A Parquet table of ``file_path``, ``line_no`` and ``line_text``. Without ``file_path``, it holds one CSV file."""

    def __init__(
        self, spark: SparkSession, location: str, name_filter: FileNames | None = None
    ):
        lines = spark.read.schema(to_ddl(LINE_COLUMNS)).parquet(location)
        if name_filter:
            self._lines = lines.filter(name_filter.may_match("file_path"))
        else:
            self._lines = lines.fillna({"file_path": location.rpartition("/")[2]})
        self._names = name_filter
        self.folder = Folder(spark, location).uri().rpartition("/")[0]

    @cached_property
    def files(self) -> DataFrame:
        # Filter on the line number first so that Parquet predicate pushdown skips nearly all of the text.
        header_line_nos = self._lines.groupBy("file_path").agg(
            F.min("line_no").alias("line_no")
        )
        [[max_header_line_no]] = header_line_nos.agg(F.max("line_no")).collect()
        candidate_lines = self._lines.filter(f"line_no <= {max_header_line_no or 0}")
        if self._names:
            candidate_lines = candidate_lines.filter(self._names.matches("file_path"))
        headers = candidate_lines.groupBy("file_path").agg(
            F.expr("min(line_no) AS header_line_no"),
            F.expr("min_by(line_text, line_no) AS line_text"),
        )
        return checkpoint_dataframe(
            headers.selectExpr(
                "file_path", "header_line_no", f"{split_fields('line_text')} AS header"
            )
        )

    def _lines_of(self, files: DataFrame) -> DataFrame:
        return join_lookup(self._lines, files, ["file_path"])


class CsvFolder(Downloads):
    """A directory of CSV files, read recursively, or a single file. ``file_path`` is relative to the directory.

    Large files are read as multiple splits. The first pass counts the lines in each split and extracts the headers;
    later passes derive line numbers from those counts to avoid shuffling the text. A zero-byte file has an empty
    header.

    Pass full file paths in ``only`` to read just those files and skip the directory listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name_filter: FileNames | None = None,
        only: Sequence[str] = (),
    ):
        source = Folder(spark, location)
        self.folder = (
            source.uri().rpartition("/")[0] if source.is_file() else source.uri()
        )
        self._root = Folder(spark, self.folder).absolute_path()
        paths = [escape_glob(path) for path in only] or [source.with_hidden_folders()]
        text_df = spark.read.text(paths, recursiveFileLookup=True)
        self._listed = list_input_files(text_df).toDF("_uri")
        if name_filter:
            text_df = text_df.filter(
                name_filter.matches(decoded_path("_metadata.file_path"))
            )
            self._listed = self._listed.filter(
                name_filter.matches(decoded_path("_uri"))
            )
        self._lines = with_fixed_splits(with_split_positions(text_df))

    def _with_file_path(self, df: DataFrame) -> DataFrame:
        return df.withColumn("file_path", F.expr(relative_path("_uri", self._root)))

    @cached_property
    def _splits(self) -> DataFrame:
        split_stats = self._with_file_path(summarise_splits(self._lines)).withColumns(
            {
                "_first_line_no": exclusive_running_sum(
                    "_lines", ["_uri"], ["_split_start"]
                ),
                "header": F.expr(split_fields("first_line")),
            }
        )
        return checkpoint_dataframe(split_stats.drop("first_line"))

    @cached_property
    def files(self) -> DataFrame:
        headers = self._with_file_path(self._listed).join(
            self._splits.filter("_split_start = 0"), "file_path", "left"
        )
        return checkpoint_dataframe(
            headers.selectExpr(
                "file_path",
                "0L AS header_line_no",
                "coalesce(header, array()) AS header",
            )
        )

    def _lines_of(self, files: DataFrame) -> DataFrame:
        splits = checkpoint_dataframe(
            self._splits.drop("header").join(files, "file_path")
        )
        # Split size is bounded, so even a shuffle join has no hot keys.
        lines = self._lines.join(broadcast_if_small(splits), ["_uri", "_split_start"])
        return lines.selectExpr(
            "_first_line_no + _position - _first_position AS line_no",
            "line_text",
            *files.columns,
        )


def with_split_positions(text_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return each line of a text scan with its file URI, split offset and a position increasing within the split."""
    return text_df.selectExpr(
        "_metadata.file_path AS _uri",
        "_metadata.file_block_start AS _split_start",
        "monotonically_increasing_id() AS _position",
        "value AS line_text",
        *extra_exprs,
    )


def summarise_splits(lines: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_split_positions` to one row per split.

    Computes ``_lines``, ``_first_position`` and, for the first split of each file, ``first_line``.
    """
    # A string among plain aggregates forces a sort of all input. Adding collect_set makes Spark use hash aggregation.
    is_first_split = "array_contains(collect_set(_split_start), 0L)"
    return lines.groupBy(*lines.drop("_position", "line_text").columns).agg(
        F.expr("count(*) AS _lines"),
        F.expr("min(_position) AS _first_position"),
        F.expr(
            f"if({is_first_split}, min_by(line_text, _position), NULL) AS first_line"
        ),
    )


def open_downloads(
    spark: SparkSession, location: str, name_filter: FileNames | None = None
) -> Downloads:
    """Open the matching files at ``location``, as a line archive if it ends in ``.parquet`` and as CSV otherwise."""
    location = location.rstrip("/")
    source_cls = LineArchive if location.endswith(".parquet") else CsvFolder
    return source_cls(spark, location, name_filter)
