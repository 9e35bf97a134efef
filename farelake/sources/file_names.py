"""Filter downloaded files by name, in any directory, and parse the service and month from the name.

In Spark-style CSV output, where a directory named like a CSV file contains ``part-*`` files, the directory name is
used as the logical file name. Each part is still a separate file with its own header.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame

from farelake.feeds import Service
from farelake.functions.macros import literal
from farelake.months import Month, MonthRange

_MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"
_PART_SUFFIX = r"(\.csv[^/]*)/part-[^/]*\z"


def delivered_path(path: str) -> str:
    """Return a SQL expression for a file's logical path: the parent directory for a part file, else its own path."""
    return f"if(contains({path}, '/part-'), regexp_replace({path}, {literal(_PART_SUFFIX)}, '$1'), {path})"


def file_name(path: str) -> str:
    """Return a SQL expression for a file's logical name."""
    return f"substring_index({delivered_path(path)}, '/', -1)"


def decoded_path(uri: str) -> str:
    """Return a SQL expression that percent-decodes a URI. Unlike form decoding, it preserves plus signs."""
    return f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"


def relative_path(uri: str, root: str) -> str:
    """Return a SQL expression for the path of ``uri`` relative to ``root``, a directory path without scheme or host."""
    return f"substr(regexp_replace({decoded_path(uri)}, '^[^:/]+:(//[^/]*)?', ''), {len(root) + 2})"


@dataclass(frozen=True)
class FileNames:
    """A filter for file names that fully match a regex. Every matching name starts with one of ``prefixes``."""

    pattern: str
    prefixes: Sequence[str]
    periods: tuple[str, str] | None = None

    @classmethod
    def of_trips(
        cls, services: Iterable[Service], months: MonthRange | None = None
    ) -> "FileNames":
        """Build a filter for ``SERVICE_tripdata_YYYY-MM.csv`` in the given months, or in any month by default."""
        stems = [f"{service.name}_tripdata_" for service in services]
        periods = (
            (months.first.label(), (months.last or Month(9999, 12)).label())
            if months
            else None
        )
        prefixes = [stem + commonprefix(periods or ()) for stem in stems]
        return cls(rf"(?:{'|'.join(stems)}){_MONTH_PATTERN}\.csv", prefixes, periods)

    @classmethod
    def like(cls, wildcard: str) -> "FileNames":
        """Build a case-sensitive filter from a glob pattern with ``*`` and ``?`` wildcards."""
        pattern = re.escape(wildcard).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
        return cls(pattern, (re.split(r"[*?]", wildcard)[0],))

    def matches(self, path: str) -> str:
        """Return the exact SQL predicate for this filter."""
        predicate = f"{file_name(path)} RLIKE {literal(rf'^(?:{self.pattern})\z')}"
        if self.periods:
            first, last = map(literal, self.periods)
            predicate += f" AND {_period(path)} BETWEEN {first} AND {last}"
        return predicate

    def may_match(self, path: str) -> str:
        """Return a cheap SQL pre-filter that allows Parquet row group skipping but may give false positives."""
        return " OR ".join(
            f"contains({path}, {literal(prefix)})" for prefix in self.prefixes
        )


def _period(path: str) -> str:
    return f"substr({file_name(path)}, -{len('YYYY-MM.csv')}, {len('YYYY-MM')})"


def with_name_parts(files: DataFrame) -> DataFrame:
    """Add ``dataset``, ``period``, ``source_year`` and ``source_month``, parsed from the trip file name."""
    parsed = files.selectExpr(
        "*",
        f"substring_index({file_name('file_path')}, '_', 1) AS dataset",
        f"{_period('file_path')} AS period",
    )
    return parsed.selectExpr(
        "*",
        "try_cast(left(period, 4) AS int) AS source_year",
        "try_cast(right(period, 2) AS int) AS source_month",
    )
