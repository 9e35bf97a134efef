"""Directory layout of the Parquet data lake.

    raw/SERVICE_tripdata/source_year=Y/source_month=M/    trips, partitioned by the month in the source file name
    raw/taxi_zone/                                        the zone lookup
    quarantine/FEED/records/period=YYYY-MM/               rejected lines, with the rejection reason
    quarantine/FEED/files/period=YYYY-MM/                 files that were rejected entirely

Trips are partitioned by source file month, never by pickup time. Files contain some pickups from other months, and
overwriting one month must not affect the others.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import ZONES, Feed, Service
from farelake.sources.downloads import LINE_COLUMNS
from farelake.sources.files import ScratchFolder
from farelake.sources.intake import Intake
from farelake.sources.records import filter_rejected
from farelake.sources.stored import StoredTable
from farelake.sources.tables import trip_columns

SOURCE_MONTH = {"source_year": "int", "source_month": "int"}
SOURCE_PERIOD = "format_string('%04d-%02d', source_year, source_month) AS period"


@dataclass(frozen=True)
class Lake:
    """The data lake tables under one root directory."""

    spark: SparkSession
    root: str

    def trips(self, service: Service) -> StoredTable:
        """Return a service's trips table, which records each row's source ``file_path``."""
        columns = {**SOURCE_MONTH, **service.columns, "file_path": "string"}
        return StoredTable(
            self.spark,
            f"{self.root}/raw/{service.name}_tripdata",
            columns,
            SOURCE_MONTH,
        )

    @property
    def zones(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/raw/taxi_zone", ZONES.columns)

    @property
    def quarantine(self) -> "Quarantine":
        return Quarantine(self.spark, f"{self.root}/quarantine")


@dataclass(frozen=True)
class Quarantine:
    """Per-feed tables of rejected records and files."""

    spark: SparkSession
    root: str

    def records(self, feed: Feed) -> StoredTable:
        columns = {"period": "string", **LINE_COLUMNS, "reason": "string"}
        return StoredTable(
            self.spark, f"{self.root}/{feed.name}/records", columns, ["period"]
        )

    def refused_files(self, feed: Feed) -> StoredTable:
        columns = {"period": "string", "file_path": "string"}
        return StoredTable(
            self.spark, f"{self.root}/{feed.name}/files", columns, ["period"]
        )

    def replace_periods(
        self, intake: Intake, rejected_df: DataFrame | None = None
    ) -> None:
        """Overwrite the periods that ``intake`` has files for. Pass ``rejected_df`` to avoid recomputing it."""
        periods = [
            [delivery.period] for delivery in intake.deliveries if delivery.files_found
        ]
        for table, entries_df in self._entries(intake, rejected_df):
            table.overwrite_partitions(entries_df, periods)

    def replace_files(
        self, intake: Intake, rejected_df: DataFrame | None = None
    ) -> None:
        """Replace the entries for the files in ``intake``, leaving entries for other files unchanged."""
        for table, entries_df in self._entries(intake, rejected_df):
            table.upsert(entries_df, intake.files.select("period", "file_path"))

    def _entries(
        self, intake: Intake, rejected_df: DataFrame | None
    ) -> Iterator[tuple[StoredTable, DataFrame]]:
        yield self.records(intake.feed), (
            filter_rejected(intake.records) if rejected_df is None else rejected_df
        )
        rejected_files_table = self.refused_files(intake.feed)
        if (
            any(delivery.files_refused for delivery in intake.deliveries)
            or rejected_files_table.exists()
        ):
            yield rejected_files_table, intake.files.filter("NOT accepted")


class ParsedTrips(NamedTuple):
    """Valid trips staged as Parquet in a hidden ``folder`` of the target table, plus the rejected records."""

    folder: str
    trips: StoredTable
    bad_records: DataFrame


@contextmanager
def parsed_once(intake: Intake, table: StoredTable) -> Iterator[ParsedTrips]:
    """Parse trip files in one pass, staging valid and rejected records separately without caching or shuffling."""
    scratch = ScratchFolder(table.spark, table.path)

    def get_staged_table(is_valid: str) -> StoredTable:
        return StoredTable(
            table.spark,
            f"{scratch.path}/is_valid={is_valid}",
            table.columns,
            table.partition_by,
        )

    # A single write has a single schema, which must match the lake table. Rejected records therefore serialize their
    # details into a string column, and their partition values are nulled so that all months share a file.
    error_cols = ("period", "reason", "line_no", "line_text", "file_path")
    is_valid = F.isnull("reason")
    records_df = intake.records.withColumns(
        {
            "file_path": F.when(is_valid, F.col("file_path")).otherwise(
                F.concat_ws("\n", *error_cols)
            )
        }
        | {name: F.when(is_valid, F.col(name)) for name in table.partition_by}
    )
    try:
        writer = records_df.select(*table.columns, is_valid.alias("is_valid")).write
        writer.partitionBy("is_valid", *table.partition_by).parquet(scratch.path)
        parts = F.split("file_path", "\n", len(error_cols))
        rejected_df = (
            get_staged_table("false")
            .read()
            .select(*(parts[i].alias(name) for i, name in enumerate(error_cols)))
        )
        rejected_df = rejected_df.withColumn("line_no", F.col("line_no").cast("long"))
        yield ParsedTrips(
            f"{scratch.name}/is_valid=true", get_staged_table("true"), rejected_df
        )
    finally:
        scratch.discard()


def typed_trips_table(spark: SparkSession, path: str, service: Service) -> StoredTable:
    """Return the table that stores already typed (non-CSV) trips unchanged, partitioned by ``file_month``."""
    return StoredTable(spark, path, trip_columns(service), ["file_month"])
