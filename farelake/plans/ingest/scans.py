"""Read downloaded files directly into a DataFrame without writing them to the lake."""

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import FHV, GREEN, YELLOW, Service
from farelake.months import MonthRange
from farelake.plans.ingest.database_loads import in_file_order
from farelake.sources.downloads import open_downloads
from farelake.sources.file_names import FileNames
from farelake.sources.inference import read_inferred
from farelake.sources.intake import Intake
from farelake.sources.records import read_records, log_rejected_counts, filter_valid
from farelake.sources.tables import trip_archive_path
from farelake.workspace import checkpoint_dataframe


def scan_months(
    spark: SparkSession,
    source: str,
    service: Service,
    months: MonthRange | None = None,
    times_by_position: bool = False,
    log_rejected: bool = True,
) -> DataFrame:
    """Read the valid records from a service's files, each with its source file, line number and month.

    If ``months`` is omitted, all files are read. Otherwise, a month with no loadable file raises an error.
    ``times_by_position`` treats the second and third columns as the timestamps, regardless of their names.
    ``log_rejected`` logs the number of rejected lines, at the cost of an extra pass over the data.
    """
    intake = Intake.of_trips(spark, source, service, months, times_by_position)
    if months and (
        missing_months := [
            delivery.period for delivery in intake.deliveries if not delivery.loadable
        ]
    ):
        raise FileNotFoundError(
            f"no {service.name} trip file for {', '.join(missing_months)} at {source}"
        )
    if log_rejected:
        log_rejected_counts(intake.records, service.name)
    return filter_valid(intake.records)


def scan_as_text(spark: SparkSession, source: str, service: Service) -> DataFrame:
    """Read the valid records from all of a service's files as raw strings, and log the rejected counts."""
    intake = Intake.of_trips(spark, source, service)
    log_rejected_counts(intake.records, service.name)
    return filter_valid(
        read_records(intake.downloads, intake.files, service, as_text=True)
    ).select(*service.columns)


def scan_fhv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the for-hire vehicle files, tagging each record with the month from its file name."""
    return scan_months(spark, trip_archive_path(data_dir), FHV).select(
        "period", *FHV.columns
    )


def scan_yellow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yellow taxi files, including those with renamed timestamp columns."""
    return scan_months(
        spark, trip_archive_path(data_dir), YELLOW, times_by_position=True
    ).select(*YELLOW.columns)


def scan_green_files_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the green taxi files with all source columns and inferred types."""
    return read_inferred(
        open_downloads(spark, trip_archive_path(data_dir), FileNames.of_trips([GREEN]))
    )


def number_green_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the valid green taxi records from 0 in file order, to trace loaded rows to their source file and line."""
    records = scan_months(spark, trip_archive_path(data_dir), GREEN).select(
        "dataset", "file_path", "line_no"
    )
    return in_file_order(checkpoint_dataframe(records), "dataset").select(
        "index", "file_path", "line_no"
    )
