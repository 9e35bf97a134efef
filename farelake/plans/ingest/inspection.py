"""Inspect downloaded files before loading: detect header drift, infer types and quarantine invalid records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import SERVICES, Service
from farelake.functions.macros import literal
from farelake.operators.combine import union_all
from farelake.sources.downloads import open_downloads
from farelake.sources.file_names import FileNames, with_name_parts
from farelake.sources.inference import infer_columns
from farelake.sources.intake import Intake
from farelake.sources.lake import Quarantine
from farelake.sources.tables import trip_archive_path
from farelake.workspace import new_folder, run_concurrently


def detect_header_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare each trip file's header with its service's schema, ignoring case and quoting."""
    files = with_name_parts(
        open_downloads(spark, source, FileNames.of_trips(SERVICES)).files
    )
    when_clauses = " ".join(
        f"WHEN '{service.name}' THEN array({', '.join(map(literal, service.columns))})"
        for service in SERVICES
    )
    headers = files.selectExpr(
        "*",
        "transform(header, x -> lower(x)) AS names",
        f"CASE dataset {when_clauses} END AS known",
    )
    return headers.selectExpr(
        "file_path",
        "dataset AS service",
        "array_join(array_except(known, names), ',') AS missing_columns",
        "array_join(filter(names, name -> NOT array_contains(known, name)), ',') AS extra_columns",
        "array_intersect(names, known) != array_intersect(known, names) AS reordered",
    )


def quarantine_files(source: str, quarantine: Quarantine) -> None:
    """Quarantine every invalid line in the trip files, replacing any existing entries for those files."""

    def quarantine_service(service: Service) -> None:
        quarantine.replace_files(Intake.of_trips(quarantine.spark, source, service))

    run_concurrently(
        quarantine.spark,
        *[partial(quarantine_service, service) for service in SERVICES],
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip file's missing, extra and reordered columns."""
    return detect_header_drift(spark, trip_archive_path(data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from all trip files and return them with their source location and rejection reason."""
    quarantine = Quarantine(spark, new_folder(spark, "quarantine"))
    quarantine_files(trip_archive_path(data_dir), quarantine)
    return union_all(quarantine.records(service).read() for service in SERVICES).drop(
        "period"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each downloaded CSV file."""
    downloads = open_downloads(
        spark, trip_archive_path(data_dir), FileNames.like("*.csv")
    )
    return infer_columns(downloads, downloads.files).select(
        "file_path",
        "column_position",
        "column_name",
        "inferred_type",
        "null_count",
        "value_count",
    )
