"""Paths and readers for the Parquet tables in a data directory, each stored as ``NAME.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import YELLOW, ZONES, Columns, Service, to_ddl
from farelake.operators.combine import union_all

REISSUE_COLUMNS = {**YELLOW.columns, "file_month": "date", "issued_at": "timestamp_ntz"}
SNAPSHOT_COLUMNS = {"snapshot_date": "date", **ZONES.columns}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def trips_path(data_dir: str, service: Service) -> str:
    return table_path(data_dir, f"{service.name}_trips")


def trip_archive_path(data_dir: str) -> str:
    """Return the path to the raw line archive of the downloaded trip files."""
    return table_path(data_dir, "trip_file_lines")


def zone_archive_path(data_dir: str) -> str:
    """Return the path to the raw line archive of the latest zone lookup download."""
    return table_path(data_dir, "zone_file_lines")


def trip_columns(service: Service) -> Columns:
    """Return a service's schema plus ``file_month``, the month in each row's source file name."""
    return {**service.columns, "file_month": "date"}


def read_trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    return spark.read.schema(to_ddl(trip_columns(service))).parquet(
        trips_path(data_dir, service)
    )


def read_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the months of yellow trips that were republished in full, each with its ``issued_at`` timestamp."""
    return spark.read.schema(to_ddl(REISSUE_COLUMNS)).parquet(
        table_path(data_dir, "yellow_reissues")
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(to_ddl(ZONES.columns)).parquet(
        table_path(data_dir, "taxi_zones")
    )


def read_zone_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full snapshots of the zone lookup, each with its download date."""
    return spark.read.schema(to_ddl(SNAPSHOT_COLUMNS)).parquet(
        table_path(data_dir, "zone_snapshots")
    )


def with_standard_names(trips_df: DataFrame, service: Service) -> DataFrame:
    """Rename pickup and dropoff time and zone columns to match the staging models, preserving types and values."""
    return trips_df.withColumnsRenamed(service.shared_names)


def with_source_id_names(df: DataFrame) -> DataFrame:
    """Rename the location ID columns back to their source names."""
    return df.withColumnsRenamed(
        {"pickup_locationid": "pulocationid", "dropoff_locationid": "dolocationid"}
    )


def with_service_column(service: Service, df: DataFrame) -> DataFrame:
    """Prepend a ``service`` column containing the service name."""
    return df.selectExpr(f"'{service.name}' AS service", "*")


def read_services(
    spark: SparkSession, data_dir: str, services: Sequence[Service]
) -> DataFrame:
    """Read and union the given services' trips, with standardized column names and a ``service`` column."""
    return union_all(
        with_service_column(
            service, with_standard_names(read_trips(spark, data_dir, service), service)
        )
        for service in services
    )
