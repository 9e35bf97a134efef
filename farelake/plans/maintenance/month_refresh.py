"""Incrementally refresh a day-partitioned warehouse table after a month is reloaded into the lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import YELLOW, Service
from farelake.operators.joins import join_lookup
from farelake.sources.catalog import create_run_database
from farelake.sources.day_tables import DAY, DayTable
from farelake.sources.lake import typed_trips_table
from farelake.sources.stored import StoredTable, check_row_count
from farelake.sources.tables import read_reissues, read_trips
from farelake.workspace import checkpoint_dataframe, new_folder

REFRESHED_AT = "day_refreshed_at"


def _day_table(lake: StoredTable, service: Service, table_name: str) -> DayTable:
    return DayTable(lake.spark, table_name, service.pickup, ["pulocationid"])


def _with_null_refreshed_at(trips: DataFrame) -> DataFrame:
    return trips.withColumn(REFRESHED_AT, F.lit(None).cast("timestamp_ntz"))


def _timestamp_ntz_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def build_from_lake(service: Service, lake: StoredTable, table_name: str) -> None:
    """Replace ``table_name`` with a full copy of ``lake``, a table of typed trips partitioned by ``file_month``."""
    _day_table(lake, service, table_name).replace(_with_null_refreshed_at(lake.read()))


def refresh_month(
    service: Service,
    month: date,
    lake: StoredTable,
    table_name: str,
    issued_at: datetime,
) -> None:
    """Replace the warehouse rows for one file month with the current rows from the lake.

    Only the pickup day partitions that contain old or new rows are rewritten. All their rows get ``day_refreshed_at``
    set to ``issued_at`` unless the day already has a later timestamp, so the refresh is idempotent and safe to retry.
    """

    def with_refreshed_at(df: DataFrame) -> DataFrame:
        refresh_times = df.groupBy(DAY).agg(
            F.expr(
                f"greatest(max({REFRESHED_AT}), {_timestamp_ntz_literal(issued_at)}) AS {REFRESHED_AT}"
            )
        )
        return join_lookup(
            df.drop(REFRESHED_AT), checkpoint_dataframe(refresh_times), [DAY]
        )

    warehouse = _day_table(lake, service, table_name)
    warehouse.replace_where(
        F.col("file_month") == month,
        _with_null_refreshed_at(lake.read([[month]])),
        with_refreshed_at,
    )
    check_row_count(
        f"table {table_name}", warehouse.read().count(), lake.read().count()
    )


def refresh_warehouse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each reissued yellow taxi month in order, refresh the affected days, and return the warehouse table."""
    lake = typed_trips_table(spark, new_folder(spark, "lake"), YELLOW)
    table_name = f"{create_run_database(spark, 'warehouse')}.trips"
    lake.overwrite(read_trips(spark, data_dir, YELLOW))
    build_from_lake(YELLOW, lake, table_name)
    reissues = read_reissues(spark, data_dir)
    for issued_at, month in sorted(
        reissues.select("issued_at", "file_month").distinct().collect()
    ):
        lake.overwrite_partitions(
            reissues.filter(
                f"issued_at = {_timestamp_ntz_literal(issued_at)} AND file_month = DATE '{month}'"
            )
        )
        refresh_month(YELLOW, month, lake, table_name, issued_at)
    return spark.table(table_name).select(*lake.columns, DAY, REFRESHED_AT)
