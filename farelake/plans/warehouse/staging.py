"""Staging models that conform each service's trips to shared column names and types without filtering rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import CAB_SERVICES, FHV, GREEN, YELLOW, Service
from farelake.functions.labels import parse_base_number
from farelake.functions.macros import (
    NUMERIC_TYPE,
    convert,
    payment_type_description,
    trip_key,
)
from farelake.operators.combine import union_all
from farelake.operators.layout import take_rows
from farelake.sources.catalog import (
    NamedSources,
    create_external_table,
    create_view,
    create_run_database,
)
from farelake.sources.tables import (
    with_service_column,
    read_trips,
    trip_columns,
    trips_path,
)

TEST_RUN_ROWS = 100
CAB_VIEW = "stage_cab_tripdata"

# Schema of staged yellow and green trips, in column order.
STAGED_COLUMNS = {
    "tripid": "string",
    "vendorid": "bigint",
    "ratecodeid": "bigint",
    "pickup_locationid": "bigint",
    "dropoff_locationid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "bigint",
    "trip_distance": NUMERIC_TYPE,
    "trip_type": "bigint",
    "fare_amount": NUMERIC_TYPE,
    "extra": NUMERIC_TYPE,
    "mta_tax": NUMERIC_TYPE,
    "tip_amount": NUMERIC_TYPE,
    "tolls_amount": NUMERIC_TYPE,
    "ehail_fee": NUMERIC_TYPE,
    "improvement_surcharge": NUMERIC_TYPE,
    "total_amount": NUMERIC_TYPE,
    "payment_type": "bigint",
    "payment_type_description": "string",
    "congestion_surcharge": NUMERIC_TYPE,
}

STAGED_FHV_COLUMNS = {
    "dispatching_base_num": "string",
    "affiliated_base_number": "string",
    "pickup_locationid": "bigint",
    "dropoff_locationid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "is_shared": "boolean",
}

# Yellow cabs are street-hail only, so their feed omits these two columns.
STREET_HAIL_DEFAULTS = {"trip_type": 1, "ehail_fee": 0}


def staging_projection(service: Service, source_types: Mapping[str, str]) -> list[str]:
    """Build the SELECT expressions for a service's staging model from the source column types."""
    column_types = {name.lower(): sql_type for name, sql_type in source_types.items()}
    schema = STAGED_FHV_COLUMNS if service is FHV else STAGED_COLUMNS
    exprs = {}
    for source_col in service.columns:
        name = service.shared_names.get(source_col, source_col)
        exprs[name] = convert(
            source_col,
            column_types[source_col],
            schema.get(name, service.columns[source_col]),
        )
    if service is FHV:
        exprs |= {
            name: parse_base_number(name)
            for name in ("dispatching_base_num", "affiliated_base_number")
        }
        exprs["is_shared"] = f"{exprs['sr_flag']} <=> 1"
    else:
        exprs = {
            name: f"CAST({value} AS {schema[name]})"
            for name, value in STREET_HAIL_DEFAULTS.items()
        } | exprs
        exprs["tripid"] = trip_key(exprs["vendorid"], exprs["pickup_datetime"])
        exprs["payment_type_description"] = payment_type_description(
            exprs["payment_type"]
        )
    return [f"{exprs[name]} AS {name}" for name in schema]


def stage_trips(
    trips: DataFrame, service: Service, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply a service's staging model to a batch or streaming DataFrame, appending the ``keep`` columns unchanged."""
    return trips.selectExpr(*staging_projection(service, dict(trips.dtypes)), *keep)


def read_staged(
    spark: SparkSession, data_dir: str, services: Sequence[Service]
) -> DataFrame:
    """Read trips from ``data_dir`` in the staging schema with a ``service`` column, bypassing the catalog."""
    return union_all(
        with_service_column(
            service, stage_trips(read_trips(spark, data_dir, service), service)
        )
        for service in services
    )


def source_name(service: Service) -> str:
    """Return the logical source name for a service's staging model."""
    return f"{service.name}_tripdata"


def view_name(database: str, service: Service) -> str:
    return f"{database}.stage_{service.name}_tripdata"


def publish_staging_view(
    spark: SparkSession,
    service: Service,
    sources: NamedSources,
    is_test_run: bool = True,
) -> DataFrame:
    """Publish a service's staging model as the view ``stage_SERVICE_tripdata`` in ``sources.database``.

    ``is_test_run`` limits the view to 100 arbitrary rows. It is enabled by default to keep development runs cheap.
    """
    source_table = sources.resolve(source_name(service))
    projection = staging_projection(service, dict(spark.table(source_table).dtypes))
    limit_clause = f" LIMIT {TEST_RUN_ROWS}" if is_test_run else ""
    query = f"SELECT {', '.join(projection)} FROM {source_table}{limit_clause}"
    return create_view(spark, view_name(sources.database, service), query)


def preview_model(
    spark: SparkSession, service: Service, sources: NamedSources
) -> DataFrame:
    """Publish a service's staging model in test-run mode and fetch its rows."""
    return take_rows(publish_staging_view(spark, service, sources), TEST_RUN_ROWS)


def publish_cab_views(
    spark: SparkSession, sources: NamedSources, is_test_run: bool = True
) -> DataFrame:
    """Publish the yellow and green views and their union, ``stage_cab_tripdata``, which adds a ``service`` column."""
    for service in CAB_SERVICES:
        publish_staging_view(spark, service, sources, is_test_run)
    selects = (
        f"SELECT '{service.name}' AS service, * FROM {view_name(sources.database, service)}"
        for service in CAB_SERVICES
    )
    return create_view(
        spark, f"{sources.database}.{CAB_VIEW}", " UNION ALL ".join(selects)
    )


def register_sources(
    spark: SparkSession, data_dir: str, services: Sequence[Service]
) -> NamedSources:
    """Register the trip tables in ``data_dir`` as named sources in a new database, without copying data."""
    sources = NamedSources(create_run_database(spark, "warehouse"))
    for service in services:
        table = sources.resolve(source_name(service))
        create_external_table(
            spark, table, trips_path(data_dir, service), trip_columns(service)
        )
    return sources


def stage_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all yellow trips as a view with the 22-column staging schema."""
    return publish_staging_view(
        spark, YELLOW, register_sources(spark, data_dir, [YELLOW]), is_test_run=False
    )


def stage_green_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all green trips as a view with the 22-column staging schema."""
    return publish_staging_view(
        spark, GREEN, register_sources(spark, data_dir, [GREEN]), is_test_run=False
    )


def stage_fhv_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all for-hire trips as a view with staging column names and normalized base numbers."""
    return publish_staging_view(
        spark, FHV, register_sources(spark, data_dir, [FHV]), is_test_run=False
    )


def stage_cab_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staged yellow and green trips as one view."""
    return publish_cab_views(
        spark, register_sources(spark, data_dir, CAB_SERVICES), is_test_run=False
    )


def staging_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the yellow and green staging models in test-run mode, up to 100 rows each."""
    sources = register_sources(spark, data_dir, CAB_SERVICES)
    return union_all(
        with_service_column(service, preview_model(spark, service, sources))
        for service in CAB_SERVICES
    )


def preview_fhv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the for-hire staging model in test-run mode."""
    return preview_model(spark, FHV, register_sources(spark, data_dir, [FHV]))


def scan_green_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the green staging model's source table by its logical name."""
    return register_sources(spark, data_dir, [GREEN]).scan(spark, source_name(GREEN))
