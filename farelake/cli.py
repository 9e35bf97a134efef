"""CLI entry point: ``python -m farelake COMMAND``. Loads exit with 1 if a month is missing or a file is rejected."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import service_named
from farelake.months import Month, MonthRange
from farelake.plans.ingest import conversion, database_loads, inspection, landing
from farelake.plans.maintenance import repair
from farelake.plans.quality import clean_trips
from farelake.plans.reports import headlines, questions
from farelake.plans.warehouse import build, fhv, staging
from farelake.ready_made import discover_queries
from farelake.session import build_session
from farelake.sources.catalog import NamedSources
from farelake.sources.database import MAX_BATCH_SIZE, Database
from farelake.sources.external_csv import read_external_csv_table
from farelake.sources.intake import Delivery
from farelake.sources.lake import Lake, Quarantine
from farelake.streaming.ingest import ingest_arrivals

PASSWORD_ENV_VAR = "FARELAKE_DB_PASSWORD"
MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "service": {
        "type": service_named,
        "required": True,
        "help": "yellow, green or fhv",
    },
    "first": {
        "type": Month.parse,
        "required": True,
        "metavar": "YYYY-MM",
        "help": "the first month",
    },
    "last": {
        "type": Month.parse,
        "metavar": "YYYY-MM",
        "help": "the last month (default: the latest published)",
    },
    "month": {"type": Month.parse, "required": True, "metavar": "YYYY-MM"},
    "run-month": {
        "type": Month.parse,
        "metavar": "YYYY-MM",
        "help": "the last cab month (default: this month)",
    },
    "only": {
        "type": Month.parse,
        "metavar": "YYYY-MM",
        "help": "bring just this month up to date",
    },
    "months-per-job": {
        "type": int,
        "metavar": "N",
        "help": "commit every N months; needs --last",
    },
    "year": {"type": int, "required": True},
    "source": {
        "required": True,
        "help": "a folder of CSV files, one file, or a Parquet line archive",
    },
    "zones": {"required": True, "help": "the zone lookup's CSV file"},
    "lake": {"required": True, "help": "the root folder of the lake"},
    "quarantine": {"required": True, "help": "the folder for what cannot be loaded"},
    "destination": {"help": "the folder to write to (default: beside the source)"},
    "url": {
        "required": True,
        "help": f"a JDBC URL; the password is read from ${PASSWORD_ENV_VAR}",
    },
    "user": {"help": "the database user"},
    "batch-size": {
        "type": int,
        "default": MAX_BATCH_SIZE,
        "metavar": "N",
        "help": "rows sent or fetched at once",
    },
    "connections": {
        "type": int,
        "default": Database.max_connections,
        "metavar": "N",
        "help": "the most connections",
    },
    "slice-by": {
        "default": "index",
        "help": "the numeric column by which connections share the table",
    },
    "zone-table": {
        "default": database_loads.ZONE_TABLE,
        "help": "the name of the zone table",
    },
    "question": {"choices": questions.QUESTIONS, "required": True},
    "first-day": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the first pickup day, or the only one",
    },
    "last-day": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the last pickup day, or the only one",
    },
    "zone": {
        "default": headlines.ORIGIN_ZONE,
        "help": "the zone whose destinations are asked for",
    },
    "bases": {
        "nargs": "+",
        "default": (),
        "metavar": "BASE",
        "help": "only the trips that these bases dispatched",
    },
    "table": {
        "default": database_loads.TRIP_TABLE,
        "help": "the name of the trip table",
    },
    "database": {"required": True, "help": "the database in Spark's catalog"},
    "wildcard": {"default": fhv.WILDCARD, "help": "the names of the files"},
    "source-table": {
        "help": "the table that the model reads (default: SERVICE_tripdata)"
    },
    "full": {
        "action": "store_true",
        "help": "turn the test switch off, which keeps only 100 rows",
    },
    "name": {"required": True, "help": "a name shown by the list command"},
    "data": {"required": True, "help": "the folder with the Parquet tables"},
    "output": {
        "help": "a new folder for the whole result as Parquet (default: show its first rows)"
    },
}
_CONNECTION_OPTIONS = ("url", "user", "batch-size", "connections")
_QUESTION_OPTIONS = (
    "service",
    "question",
    "first-day",
    "last-day",
    "zone",
    "bases",
    "output",
)

_Command = Callable[
    [SparkSession, argparse.Namespace], Sequence[Delivery] | DataFrame | None
]
_COMMANDS: dict[str, tuple[_Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[_Command], _Command]:
    def register(handler: _Command) -> _Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _database_from_args(args: argparse.Namespace) -> Database:
    return Database(
        args.url,
        args.user,
        os.environ.get(PASSWORD_ENV_VAR),
        args.connections,
        args.batch_size,
    )


def _date_range_from_args(args: argparse.Namespace) -> questions.Days | None:
    return (
        (day, args.last_day or day)
        if (day := args.first_day or args.last_day)
        else None
    )


def _answer_question(store: questions.Store, args: argparse.Namespace) -> DataFrame:
    return questions.ask(
        store,
        args.service,
        args.question,
        _date_range_from_args(args),
        args.zone,
        args.bases,
    )


@_register_command(
    "backfill", "service", "first", "last", "source", "lake", "months-per-job"
)
def _backfill(spark, args):
    """Backfill a range of months for one service into the lake."""
    months = MonthRange(args.first, args.last)
    lake = Lake(spark, args.lake)
    return landing.land_months(
        args.service, months, args.source, lake, args.months_per_job
    )


@_register_command("land-year", "service", "year", "source", "lake")
def _land_year(spark, args):
    """Load a calendar year for one service into the lake."""
    return landing.land_year(
        args.service, args.year, args.source, Lake(spark, args.lake)
    )


@_register_command("land-zones", "zones", "lake")
def _land_zones(spark, args):
    """Overwrite the zone lookup table in the lake."""
    return landing.land_zones(args.zones, Lake(spark, args.lake))


@_register_command("land-all", "source", "zones", "lake", "run-month")
def _land_all(spark, args):
    """Load all four feeds into the lake."""
    return landing.land_feeds(
        args.source,
        args.zones,
        Lake(spark, args.lake),
        args.run_month or Month.of(date.today()),
    )


@_register_command("ingest", "source", "lake")
def _ingest(spark, args):
    """Load the cab files that have arrived since the last run."""
    ingest_arrivals(args.source, Lake(spark, args.lake)).awaitTermination()


@_register_command(
    "load", *_CONNECTION_OPTIONS, "table", "month", "source", "zones", "quarantine"
)
def _load(spark, args):
    """Load the zone lookup and one month of yellow cab trips into a relational database."""
    quarantine = Quarantine(spark, args.quarantine)
    return database_loads.load_trips_and_zones(
        _database_from_args(args),
        args.table,
        args.month,
        args.source,
        args.zones,
        quarantine,
    )


@_register_command(
    "load-months",
    *_CONNECTION_OPTIONS,
    "service",
    "first",
    "last",
    "source",
    "quarantine",
)
def _load_months(spark, args):
    """Load each month into a separate relational table."""
    months = MonthRange(args.first, args.last)
    quarantine = Quarantine(spark, args.quarantine)
    return database_loads.load_monthly_tables(
        _database_from_args(args), months, args.source, quarantine, args.service
    )


@_register_command("convert", "source", "destination")
def _convert(spark, args):
    """Convert CSV files with any schema to Parquet."""
    return conversion.convert_files(spark, args.source, args.destination)


@_register_command("check-headers", "source")
def _check_headers(spark, args):
    """Show the trip files whose headers differ from their service's schema."""
    return inspection.detect_header_drift(spark, args.source).filter(
        "reordered OR missing_columns || extra_columns != ''"
    )


@_register_command("build-cabs", "source", "lake", "database", "only")
def _build_cabs(spark, args):
    """Load the cab files into the lake and warehouse, then publish the staging views."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.database}")
    months = MonthRange(args.only, args.only) if args.only else None
    return build.build_cab_warehouse(
        args.source, Lake(spark, args.lake), args.database, months
    )


@_register_command("build-fhv", "source", "database", "wildcard")
def _build_fhv(spark, args):
    """Build the external and warehouse tables for for-hire vehicle (FHV) trips."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.database}")
    return fhv.build_fhv_warehouse(spark, args.source, args.database, args.wildcard)


@_register_command("stage", "service", "database", "source-table", "full")
def _stage(spark, args):
    """Publish one service's staging view."""
    tables = (
        {staging.source_name(args.service): args.source_table}
        if args.source_table
        else {}
    )
    return staging.publish_staging_view(
        spark, args.service, NamedSources(args.database, tables), not args.full
    )


@_register_command("compact", "service", "lake")
def _compact(spark, args):
    """Compact the small files in a service's monthly partitions."""
    return repair.compact(Lake(spark, args.lake).trips(args.service))


@_register_command("unify-types", "service", "lake")
def _unify_types(spark, args):
    """Rewrite monthly partitions that do not match the service's declared schema."""
    repair.unify_types(Lake(spark, args.lake).trips(args.service))


@_register_command("publish-clean", "database", "lake", "first-day", "last-day")
def _publish_clean(spark, args):
    """Split the staged cab trips into the tables clean_trips and trips_set_aside."""
    staged = staging.publish_cab_views(
        spark, NamedSources(args.database), is_test_run=False
    )
    zones = questions.LakeStore(Lake(spark, args.lake)).zones()
    tables = f"{args.database}.clean_trips", f"{args.database}.trips_set_aside"
    clean_trips.publish_trips(
        staged,
        zones,
        *tables,
        _date_range_from_args(args) or clean_trips.PICKUP_DATE_RANGE,
    )


@_register_command("ask-lake", "lake", *_QUESTION_OPTIONS)
def _ask_lake(spark, args):
    """Run a report query directly against the lake."""
    return _answer_question(questions.LakeStore(Lake(spark, args.lake)), args)


@_register_command("ask-warehouse", "table", "zone-table", *_QUESTION_OPTIONS)
def _ask_warehouse(spark, args):
    """Run a report query against a table in Spark's catalog."""
    return _answer_question(
        questions.WarehouseStore(spark, args.table, args.zone_table), args
    )


@_register_command(
    "ask-database",
    *_CONNECTION_OPTIONS,
    "table",
    "zone-table",
    "slice-by",
    *_QUESTION_OPTIONS,
)
def _ask_database(spark, args):
    """Run a report query against a table in a relational database."""
    return _answer_question(
        questions.DatabaseStore(
            spark, _database_from_args(args), args.table, args.zone_table, args.slice_by
        ),
        args,
    )


@_register_command("follow-fhv", "database", "output")
def _refresh_fhv(spark, args):
    """Refresh the external FHV table to pick up new and changed files, then describe its files."""
    return fhv.describe_files(
        read_external_csv_table(spark, f"{args.database}.{fhv.EXTERNAL_TABLE}")
    )


@_register_command("query", "name", "data", "output")
def _run_query(spark, args):
    """Run a built-in query against a data directory."""
    return discover_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelake", description="Load, maintain and analyse taxi trip records."
    )
    parser.add_argument(
        "--master", help="the Spark master, such as local[*] (default: as configured)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:34} {query.__doc__.splitlines()[0]}")
        return 0
    if args.command == "query" and args.name not in discover_queries():
        parser.error(f"there is no query {args.name!r}; see the list command")

    logging.basicConfig(format="%(levelname)s %(message)s")
    handler, _ = _COMMANDS[args.command]
    result = handler(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if isinstance(result, DataFrame):
        if getattr(args, "output", None):
            result.write.parquet(args.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        return 0
    for delivery in result or ():
        print(delivery.dataset, delivery.period, delivery.status)
    return 0 if all(delivery.complete for delivery in result or ()) else 1
