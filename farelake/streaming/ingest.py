"""Incrementally ingest monthly CSV files into the lake, loading each file exactly once across restarts."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.feeds import CAB_SERVICES, Service, to_ddl, service_named
from farelake.functions.money import sum_money
from farelake.months import MonthRange
from farelake.operators.combine import union_all
from farelake.plans.ingest.landing import ALL_MONTHS
from farelake.sources.file_names import FileNames, delivered_path, with_name_parts
from farelake.sources.files import LISTING_COLUMNS, Folder
from farelake.sources.intake import Intake
from farelake.sources.lake import SOURCE_MONTH, SOURCE_PERIOD, Lake, parsed_once
from farelake.streaming.batches import (
    UNLIMITED_FILE_AGE,
    FILES_PER_BATCH,
    AVAILABLE_NOW,
    Trigger,
    start,
)
from farelake.workspace import run_concurrently


def ingest_arrivals(
    source: str,
    lake: Lake,
    services: Sequence[Service] = CAB_SERVICES,
    months: MonthRange = ALL_MONTHS,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load the trip files added under ``source`` since the last run. Files must be delivered atomically.

    The stream contains only file paths, and its checkpoint in the lake tracks which were processed. Each batch parses
    its files using their own headers. Rows are upserted by source file, so neither a replayed batch nor an earlier
    backfill creates duplicates, while an additional file for the same month is appended to that month.
    """
    new_files_df = (
        lake.spark.readStream.format("binaryFile")
        .schema(to_ddl(LISTING_COLUMNS))
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(Folder(lake.spark, source).with_hidden_folders())
        .selectExpr("path AS file_path")
        .filter(FileNames.of_trips(services, months).matches("file_path"))
    )

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        paths = defaultdict(list)
        for dataset, path in (
            with_name_parts(batch_df).select("dataset", "file_path").collect()
        ):
            paths[service_named(dataset)].append(path)
        run_concurrently(
            lake.spark,
            *[
                partial(load_files, service, source, paths[service], lake)
                for service in paths
            ],
        )

    return start(
        new_files_df,
        load_batch,
        f"{lake.root}/ingest/{'_'.join(service.name for service in services)}",
        trigger,
    )


def load_files(service: Service, source: str, paths: list[str], lake: Lake) -> None:
    """Upsert the given files under ``source`` into the lake, replacing any rows previously loaded from them."""
    intake = Intake.of_trip_files(lake.spark, source, service, paths)
    table = lake.trips(service)
    with parsed_once(intake, table) as parsed:
        table.upsert(
            parsed.trips.read(), intake.files.select(*SOURCE_MONTH, "file_path")
        )
        lake.quarantine.replace_files(intake, parsed.bad_records)


def summarise_landed_files(lake: Lake) -> DataFrame:
    """Return the trip count, pickup time range and revenue for each cab file loaded into the lake."""
    file_stats_df = union_all(
        lake.trips(service)
        .read()
        .groupBy("file_path", F.lit(service.name).alias("service"), *SOURCE_MONTH)
        .agg(
            F.count("*").alias("trips"),
            F.min(service.pickup).alias("first_pickup"),
            F.max(service.pickup).alias("last_pickup"),
            sum_money("total_amount").alias("total_amount"),
        )
        for service in CAB_SERVICES
    )
    normalized_df = file_stats_df.withColumn(
        "file_path", F.expr(delivered_path("file_path"))
    )
    return normalized_df.groupBy("file_path", "service", F.expr(SOURCE_PERIOD)).agg(
        F.sum("trips").alias("trips"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("total_amount").alias("total_amount"),
    )
