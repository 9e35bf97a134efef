"""The first step of every load: discover a feed's files, bind their headers, and determine the loadable periods."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import ZONES, Feed, Service
from farelake.months import Month, MonthRange
from farelake.sources.downloads import CsvFolder, Downloads, open_downloads
from farelake.sources.file_names import FileNames, with_name_parts
from farelake.sources.records import bind_headers, read_records

log = logging.getLogger(__name__)

LATEST = "latest"
"""The only period label for the zone lookup, which is published as a full snapshot."""


class Delivery(NamedTuple):
    """File counts and delivery status for one dataset and period."""

    dataset: str
    period: str
    files_found: int = 0
    files_refused: int = 0

    @property
    def status(self) -> str:
        if self.files_found == 0:
            return "missing"
        return "landed" if self.loadable else "failed"

    @property
    def loadable(self) -> bool:
        return self.files_found > self.files_refused

    @property
    def complete(self) -> bool:
        return self.files_found > 0 and self.files_refused == 0

    @property
    def month(self) -> Month:
        return Month.parse(self.period)


def log_failures(deliveries: Iterable[Delivery]) -> None:
    for delivery in deliveries:
        if delivery.files_found == 0:
            log.error("%s %s: no file was delivered", delivery.dataset, delivery.period)
        elif delivery.files_refused:
            log.error("%s %s: of %d files, %d refused", *delivery)


@dataclass
class Intake:
    """A feed's downloaded ``files``, each with its ``period`` and its header bound to the feed's schema."""

    feed: Feed
    downloads: Downloads
    files: DataFrame
    months: MonthRange | None = None

    @classmethod
    def of_trips(
        cls,
        spark: SparkSession,
        source: str,
        service: Service,
        months: MonthRange | None = None,
        times_by_position: bool = False,
    ) -> "Intake":
        """Create an intake from a service's monthly files under ``source``, optionally limited to ``months``.

        With ``times_by_position``, the second and third columns are read as the pickup and dropoff timestamps,
        regardless of their header names.
        """
        downloads = open_downloads(spark, source, FileNames.of_trips([service], months))
        fixed_positions = (
            {service.pickup: 1, service.dropoff: 2} if times_by_position else None
        )
        return cls(
            service,
            downloads,
            bind_headers(with_name_parts(downloads.files), service, fixed_positions),
            months,
        )

    @classmethod
    def of_trip_files(
        cls, spark: SparkSession, source: str, service: Service, paths: list[str]
    ) -> "Intake":
        """Create an intake from only the monthly files at ``paths``, which must be under ``source``."""
        downloads = CsvFolder(spark, source, only=paths)
        return cls(
            service, downloads, bind_headers(with_name_parts(downloads.files), service)
        )

    @classmethod
    def of_zones(
        cls, spark: SparkSession, source: str, require_ids: bool = True
    ) -> "Intake":
        """Create an intake from the zone lookup file. If ``require_ids`` is false, ``locationid`` is optional."""
        downloads = open_downloads(spark, source)
        files_df = bind_headers(
            downloads.files.withColumn("period", F.lit(LATEST)), ZONES
        )
        return cls(
            ZONES,
            downloads,
            (
                files_df
                if require_ids
                else files_df.withColumn("accepted", F.col("width") > 0)
            ),
        )

    @cached_property
    def deliveries(self) -> list[Delivery]:
        """One delivery per period that has or is expected to have files. Incomplete ones are logged as errors."""
        counts = (
            self.files.groupBy("period")
            .agg(F.expr("count(*)"), F.expr("count_if(NOT accepted)"))
            .collect()
        )
        deliveries_by_period = {
            row.period: Delivery(self.feed.name, *row) for row in counts
        }
        if self.months:
            periods = [
                month.label()
                for month in self.months.expected(
                    map(Month.parse, deliveries_by_period)
                )
            ]
        else:
            periods = [LATEST] if self.feed is ZONES else sorted(deliveries_by_period)
        deliveries = [
            deliveries_by_period.get(period, Delivery(self.feed.name, period))
            for period in periods
        ]
        log_failures(deliveries)
        return deliveries

    @cached_property
    def records(self) -> DataFrame:
        """The valid and rejected records from all files; see :func:`farelake.sources.records.read_records`."""
        return read_records(self.downloads, self.files, self.feed)
