"""Apply and compare reissued (republished) months of trip data.

A version is the set of rows that share a ``file_month`` and ``issued_at``. Stored rows keep their ``issued_at``, which
is null for the original. The latest version always takes precedence, so updates are idempotent and order-independent,
and a backlog costs one rewrite per month instead of one per version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import YELLOW
from farelake.operators.joins import fits_broadcast, join_lookup
from farelake.sources.stored import StoredTable
from farelake.sources.tables import REISSUE_COLUMNS, read_reissues, read_trips
from farelake.workspace import checkpoint_dataframe, new_folder

VERSION_KEY = ("file_month", "issued_at")
TRIP_KEY = ("file_month", "vendorid", YELLOW.pickup)


def with_null_issued_at(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS issued_at")


def create_trips_table(trips: DataFrame, path: str) -> StoredTable:
    """Create a yellow taxi trip table, partitioned by file month, from the originally published rows."""
    table = StoredTable(trips.sparkSession, path, REISSUE_COLUMNS, ["file_month"])
    table.overwrite(with_null_issued_at(trips))
    return table


def _get_latest_versions(df: DataFrame) -> DataFrame:
    return df.groupBy("file_month").agg(F.max("issued_at").alias("issued_at"))


def get_pending_versions(reissues: DataFrame, table: StoredTable) -> DataFrame:
    """Return the latest version of each reissued month, unless ``table`` already has a newer one.

    A version equal to the stored one is still pending, because a failed run may have left it partially written.
    """
    latest_versions = checkpoint_dataframe(_get_latest_versions(reissues))
    stored_versions = _get_latest_versions(
        table.read(table.partitions_of(latest_versions))
    ).toDF("file_month", "held")
    return checkpoint_dataframe(
        latest_versions.join(stored_versions, "file_month", "left")
        .filter("held IS NULL OR issued_at >= held")
        .drop("held")
    )


def replace_months(table: StoredTable, reissues: DataFrame) -> None:
    """Overwrite each reissued month's partition with its latest version, leaving other partitions untouched."""
    table.recover()
    table.overwrite_partitions(
        join_lookup(
            reissues, get_pending_versions(reissues, table), VERSION_KEY, "left_semi"
        )
    )


def merge_issues(table: StoredTable, reissues: DataFrame) -> None:
    """Upsert reissued rows by trip key, rewriting only the affected month partitions.

    Trip keys are not unique, so the rows from a key's latest version replace all existing rows for that key, or are
    inserted if there are none. Keys absent from the reissues are left unchanged.
    """

    def merge(existing: DataFrame) -> DataFrame:
        versions = existing.selectExpr(*TRIP_KEY, "issued_at AS held").unionByName(
            reissues.select(*TRIP_KEY, "issued_at"), allowMissingColumns=True
        )
        latest_versions = versions.groupBy(*TRIP_KEY).agg(
            F.max("issued_at").alias("issued_at"), F.max("held").alias("held")
        )
        newer_versions = checkpoint_dataframe(
            latest_versions.filter(
                "issued_at IS NOT NULL AND (held IS NULL OR issued_at > held)"
            ).drop("held")
        )
        can_broadcast = fits_broadcast(newer_versions)
        unchanged = join_lookup(
            existing,
            newer_versions.select(*TRIP_KEY),
            TRIP_KEY,
            "left_anti",
            small=can_broadcast,
        )
        return unchanged.unionByName(
            join_lookup(
                reissues,
                newer_versions,
                newer_versions.columns,
                "left_semi",
                small=can_broadcast,
            )
        )

    table.rewrite(table.partitions_of(reissues), merge)


def diff_versions(trips: DataFrame, reissues: DataFrame) -> DataFrame:
    """Return the records whose occurrence count differs between a loaded month and its latest version."""
    latest_versions = checkpoint_dataframe(_get_latest_versions(reissues))
    loaded_trips = trips.filter(
        F.col("file_month").isin([month for month, _ in latest_versions.collect()])
    )
    reissued_trips = join_lookup(
        reissues, latest_versions, VERSION_KEY, "left_semi"
    ).drop("issued_at")
    combined = loaded_trips.withColumn("issued", F.lit(False)).unionByName(
        reissued_trips.withColumn("issued", F.lit(True))
    )
    record_counts = combined.groupBy(trips.columns).agg(
        F.expr("count_if(NOT issued) AS copies_before"),
        F.expr("count_if(issued) AS copies_after"),
    )
    return record_counts.filter("copies_before != copies_after")


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow taxi trips, overwrite the reissued months, and return the table."""
    table = create_trips_table(
        read_trips(spark, data_dir, YELLOW), new_folder(spark, "yellow_trips")
    )
    replace_months(table, read_reissues(spark, data_dir))
    return table.read()


def upsert_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow taxi trips, upsert the reissued records by trip key, and return the table."""
    table = create_trips_table(
        read_trips(spark, data_dir, YELLOW), new_folder(spark, "yellow_trips")
    )
    merge_issues(table, read_reissues(spark, data_dir))
    return table.read()


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff for each reissued month. A corrected trip produces two rows, one old and one new."""
    return diff_versions(
        read_trips(spark, data_dir, YELLOW), read_reissues(spark, data_dir)
    )
