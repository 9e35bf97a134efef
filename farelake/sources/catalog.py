"""Tables and views in Spark's catalog."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import Columns, to_ddl
from farelake.functions.macros import literal
from farelake.sources.files import Folder
from farelake.sources.stored import StoredTable
from farelake.workspace import new_folder


def create_run_database(spark: SparkSession, label: str) -> str:
    """Create a per-run catalog database in the shared workspace directory and return its name."""
    location = new_folder(spark, label)
    name = location.rpartition("/")[2]
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {literal(Folder(spark, location).uri())}"
    )
    return name


@dataclass(frozen=True)
class NamedSources:
    """Logical source names that decouple a model from its physical input tables.

    A name resolves to the table of the same name in ``database`` unless overridden in ``tables``.
    """

    database: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def resolve(self, name: str) -> str:
        table = self.tables.get(name, name)
        return table if "." in table else f"{self.database}.{table}"

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.resolve(name))


def create_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns: Columns,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Create or replace an external table at ``location``. Dropping the table does not delete its files."""
    table_options = {**options, "path": Folder(spark, location).uri()}
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(columns)}) USING {file_format}"
        f" OPTIONS ({', '.join(f'{key} {literal(value)}' for key, value in table_options.items())})"
        + (f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else "")
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def refresh_registered_table(table: StoredTable, name: str) -> None:
    """Refresh an external table to pick up partitions and files written since it was registered."""
    if table.partition_by:
        table.spark.catalog.recoverPartitions(name)
    table.spark.catalog.refreshTable(name)


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a persistent, non-materialized view visible to all users of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def replace_table(
    df: DataFrame, name: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Create or replace a Parquet table in its database directory and return it. All old partitions are dropped."""
    spark = df.sparkSession
    database, _, table = name.rpartition(".")
    # Without an explicit path, Spark refuses to overwrite files left by an interrupted build.
    path = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table}"
    writer = df.write.partitionBy(*partition_by).options(
        path=path, partitionOverwriteMode="static"
    )
    writer.saveAsTable(name, "parquet", "overwrite")
    return spark.table(name)
