"""Read and write relational database tables using a bounded number of JDBC connections."""

import logging
import re
import threading
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from farelake.sources.files import Folder
from farelake.sources.stored import check_row_count
from farelake.workspace import cached, new_folder

log = logging.getLogger(__name__)

MAX_BATCH_SIZE = 100_000
MAX_LOAD_ATTEMPTS = 3
SETTING_PREFIX = "spark.farelake.database."

_OPTIONS_BY_DIALECT = {
    # Without this, the JDBC driver sends each batch as single-row inserts.
    "postgresql": {"reWriteBatchedInserts": "true"},
    # Derby stores text as CLOB, which it cannot compare.
    "derby": {"pushDownPredicate": "false"},
}
_DERBY_PROPERTIES = {
    # Serialize writers with table-level locks. Row locking would hold one lock in memory per row of a bulk load.
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    # Databases stay open for the lifetime of the process, so limit each page cache to a few megabytes.
    "derby.storage.pageCacheSize": "200",
    # Derby would otherwise write a log file into the working directory.
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database client. The password and the URL, which may contain one, are omitted from ``repr`` and logs."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 4
    batch_size: int = MAX_BATCH_SIZE
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Serialize concurrent loads to stay within the connection limit and prevent deadlocks.
    _loading: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if not 0 < self.batch_size <= MAX_BATCH_SIZE:
            raise ValueError(f"batch_size must lie between 1 and {MAX_BATCH_SIZE}")
        if self.max_connections < 1:
            raise ValueError("max_connections must be at least 1")

    @classmethod
    def postgres(
        cls, host: str, port: int, name: str, user: str, password: str, **settings
    ) -> "Database":
        """Configure a PostgreSQL database. The JDBC driver JAR must be on Spark's classpath."""
        return cls(
            f"jdbc:postgresql://{host}:{port}/{name}", user, password, **settings
        )

    @classmethod
    def embedded(cls, spark: SparkSession, location: str) -> "Database":
        """Configure an embedded Derby database. Requires local mode, as only the driver JVM can access it."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {SETTING_PREFIX}url"
            )
        path = Folder(spark, location).absolute_path()
        for key, value in _DERBY_PROPERTIES.items():
            spark._jvm.System.setProperty(key, value)
        return cls(f"jdbc:derby:{path};create=true")

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.farelake.database.*``, falling back to a new embedded one."""
        url, user, password = (
            spark.conf.get(SETTING_PREFIX + key, None)
            for key in ("url", "user", "password")
        )
        return (
            cls(url, user, password)
            if url
            else cls.embedded(spark, new_folder(spark, "database"))
        )

    def _options(self) -> dict[str, str]:
        credentials = {
            key: value
            for key, value in (("user", self.user), ("password", self.password))
            if value is not None
        }
        dialect_options = _OPTIONS_BY_DIALECT.get(
            self.url.removeprefix("jdbc:").partition(":")[0], {}
        )
        return {
            "url": self.url,
            "preferTimestampNTZ": "true",
            **dialect_options,
            **credentials,
            **self.options,
        }

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.format("jdbc").options(**self._options())
        writer.options(
            dbtable=_validate_identifier(table),
            batchsize=self.batch_size,
            numPartitions=self.max_connections,
        )
        with self._loading:
            writer.save(mode=mode)

    def _aggregate(self, spark: SparkSession, table: str, expressions: str) -> Row:
        query = f"SELECT {expressions} FROM {_validate_identifier(table)}"
        with self._loading:
            [row] = (
                spark.read.format("jdbc")
                .options(**self._options())
                .load(query=query)
                .collect()
            )
        return row

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return self._aggregate(spark, table, "COUNT(*) AS row_count")[0]

    def replace_table(
        self, df: DataFrame, table: str, row_count: int | None = None
    ) -> None:
        """Recreate ``table`` from the schema of ``df`` and insert the rows in batches.

        Tasks commit independently, so a task that fails just after committing inserts duplicates when retried.
        The row count is therefore validated after the load, and the table is reloaded on a mismatch. Pass
        ``row_count`` if it is already known.
        """
        if row_count is None:
            with cached(df):
                return self.replace_table(df, table, df.count())
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(df, table, "overwrite")
            loaded_count = self.count(df.sparkSession, table)
            log.info("loaded %d of %d rows into %s", loaded_count, row_count, table)
            if loaded_count == row_count:
                break
        check_row_count(f"table {table}", loaded_count, row_count)

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_col: str | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read a table, optionally in parallel over equal ranges of the numeric or date column ``partition_col``.

        The partition count is capped at ``max_connections``. The first and last ranges are open-ended and the first
        also includes nulls, so each row is read exactly once. Partitions are balanced if the column's values are
        uniformly distributed.
        """
        reader = spark.read.format("jdbc").options(
            **self._options(), fetchsize=self.batch_size
        )
        if partition_col is not None:
            quoted_col = f'"{_validate_identifier(partition_col)}"'
            low, high = self._aggregate(
                spark, table, f"MIN({quoted_col}) AS low, MAX({quoted_col}) AS high"
            )
            if low is not None:
                num_connections = min(
                    num_partitions or self.max_connections, self.max_connections
                )
                reader.options(
                    partitionColumn=partition_col,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=num_connections,
                )
        return reader.load(dbtable=_validate_identifier(table))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name
