"""Partitioned Parquet tables with in-place updates that are safe to retry after an interruption."""

import json
import logging
import re
import secrets
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farelake.feeds import Columns, to_ddl
from farelake.operators.joins import fits_broadcast, join_lookup
from farelake.sources.files import Folder, ScratchFolder

log = logging.getLogger(__name__)

Partition = Sequence[object]
"""The values of a table's partition columns: numbers, dates, strings that need no escaping, or None."""

Transform = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_CHANGE_PATH = "_changes/pending.json"


class RowCountMismatch(RuntimeError):
    """Raised when a copy's row count differs from that of its source."""


def check_row_count(description: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountMismatch(
            f"{description} holds {actual} rows where {expected} were expected"
        )


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


class StoredTable:
    """A Parquet directory with a declared schema. Concurrent writers are not supported.

    Files are only replaced through Spark's overwrite mode. That is sufficient when the new rows come from another
    source, because rerunning the job repairs any partial write. When they are derived from the table itself, use
    :meth:`rewrite` or :meth:`upsert`, which keep a staged copy until the write is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Iterable[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self.partition_by = tuple(partition_by)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _folder_name(self, partition: Partition) -> str:
        values = (_NULL_PARTITION if value is None else value for value in partition)
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )

    def _existing(self, partitions: Iterable[Partition]) -> set[str]:
        return (
            set(filter(self._folder.exists, map(self._folder_name, partitions)))
            if self.exists()
            else set()
        )

    def exists(self) -> bool:
        return self._folder.exists()

    def location(self, partition: Partition) -> str:
        return f"{self.path}/{self._folder_name(partition)}"

    def partitions(self) -> list[Partition]:
        """List the table's partitions from directory names, without reading any data."""
        paths = [""] if self.exists() else []
        for _ in self.partition_by:
            paths = [
                f"{path}{child}/"
                for path in paths
                for child in self._folder.children(path)
            ]
        values = (re.findall("=([^/]*)/", path) for path in paths)
        return [
            tuple(None if value == _NULL_PARTITION else value for value in partition)
            for partition in values
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        partitions_df = df.select(*self.partition_by).distinct()
        return partitions_df.selectExpr(
            *[f"CAST({column} AS string)" for column in self.partition_by]
        ).collect()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the others. Empty before the first write."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                f"{self.path}/{name}" for name in sorted(self._existing(partitions))
            ]
        if not paths:
            return empty_frame(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.columns)

    def _writer(
        self, df: DataFrame, layout: Transform | None = None
    ) -> DataFrameWriter:
        df = layout(df) if layout else df
        return (
            df.select(*self.columns)
            .write.format("parquet")
            .partitionBy(*self.partition_by)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def append(self, df: DataFrame) -> None:
        self.recover()
        # With the default attempt ID, the commit would also publish task output left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        self._writer(df).options(**attempt_options).save(self.path, mode="append")

    def overwrite_partitions(
        self, df: DataFrame, partitions: Iterable[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        self.recover()
        self._overwrite_partitions(df, partitions)

    def _overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        layout: Transform | None = None,
    ) -> None:
        stale_dirs = self._existing(partitions)
        if stale_dirs:
            stale_dirs -= set(map(self._folder_name, self.partitions_of(df)))
        self._writer(df, layout).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        for partition_dir in stale_dirs:
            empty_df = empty_frame(self.spark, self.columns).drop(*self.partition_by)
            empty_df.write.parquet(f"{self.path}/{partition_dir}", mode="overwrite")

    def adopt(self, staging_dir: str, partitions: Sequence[Partition]) -> None:
        """Replace ``partitions`` with those in ``staging_dir``, a hidden subdirectory with this table's layout.

        New partitions are moved into place. Only existing partitions require a copy, using Spark's overwrite mode.
        """
        self.recover()
        staged_table = StoredTable(
            self.spark, f"{self.path}/{staging_dir}", self.columns, self.partition_by
        )
        existing_partitions = []
        for partition, partition_dir in zip(
            partitions, map(self._folder_name, partitions)
        ):
            if self._folder.exists(partition_dir):
                existing_partitions.append(partition)
            elif self._folder.exists(f"{staging_dir}/{partition_dir}"):
                self._folder.rename(f"{staging_dir}/{partition_dir}", partition_dir)
        if existing_partitions:
            self._overwrite_partitions(
                staged_table.read(existing_partitions), existing_partitions
            )

    def rewrite(
        self,
        partitions: Sequence[Partition],
        transform: Transform,
        *,
        change_id: str | None = None,
        expected_rows: int | None = None,
        layout: Transform | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their current rows.

        The new rows are staged, and a manifest pointing to them is written before any existing file is removed. A
        failure before the manifest is written leaves the table unchanged; after that, the next writer completes the
        change.

        ``change_id`` is recorded for :meth:`has_applied`. With ``expected_rows``, the staged row count is validated
        before the overwrite, and the rewritten partitions are validated before the staged copy is deleted.
        ``layout`` arranges the rows for the final write.
        """
        if not self.partition_by:
            raise ValueError(
                "only a partitioned table can be rewritten from its own rows"
            )
        self.recover()
        if not partitions:
            return
        transformed_df = transform(self.read(partitions))
        scratch = ScratchFolder(self.spark, self.path)
        staged_table = self._safety_copy(scratch.name)
        try:
            staged_table.overwrite(transformed_df)
            if expected_rows is not None:
                check_row_count(
                    f"the new version of {self.path}",
                    staged_table.read().count(),
                    expected_rows,
                )
        except Exception:
            scratch.discard()
            raise
        manifest = {
            "id": change_id or scratch.name,
            "copy": scratch.name,
            "partitions": [list(p) for p in partitions],
        }
        scratch.write_text("note.json", json.dumps(manifest, default=str))
        self._folder.rename(f"{scratch.name}/note.json", _PENDING_CHANGE_PATH)
        self._overwrite_partitions(staged_table.read(), partitions, layout)
        if expected_rows is not None:
            check_row_count(self.path, self.read(partitions).count(), expected_rows)
        self._folder.rename(_PENDING_CHANGE_PATH, _applied_change_path(manifest["id"]))
        scratch.discard()

    def upsert(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace the existing rows that match ``keys_df`` with ``df``. This operation is idempotent.

        ``keys_df`` must contain unique keys and include the partition columns. A key with no new rows is deleted. If
        no existing row matches, the new rows are appended without a rewrite.
        """
        self.recover()
        if self.exists():
            partitions = self.partitions_of(keys_df)
            can_broadcast = fits_broadcast(keys_df)

            def join_with_keys(existing_df: DataFrame, how: str) -> DataFrame:
                return join_lookup(
                    existing_df, keys_df, keys_df.columns, how, small=can_broadcast
                )

            if not join_with_keys(self.read(partitions), "left_semi").isEmpty():
                new_df = df.select(*self.columns)
                self.rewrite(
                    partitions,
                    lambda existing_df: join_with_keys(
                        existing_df, "left_anti"
                    ).unionByName(new_df),
                )
                return
        self.append(df)

    def has_applied(self, change_id: str) -> bool:
        """Return whether the :meth:`rewrite` with this ID has been committed."""
        self.recover()
        return self._folder.exists(_applied_change_path(change_id))

    def recover(self) -> list[Partition]:
        """Complete a :meth:`rewrite` that was interrupted while replacing files, and return its partitions."""
        if not self._folder.exists(_PENDING_CHANGE_PATH):
            return []
        manifest = json.loads(self._folder.read_text(_PENDING_CHANGE_PATH))
        staged_table = self._safety_copy(manifest["copy"])
        if not staged_table.exists():
            raise FileNotFoundError(
                f"an interrupted change of {self.path} needs its safety copy {staged_table.path}"
            )
        self._overwrite_partitions(staged_table.read(), manifest["partitions"])
        self._folder.rename(_PENDING_CHANGE_PATH, _applied_change_path(manifest["id"]))
        log.warning(
            "finished an interrupted change of %s; %s is no longer needed",
            self.path,
            manifest["copy"],
        )
        return manifest["partitions"]

    def _safety_copy(self, scratch_name: str) -> "StoredTable":
        return StoredTable(self.spark, f"{self.path}/{scratch_name}/rows", self.columns)


def _applied_change_path(change_id: str) -> str:
    return f"_changes/applied/{change_id}.json"
