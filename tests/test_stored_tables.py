"""Tests for StoredTable writes and crash recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farelake.sources.stored import RowCountMismatch, StoredTable, empty_frame
from tests.building import list_data_files, make_df, write_parquet
from tests.comparing import multiset, collect_rows

COLUMNS = {"key": "string", "n": "int", "part": "int"}
ROWS = [("a", 1, 1), ("b", 2, 1), ("c", 3, 2), (None, 4, None)]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "table"), COLUMNS, ["part"])
    stored_table.overwrite(make_df(spark, COLUMNS, ROWS))
    return stored_table


def _add_ten(stored):
    return stored.withColumn("n", F.col("n") + 10)


def test_unwritten_table_is_empty(spark, tmp_path):
    unwritten_table = StoredTable(spark, str(tmp_path / "none"), COLUMNS, ["part"])
    assert unwritten_table.read().dtypes == list(COLUMNS.items())
    assert unwritten_table.read().isEmpty()
    assert unwritten_table.partitions() == []


def test_overwrite_partitions_replaces_only_specified_partitions(spark, table):
    untouched_files = list_data_files(table.location([2]))
    table.overwrite_partitions(make_df(spark, COLUMNS, [("z", 9, 1)]), [[1], [None]])
    assert collect_rows(table.read()) == multiset(("z", 9, 1), ("c", 3, 2))
    assert list_data_files(table.location([2])) == untouched_files


def test_overwrite_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, table, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(make_df(spark, COLUMNS, [("z", 9, 7)]))
    assert collect_rows(table.read()) == multiset(("z", 9, 7))


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, table):
    orphaned_file = Path(
        table.path,
        "_temporary",
        "0",
        "task_202101010000_0001_m_000000",
        "part=2",
        "part-0.parquet",
    )
    write_parquet(orphaned_file, {"key": "string", "n": "int"}, [("z", 9)])
    table.append(make_df(spark, COLUMNS, [("z", 9, 2)]))
    assert collect_rows(table.read()) == multiset(*ROWS, ("z", 9, 2))


def test_upsert_updates_inserts_and_deletes_idempotently(spark, table):
    updates_df = make_df(spark, COLUMNS, [("a", 5, 1), ("d", 6, 3)])
    keys_df = make_df(
        spark, {"key": "string", "part": "int"}, [("a", 1), ("d", 3), (None, None)]
    )
    for _ in range(2):
        table.upsert(updates_df, keys_df)
        assert collect_rows(table.read()) == multiset(
            ("a", 5, 1), ("b", 2, 1), ("c", 3, 2), ("d", 6, 3)
        )
    assert not list(Path(table.path).glob("_scratch*"))


def test_next_writer_recovers_rewrite_interrupted_after_deleting_old_files(
    spark, table, monkeypatch
):
    def truncate_partition_and_crash(*_):
        empty_frame(spark, COLUMNS).drop("part").write.parquet(
            table.location([1]), mode="overwrite"
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "_overwrite_partitions", truncate_partition_and_crash)
        table.rewrite([[1], [None]], _add_ten, change_id="raise")
    assert table.read().count() == 2

    reopened_table = StoredTable(spark, table.path, COLUMNS, ["part"])
    assert reopened_table.has_applied("raise")
    assert collect_rows(reopened_table.read(), "n") == multiset(11, 12, 3, 14)


def test_rewrite_with_row_count_mismatch_leaves_table_unchanged(table):
    files_before = list_data_files(table.path)
    with pytest.raises(RowCountMismatch):
        table.rewrite(
            [[1]],
            lambda stored: stored.filter("n = 1"),
            change_id="lossy",
            expected_rows=2,
        )
    assert list_data_files(table.path) == files_before
    assert not table.has_applied("lossy")
