import logging
from dataclasses import replace

import pytest
from farelake.sources.database import MAX_LOAD_ATTEMPTS, Database
from farelake.sources.stored import RowCountMismatch
from tests.building import make_df
from tests.comparing import multiset, collect_rows

HEADER = "VendorID,meter_on,meter_off"
TIMES = "2021-01-05 10:00:00,2021-01-05 10:10:00"
# Dummy test credential; the embedded database accepts any password.
PASSWORD = "not-a-real-password"


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    embedded_db = Database.embedded(
        spark, str(tmp_path_factory.mktemp("database") / "trips")
    )
    return replace(embedded_db, user="app", password=PASSWORD, batch_size=7)


@pytest.mark.parametrize(
    "keys", [[None, -(2**62), 2**62, 5, 5, *range(30)], [None, None], []]
)
def test_partitioned_read_returns_each_row_exactly_once(spark, database, keys):
    database.replace_table(
        make_df(spark, {"k": "bigint"}, [[key] for key in keys]), "sliced"
    )
    for num_partitions in (1, 3, 50):
        df = database.read_table(spark, "sliced", "k", num_partitions)
        assert collect_rows(df) == multiset(*keys)
        assert df.rdd.getNumPartitions() <= database.max_connections


@pytest.mark.parametrize("failing_attempts", [1, 3])
def test_detects_duplicate_rows_from_task_retry(
    spark, database, monkeypatch, failing_attempts
):
    original_write, attempts = Database._write, []

    def write_with_task_retry(self, df, table, mode):
        original_write(self, df, table, mode)
        attempts.append(mode)
        if len(attempts) <= failing_attempts:
            original_write(self, df.filter("id = 0"), table, "append")

    monkeypatch.setattr(Database, "_write", write_with_task_retry)
    if failing_attempts < MAX_LOAD_ATTEMPTS:
        database.replace_table(spark.range(3), "retried")
        assert collect_rows(database.read_table(spark, "retried")) == multiset(0, 1, 2)
    else:
        with pytest.raises(RowCountMismatch):
            database.replace_table(spark.range(3), "retried")


def test_rejects_unsafe_identifiers_and_oversized_batches(spark, database):
    with pytest.raises(ValueError, match="plain SQL name"):
        database.read_table(spark, "trips; DROP TABLE trips")
    with pytest.raises(ValueError, match="batch_size"):
        replace(database, batch_size=100_001)


def test_postgres_url_excludes_credentials():
    assert (
        Database.postgres("host", 5432, "taxi", "loader", PASSWORD).url
        == "jdbc:postgresql://host:5432/taxi"
    )


def test_postgres_batch_rewriting_is_enabled_for_raw_jdbc_url():
    assert (
        Database("jdbc:postgresql://host/taxi")._options()["reWriteBatchedInserts"]
        == "true"
    )
