from datetime import date, datetime

import pytest

from farelake.feeds import YELLOW
from farelake.plans.maintenance.month_refresh import build_from_lake, refresh_month
from farelake.sources.lake import typed_trips_table
from farelake.sources.stored import StoredTable
from tests.building import make_df, trip
from tests.comparing import multiset, collect_rows

# This local time does not exist in the session time zone because it falls in the DST gap.
ISSUED_AT = datetime(2021, 3, 14, 2, 30)


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_trips(month: str, *pickups: str | None) -> list[dict]:
        return [
            trip(YELLOW, pickup, file_month=f"2021-{month}-01") for pickup in pickups
        ]

    def list_unaffected_files() -> set[str]:
        return {uri for uri in spark.table(table).inputFiles() if "2021-01-05" in uri}

    lake = typed_trips_table(spark, str(tmp_path), YELLOW)
    table = f"{warehouse}.trips"
    lake.overwrite(
        make_df(
            spark,
            lake.columns,
            make_trips("01", "2021-01-05", "2021-01-31")
            + make_trips("02", "2021-02-02", None),
        )
    )
    build_from_lake(YELLOW, lake, table)
    files_before = list_unaffected_files()
    lake.overwrite_partitions(
        make_df(spark, lake.columns, make_trips("02", "2021-01-31", "2021-02-03"))
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "_overwrite_partitions", lambda *_: 1 / 0)
        refresh_month(YELLOW, date(2021, 2, 1), lake, table, ISSUED_AT)
    refresh_month(YELLOW, date(2021, 2, 1), lake, table, ISSUED_AT)

    assert collect_rows(
        spark.table(table).selectExpr(
            "string(pickup_date)", "month(file_month)", "day_refreshed_at"
        )
    ) == multiset(
        ("2021-01-05", 1, None),
        ("2021-01-31", 1, ISSUED_AT),
        ("2021-01-31", 2, ISSUED_AT),
        ("2021-02-03", 2, ISSUED_AT),
    )
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3
    assert list_unaffected_files() == files_before

    lake.overwrite_partitions(make_df(spark, lake.columns, make_trips("02", None)))
    refresh_month(YELLOW, date(2021, 2, 1), lake, table, ISSUED_AT)
    assert collect_rows(
        spark.table(table).filter("pickup_date IS NULL"), "file_month"
    ) == multiset(date(2021, 2, 1))
