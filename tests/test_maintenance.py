from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farelake.expected import get_expected_sql
from farelake.feeds import GREEN, YELLOW
from farelake.plans.maintenance import reissues, repair, zone_dimension
from farelake.plans.maintenance.daily_revenue import DailyRevenue
from farelake.sources.stored import StoredTable
from farelake.sources.tables import (
    REISSUE_COLUMNS,
    read_reissues,
    read_trips,
    read_zone_snapshots,
    trip_columns,
)
from tests.building import list_data_files, make_df, trip, write_parquet
from tests.comparing import assert_matches_sql, multiset, collect_rows


@pytest.mark.parametrize(
    ("apply", "all_at_once"),
    [
        (reissues.replace_months, reissues.replace_reissued_months),
        (reissues.merge_issues, reissues.upsert_reissued_trips),
    ],
)
def test_incremental_reissues_handle_late_and_duplicate_batches(
    spark, tmp_path, odd_data, apply, all_at_once
):
    table = reissues.create_trips_table(
        read_trips(spark, odd_data, YELLOW), str(tmp_path / "trips")
    )
    unaffected_files = list_data_files(table.location(["2021-01-01"]))
    for month in (6, 1, 7, 6):
        apply(
            table, read_reissues(spark, odd_data).filter(F.month("issued_at") == month)
        )
    assert_matches_sql(table.read(), get_expected_sql(all_at_once), odd_data)
    assert list_data_files(table.location(["2021-01-01"])) == unaffected_files


def test_reissue_updates_revenue_only_for_affected_days(spark, tmp_path):
    def make_paid_trip(day, file_month, tip, issued_at=None):
        return trip(
            YELLOW,
            day,
            file_month=file_month,
            tip_amount=tip,
            total_amount=10.0,
            issued_at=issued_at,
        )

    revenue = DailyRevenue(spark, str(tmp_path))
    original_trips = [
        make_paid_trip("2020-01-31", "2020-01-01", 1.0),
        make_paid_trip("2020-01-31", "2020-02-01", 9.0),
        make_paid_trip("2020-02-10", "2020-02-01", 2.0),
        make_paid_trip("2020-05-05", "2020-05-01", 3.0),
    ]
    revenue.build(make_df(spark, trip_columns(YELLOW), original_trips))
    may_files = list_data_files(revenue.summary.location(["2020-05-01"]))
    newer_reissue = [make_paid_trip(None, "2020-02-01", None, "2020-09-01")]
    older_reissue = [make_paid_trip("2020-02-11", "2020-02-01", 5.0, "2020-08-01")]

    for reissue in (newer_reissue, newer_reissue, older_reissue):
        revenue.apply_issues(make_df(spark, REISSUE_COLUMNS, reissue))
        assert collect_rows(revenue.read()) == multiset(
            (date(2020, 1, 31), 1, Decimal(10), 1.0),
            (date(2020, 5, 5), 1, Decimal(10), 3.0),
            (None, 1, Decimal(10), None),
        )
    assert list_data_files(revenue.summary.location(["2020-05-01"])) == may_files


def test_incremental_zone_history_merge_is_idempotent_and_matches_full_build(
    spark, tmp_path, odd_data
):
    history = zone_dimension.history_table(spark, str(tmp_path))
    snapshots = read_zone_snapshots(spark, odd_data)
    for condition in (
        "<= '2019-03-10'",
        "= '2019-04-01'",
        "= '2019-04-01'",
        "> '2019-01-01'",
        "= '2019-03-10'",
    ):
        zone_dimension.merge_snapshots(
            history, snapshots.filter(f"snapshot_date {condition}")
        )
    assert_matches_sql(
        history.read().drop("last_seen"),
        get_expected_sql(zone_dimension.zone_history),
        odd_data,
    )


def test_compaction_rewrites_only_fragmented_months(spark, tmp_path, odd_data):
    trips = read_trips(spark, odd_data, GREEN)
    table = StoredTable(spark, str(tmp_path), trip_columns(GREEN), ["file_month"])
    for batch in (
        trips,
        trips.filter("file_month < '2021-01-01'"),
        trips.filter("file_month < '2020-01-01'"),
    ):
        table.append(batch)
    rows_before = collect_rows(table.read())
    unaffected_files = list_data_files(table.location(["2021-01-01"]))

    report = repair.compact_trips(table).orderBy("file_month").collect()

    assert [(month.files_before, month.files_after) for month in report] == [
        (3, 1),
        (3, 1),
        (2, 1),
        (1, 1),
    ]
    assert sum(month.trips for month in report) == rows_before.total()
    assert collect_rows(table.read()) == rows_before
    assert list_data_files(table.location(["2021-01-01"])) == unaffected_files


def test_compaction_splits_partition_exceeding_target_file_size(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "table"), {"noise": "bigint", "part": "int"}, ["part"]
    )
    df = spark.range(60_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS noise", "if(id < 10, NULL, 1) AS part"
    )
    df.write.parquet(table.path, partitionBy="part")
    assert collect_rows(repair.compact(table, target_bytes=200_000)) == multiset(
        (1, 12, 3), (None, 1, 1)
    )
    assert all(path.stat().st_size < 300_000 for path in list_data_files(table.path))
    assert table.read().distinct().count() == 60_000


def test_drifted_partitions_are_rewritten_to_declared_schema(spark, tmp_path):
    declared_schema = {"passengers": "bigint", "fee": "double"}
    table = StoredTable(
        spark, str(tmp_path), {**declared_schema, "month": "int"}, ["month"]
    )
    partitions = {
        1: (declared_schema, (1, 0.5)),
        2: ({"fee": "string", "Passengers": "double"}, (None, 2.0)),
        3: ({"passengers": "int"}, (3,)),
    }
    for month, (schema, row) in partitions.items():
        write_parquet(
            Path(table.location([month]), "part-0.parquet"), schema, [row, row]
        )

    repair.unify_types(table)

    merged_df = spark.read.parquet(table.path, mergeSchema=True)
    assert collect_rows(merged_df) == {(1, 0.5, 1): 2, (2, None, 2): 2, (3, None, 3): 2}
    assert Path(table.location([1]), "part-0.parquet").exists()
