"""Tests for CLI queries against a lake and a database that are loaded once per module."""

from datetime import date

import pytest

from farelake.cli import main
from farelake.sources.database import Database
from tests.building import list_data_files, write_csv
from tests.comparing import multiset, collect_rows

TRIP_CSV_LINES = (
    "vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,pulocationid,dolocationid,tip_amount,total_amount",
    "1,2021-01-05 23:59:59,,1,2,3,10",
    "1,2021-01-05 10:00:00,,1,2,1,20",
    "1,2021-01-06 00:00:00,,2,1,7,40",
)


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory) -> list[list[str]]:
    base_dir = tmp_path_factory.mktemp("loaded")
    source_args = [
        "--source",
        write_csv(base_dir / "yellow_tripdata_2021-01.csv", *TRIP_CSV_LINES),
    ]
    zone_args = [
        "--zones",
        write_csv(base_dir / "zones.csv", "locationid,zone", "1,Harbour", "2,Hill"),
    ]
    lake_args = ["--lake", str(base_dir / "lake")]
    database_args = [
        "--url",
        Database.embedded(spark, str(base_dir / "db")).url,
        "--batch-size",
        "2",
        "--connections",
        "2",
    ]
    assert (
        main(
            [
                "backfill",
                "--service",
                "yellow",
                "--first",
                "2021-01",
                *source_args,
                *lake_args,
            ]
        )
        == 0
    )
    assert main(["land-zones", *zone_args, *lake_args]) == 0
    assert (
        main(
            [
                "load",
                *database_args,
                "--month",
                "2021-01",
                *source_args,
                *zone_args,
                "--quarantine",
                str(base_dir / "bad"),
            ]
        )
        == 0
    )
    return [["ask-lake", *lake_args], ["ask-database", *database_args]]


@pytest.mark.parametrize(
    ("request_", "answer"),
    [
        ("trips", [3]),
        ("trips --last-day 2021-01-05", [2]),
        (
            "destinations --zone HARBOUR --first-day 2021-01-05 --last-day 2021-01-05",
            [("Hill", 2)],
        ),
        ("largest-tips", [(date(2021, 1, 6), 7.0), (date(2021, 1, 5), 3.0)]),
        ("zone-pair-prices", [("Hill", "Harbour", 40.0), ("Harbour", "Hill", 15.0)]),
    ],
)
def test_lake_and_database_queries_match_and_leave_lake_files_unchanged(
    spark, stores, tmp_path, request_, answer
):
    files_before = list_data_files(stores[0][-1])
    for store_args in stores:
        output_path = str(tmp_path / store_args[0])
        assert (
            main(
                [
                    *store_args,
                    "--service",
                    "yellow",
                    "--question",
                    *request_.split(),
                    "--output",
                    output_path,
                ]
            )
            == 0
        )
        assert collect_rows(spark.read.parquet(output_path)) == multiset(*answer)
    assert list_data_files(stores[0][-1]) == files_before
