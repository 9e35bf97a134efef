"""Tests for landing CSV files in the lake. The malformed lines and error pages are synthetic test data."""

import os

import pytest

from farelake.feeds import FHV
from farelake.months import MonthRange
from farelake.plans.ingest.inspection import quarantine_files
from tests.building import write_csv
from tests.comparing import multiset, collect_rows

HEADER = "dispatching_base_num,pickup_datetime"
JANUARY = "2019-01-05 10:00:00"
FEBRUARY = "2019-02-05 10:00:00"
BOTH_MONTHS = MonthRange.parse("2019-01", "2019-02")


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "downloads"
    write_csv(
        source_dir / "fhv_tripdata_2019-01.csv", HEADER, f"A,{JANUARY}", "bad,line"
    )
    write_csv(source_dir / "fhv_tripdata_2019-02.csv", HEADER, f"B,{FEBRUARY}", "cut")
    return source_dir


def _read_landed_rows(lake):
    return collect_rows(lake.trips(FHV).read(), "source_month", "dispatching_base_num")


def test_quarantine_rerun_replaces_records_only_for_reprocessed_files(tmp_path, lake):
    file_name = "fhv_tripdata_2019-01.csv"
    for subdir in "abc":
        write_csv(tmp_path / "first" / subdir / file_name, HEADER, f"old {subdir}")
    write_csv(tmp_path / "second" / "a" / file_name, HEADER, "new a")
    write_csv(tmp_path / "second" / "b" / file_name, HEADER, f"mended,{JANUARY}")
    for run in ("first", "second"):
        quarantine_files(str(tmp_path / run), lake.quarantine)
    assert collect_rows(lake.quarantine.records(FHV).read(), "line_text") == multiset(
        "new a", "old c"
    )
