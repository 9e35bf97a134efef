"""Tests for reading CSV files from disk. The malformed lines are synthetic test data."""

import csv
import gzip
import re
from collections import Counter
from datetime import datetime

import pytest

from farelake.feeds import FHV, GREEN, YELLOW
from farelake.months import MonthRange
from farelake.plans.ingest.scans import scan_green_files_inferred, scan_months
from farelake.sources.downloads import (
    LINE_COLUMNS,
    with_split_positions,
    open_downloads,
    summarise_splits,
)
from farelake.sources.inference import read_inferred
from farelake.sources.intake import Intake
from tests.building import write_csv, write_parquet
from tests.comparing import multiset, get_physical_plan, collect_rows
from tests.odd_data import generate_edge_case_csv_files

HEADER = "dispatching_base_num,pickup_datetime,pulocationid"
TIME = "2019-01-05 10:00:00"


def test_directory_and_archive_sources_return_same_records(spark, tmp_path):
    files = generate_edge_case_csv_files()
    for path, lines in files.items():
        write_csv(tmp_path / "downloads" / path.replace("é", "e"), *lines)
    lines = [
        (path.replace("é", "e"), n, text)
        for path, texts in files.items()
        for n, text in enumerate(texts)
    ]
    sources = [
        str(tmp_path / "downloads"),
        write_parquet(tmp_path / "lines.parquet", LINE_COLUMNS, lines),
    ]
    directory_rows, archive_rows = (
        collect_rows(
            Intake.of_trips(spark, source, YELLOW).records,
            *LINE_COLUMNS,
            "reason",
            *YELLOW.columns,
        )
        for source in sources
    )
    assert directory_rows == archive_rows
    assert directory_rows.total() > 100


@pytest.mark.parametrize("broadcast", [True, False])
def test_line_numbers_and_headers_are_preserved_across_splits(
    spark, tmp_path, set_conf, request, broadcast
):
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    if not broadcast:
        request.getfixturevalue("nothing_fits_broadcast")
    for name in "ab":
        write_csv(
            tmp_path / f"{name}.csv",
            name,
            *[f"{name}{n}" if n % 7 else "" for n in range(1, 400)],
        )
    downloads = open_downloads(spark, str(tmp_path))
    records = downloads.records(downloads.files).selectExpr(
        "file_path", "header[0]", "line_no", "line_text"
    )
    assert collect_rows(records) == Counter(
        (f"{f}.csv", f, n, f"{f}{n}") for f in "ab" for n in range(1, 400) if n % 7
    )


def test_line_numbers_are_preserved_when_split_size_changes_between_passes(
    spark, tmp_path, set_conf
):
    downloads = open_downloads(
        spark, write_csv(tmp_path / "a.csv", "n", *map(str, range(200)))
    )
    records = downloads.records(downloads.files)
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    assert collect_rows(records, "line_no", "line_text") == Counter(
        (n + 1, str(n)) for n in range(200)
    )


def test_scan_handles_special_path_characters_crlf_and_spark_part_files(
    spark, tmp_path
):
    write_csv(
        tmp_path / "a b+c%[1]" / "fhv_tripdata_2019-01.csv",
        f"\ufeff{HEADER}\r",
        f"B1,{TIME},1\r",
    )
    export_dir = tmp_path / "deep" / "er" / "fhv_tripdata_2019-02.csv"
    write_csv(export_dir / "part-00000.csv", HEADER, f"B2,{TIME},2")
    (export_dir / "part-00001.csv.gz").write_bytes(
        gzip.compress(f"pulocationid,pickup_datetime\n3,{TIME}".encode())
    )
    records = scan_months(spark, str(tmp_path), FHV)
    assert collect_rows(
        records, "file_path", "period", "dispatching_base_num", "pulocationid"
    ) == multiset(
        ("a b+c%[1]/fhv_tripdata_2019-01.csv", "2019-01", "B1", 1),
        ("deep/er/fhv_tripdata_2019-02.csv/part-00000.csv", "2019-02", "B2", 2),
        ("deep/er/fhv_tripdata_2019-02.csv/part-00001.csv.gz", "2019-02", None, 3),
    )


def test_scan_raises_on_missing_month_file(spark, tmp_path):
    write_csv(tmp_path / "fhv_tripdata_2019-01.csv", HEADER, f"B1,{TIME},1")
    with pytest.raises(FileNotFoundError, match="2019-02"):
        scan_months(spark, str(tmp_path), FHV, MonthRange.parse("2019-01", "2019-02"))


def test_inferred_schema_is_compatible_with_all_files(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        "ID,fare.total,at,none",
        f"3000000000,1,{TIME},NA",
        "cut short",
    )
    write_csv(tmp_path / "b.csv", "id,fare.total,at,none,reason", "2,1.5,,,late")
    records = read_inferred(open_downloads(spark, str(tmp_path)))
    assert dict(records.dtypes) == {
        "id": "bigint",
        "fare.total": "double",
        "at": "timestamp_ntz",
        "none": "string",
        "reason": "string",
    }
    assert collect_rows(records) == multiset(
        (3_000_000_000, 1.0, datetime(2019, 1, 5, 10), None, None),
        (2, 1.5, None, None, "late"),
    )


def test_schema_inference_skips_and_logs_repeated_headers_and_malformed_lines(
    spark, tmp_path, caplog
):
    write_csv(
        tmp_path / "a.csv",
        "n,note",
        *[f"{n},{n}" for n in range(40)],
        "n,note",
        "4x,y",
        "cut",
    )
    write_csv(tmp_path / "b.csv", "note", *["text"] * 20, "note")
    records = read_inferred(open_downloads(spark, str(tmp_path)))
    assert (records.dtypes, records.count()) == (
        [("n", "bigint"), ("note", "string")],
        60,
    )
    rejected_counts = re.findall(r"(\d+) lines left out as (\w+)", caplog.text)
    assert rejected_counts == [
        ("1", "bad_number"),
        ("1", "field_count"),
        ("2", "repeated_header"),
    ]


def test_inferred_scan_detects_green_column_types(spark, small_data, caplog):
    records = scan_green_files_inferred(spark, small_data)
    dtypes = dict(records.dtypes)
    assert [dtypes[name] for name in (GREEN.pickup, GREEN.dropoff)] == [
        "timestamp_ntz"
    ] * 2
    assert {dtypes[name] for name in ("fare_amount", "tip_amount", "total_amount")} == {
        "double"
    }
    assert records.filter("lower(store_and_fwd_flag) = 'store_and_fwd_flag'").isEmpty()
    assert "lines left out as repeated_header" in caplog.text


def test_inferred_scan_returns_or_reports_every_green_record(spark, odd_data, caplog):
    path_pattern = re.compile(r".*/green_tripdata_\d{4}-(0\d|1[012])\.csv")
    files = [
        lines
        for path, lines in generate_edge_case_csv_files().items()
        if path_pattern.fullmatch(path)
    ]
    records = scan_green_files_inferred(spark, odd_data)
    assert set(records.columns) == {
        column.lower() for lines in files for column in next(csv.reader(lines))
    }
    rejected_count = sum(map(int, re.findall(r"(\d+) lines left out", caplog.text)))
    assert records.count() + rejected_count == sum(
        bool(line.strip(" ")) for lines in files for line in lines[1:]
    )


def test_scan_logs_malformed_line_count(spark, tmp_path, caplog):
    scan_months(
        spark,
        write_csv(
            tmp_path / "fhv_tripdata_2019-01.csv", HEADER, f"B1,{TIME},1", "cut", "cut"
        ),
        FHV,
    )
    assert "fhv: 2 lines left out as field_count" in caplog.text


def test_split_summary_counts_lines_and_extracts_headers_without_sorting(
    spark, tmp_path
):
    splits = summarise_splits(
        with_split_positions(spark.read.text(write_csv(tmp_path / "a.csv", "z", "a")))
    )
    assert "Sort" not in get_physical_plan(splits)
    assert collect_rows(splits, "_lines", "first_line") == multiset((2, "z"))
