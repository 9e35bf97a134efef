"""Tests for duplicate trip key detection: correctness against brute force, and row distribution across tasks."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelake.plans.quality.data_tests import find_duplicate_trip_keys
from tests.building import make_df
from tests.comparing import collect_rows

COLUMNS = {
    "service": "string",
    "vendorid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "file_month": "date",
    "store_and_fwd_flag": "string",
    "tip_amount": "double",
}


@pytest.mark.parametrize("keys_fit_broadcast", [True, False])
@pytest.mark.parametrize("rows_per_task", [20, 1_000])
def test_duplicate_counts_are_exact_for_hot_and_regular_keys(
    spark, request, keys_fit_broadcast, rows_per_task
):
    if not keys_fit_broadcast:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(6)
    pickup_times = [f"2021-01-05 10:00:{second:02}" for second in range(30)]
    keys = [
        (
            rng.choice(["yellow", "green"]),
            rng.choice([1, 2, None]),
            rng.choice(pickup_times),
        )
        for _ in range(300)
    ]
    keys += (
        [("yellow", None, None)] * 100
        + [("green", None, None)] * 20
        + [("green", 1, None)] * 21
    )
    non_key_values = (
        ["2021-01-01", "2021-02-01", None],
        ["N", "n", "", None],
        [0.0, -0.0, 1.5, None],
    )
    rows = [(*key, *map(rng.choice, non_key_values)) for key in keys] + [
        ("yellow", 4, pickup_times[0], None, None, None)
    ] * 50

    groups = defaultdict(list)
    for service, vendor_id, pickup, month, *record in rows:
        hash_input = f"{vendor_id or ''}-{pickup + '+00' if pickup else ''}"
        groups[service, hashlib.md5(hash_input.encode()).hexdigest()].append(
            (month, tuple(record))
        )
    expected = Counter(
        (
            *key,
            len(group),
            len({record for _, record in group}),
            len({month for month, _ in group if month}),
        )
        for key, group in groups.items()
        if len(group) > 1
    )
    assert (
        collect_rows(
            find_duplicate_trip_keys(make_df(spark, COLUMNS, rows), rows_per_task)
        )
        == expected
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("row_count", [2_000, 10_000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, row_count):
    trips_df = spark.range(row_count).selectExpr(
        "'yellow' AS service",
        "1L AS vendorid",
        "timestampadd(SECOND, id DIV 2, TIMESTAMP_NTZ '2021-01-05 00:00:00') AS pickup_datetime",
        "DATE '2021-01-01' AS file_month",
        "double(id) AS tip_amount",
    )
    duplicate_keys_df = find_duplicate_trip_keys(trips_df, rows_per_task=200)
    rows_by_task = Counter()
    for row in duplicate_keys_df.withColumn("task", F.spark_partition_id()).collect():
        rows_by_task[row.task] += row.distinct_rows
    assert rows_by_task.total() == row_count
    assert max(rows_by_task.values()) < 300
