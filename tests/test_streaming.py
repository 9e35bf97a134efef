"""Tests for streaming jobs with out-of-order data, restarts and micro-batch replay."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from farelake.expected import get_expected_sql
from farelake.feeds import CAB_SERVICES, FHV, SERVICES, YELLOW
from farelake.sources.tables import read_zones, trip_columns, trips_path
from farelake.streaming import routing, sessions, totals
from farelake.streaming.batches import read_trip_stream
from farelake.streaming.ingest import ingest_arrivals, summarise_landed_files
from tests.building import (
    HIDDEN_AND_PLAIN_FOLDERS,
    list_data_files,
    trip,
    write_csv,
    write_parquet,
)
from tests.comparing import assert_matches_sql, multiset, collect_rows


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Return a runner that fails a job between writing and committing a batch, forcing a replay on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, write_then_fail)

    def run(start_job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_job().awaitTermination()

    return run


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def feed_in_two_batches(spark, tmp_path, odd_data, stopped_before_commit):
    """Return a runner that streams `odd_data` in two random halves, replays the second, then restarts with no new data."""

    def write_input_batch(batch_index: int) -> None:
        for service in SERVICES:
            trips = pq.read_table(trips_path(odd_data, service))
            shuffled_indices = random.Random(0).sample(
                range(trips.num_rows), trips.num_rows
            )
            (tmp_path / service.name).mkdir(exist_ok=True)
            pq.write_table(
                trips.take(shuffled_indices[batch_index::2]),
                tmp_path / service.name / f"{batch_index}.parquet",
            )

    def run(job) -> None:
        def start_job():
            return job(
                {
                    service: read_trip_stream(
                        spark, str(tmp_path / service.name), service
                    )
                    for service in SERVICES
                }
            )

        write_input_batch(0)
        start_job().awaitTermination()
        write_input_batch(1)
        stopped_before_commit(start_job)
        start_job().awaitTermination()
        start_job().awaitTermination()

    return run


def test_staged_trips(spark, odd_data, target, feed_in_two_batches):
    feed_in_two_batches(
        lambda streams: routing.stage_arrivals(
            spark, {service: streams[service] for service in CAB_SERVICES}, target
        )
    )
    actual_df = routing.staged_tables(spark, target).read().drop("batch_id")
    assert_matches_sql(
        actual_df, get_expected_sql(routing.stream_staged_trips), odd_data
    )


def test_deduplicated_trips(spark, odd_data, target, feed_in_two_batches):
    feed_in_two_batches(
        lambda streams: routing.deduplicate_arrivals(streams[FHV], target)
    )
    actual_df = routing.unique_fhv_table(spark, target).read().drop("pickup_month")
    assert_matches_sql(
        actual_df, get_expected_sql(routing.stream_dedupe_fhv_trips), odd_data
    )


def test_hourly_demand(spark, odd_data, target, feed_in_two_batches):
    feed_in_two_batches(
        lambda streams: totals.track_hourly_demand(streams[YELLOW], target)
    )
    actual_df = totals.demand_table(spark, target).read().drop("month")
    assert_matches_sql(
        actual_df, get_expected_sql(totals.stream_hourly_zone_demand), odd_data
    )
    processed_count = (
        sum(collect_rows(actual_df, "trips").elements())
        + totals.rejected_trips_table(spark, target).read().count()
    )
    assert processed_count == pq.read_metadata(trips_path(odd_data, YELLOW)).num_rows


def test_daily_tips(spark, odd_data, target, feed_in_two_batches):
    feed_in_two_batches(
        lambda streams: totals.track_daily_tips(streams[YELLOW], target)
    )
    actual_df = totals.tips_table(spark, target).read().drop("year")
    assert_matches_sql(
        actual_df, get_expected_sql(totals.stream_largest_tip_per_day), odd_data
    )


def test_zone_pair_prices(spark, odd_data, target, feed_in_two_batches):
    zones_df = read_zones(spark, odd_data)
    feed_in_two_batches(
        lambda streams: totals.track_zone_pair_prices(streams[YELLOW], zones_df, target)
    )
    actual_df = (
        totals.prices_table(spark, target).read().drop("priced", "revenue", "shard")
    )
    assert_matches_sql(
        actual_df, get_expected_sql(totals.stream_zone_pair_prices), odd_data
    )


def test_base_sessions(spark, odd_data, target, feed_in_two_batches):
    feed_in_two_batches(
        lambda streams: sessions.track_base_sessions(streams[FHV], target)
    )
    actual_df = (
        sessions.sessions_table(spark, target).read().select(*sessions.SESSION_COLUMNS)
    )
    assert_matches_sql(
        actual_df, get_expected_sql(sessions.stream_base_sessions), odd_data
    )


def test_late_arriving_pickup_merges_sessions_across_month_boundary(
    spark, tmp_path, target
):
    input_dir = tmp_path / "inbox"
    for batch_index, pickups in enumerate(
        [["2020-01-31 23:40", "2020-02-01 00:40"], [None], ["2020-02-01 00:10"]]
    ):
        rows = [trip(FHV, pickup, dispatching_base_num="B1") for pickup in pickups]
        write_parquet(input_dir / f"{batch_index}.parquet", trip_columns(FHV), rows)
        sessions.track_base_sessions(
            read_trip_stream(spark, str(input_dir), FHV), target
        ).awaitTermination()
    [session] = sessions.sessions_table(spark, target).read().collect()
    assert (
        session.trips,
        (session.last_pickup - session.first_pickup).total_seconds(),
    ) == (3, 3600)


def test_merge_sessions_prunes_unrelated_month_partitions(spark, target):
    def make_pickups_df(*days: int):
        return spark.createDataFrame(
            [("B1", day * 86_400) for day in days], "base string, second long"
        )

    table = sessions.sessions_table(spark, target)
    sessions.merge_sessions(table, make_pickups_df(10, 100, 200), 0)
    [unrelated_file] = list_data_files(table.location(["1970-04-01"] * 2))
    unrelated_file.write_bytes(b"corrupted on purpose, so that reading it would fail")
    sessions.merge_sessions(table, make_pickups_df(10, 200), 1)
    assert collect_rows(
        table.read([["1970-01-01"] * 2, ["1970-07-01"] * 2]), "trips"
    ) == multiset(2, 2)


def test_ingests_files_in_hidden_directories(tmp_path, lake):
    (input_dir := tmp_path / "inbox").mkdir()
    ingest_arrivals(str(input_dir), lake).awaitTermination()
    paths = [
        f"{folder}/yellow_tripdata_2019-01.csv" for folder in HIDDEN_AND_PLAIN_FOLDERS
    ]
    for path in paths:
        write_csv(input_dir / path, "tpep_pickup_datetime", "2019-01-01 00:00:00")
    ingest_arrivals(str(input_dir), lake).awaitTermination()
    assert collect_rows(summarise_landed_files(lake), "file_path", "trips") == multiset(
        *((path, 1) for path in paths)
    )
