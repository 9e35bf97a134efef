"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from farelake.plans.reports import timing
from farelake.plans.reports.extracts import fhv_trips_with_zones, trips_from_zone
from farelake.plans.warehouse.staging import stage_yellow_tripdata
from tests.comparing import get_physical_plan


@pytest.mark.parametrize("query", [trips_from_zone])
def test_zone_id_filter_is_pushed_down_to_trip_scan(spark, tiny_data, query):
    assert re.search(
        r"PushedFilters: .*In\(pulocationid", get_physical_plan(query(spark, tiny_data))
    )


def test_staging_views_allow_predicate_pushdown_without_shuffle(spark, tiny_data):
    plan = get_physical_plan(
        stage_yellow_tripdata(spark, tiny_data).where("pickup_locationid = 7")
    )
    assert "EqualTo(pulocationid,7)" in plan
    assert "Exchange" not in plan


def test_zone_lookup_uses_broadcast_join_without_shuffle(spark, tiny_data):
    plan = get_physical_plan(fhv_trips_with_zones(spark, tiny_data))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        timing.wait_for_next_pickup,
        timing.peak_concurrent_trips,
        timing.route_travel_times,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, tiny_data, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        get_physical_plan(query(spark, tiny_data)),
    )
