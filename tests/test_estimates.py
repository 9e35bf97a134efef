"""Tests comparing the approximate reports with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from farelake.plans.reports import estimates
from tests.comparing import run_sql


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = _rows(
        """SELECT period, count(*), count(DISTINCT dispatching_base_num),
                  count(DISTINCT dispatching_base_num || '|' || pulocationid || '|' || dolocationid)
           FROM (SELECT *, unnest([strftime(file_month, '%Y-%m'), strftime(file_month, '%Y'), 'all']) AS period
                 FROM fhv_trips)
           GROUP BY period ORDER BY period""",
        data_dir,
    )
    actual = sorted(estimates.approx_distinct_bases(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    ]


def test_sketch_size_is_bounded_and_months_can_be_overwritten(spark, tmp_path):
    sketches = estimates.sketch_table(spark, str(tmp_path))
    for month, base_expr in (
        ("01", "string(id)"),
        ("02", "string(id)"),
        ("02", "''"),
        ("03", "string(NULL)"),
    ):
        trips = spark.range(200_000).selectExpr(
            f"DATE '2020-{month}-01' AS file_month",
            f"{base_expr} AS dispatching_base_num",
            "1 AS pulocationid",
            "2 AS dolocationid",
        )
        estimates.store_base_sketches(trips, sketches)
    counts = {
        row.period: row.bases
        for row in estimates.estimate_bases(sketches.read()).collect()
    }
    assert (counts["2020-02"], counts["2020-03"], counts["all"]) == (
        1,
        0,
        pytest.approx(200_001, rel=0.03),
    )
    assert max(len(row.bases) for row in sketches.read().collect()) < 20_000


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = _rows(
        """SELECT service, pulocationid, list(total_amount ORDER BY total_amount)
           FROM (SELECT 'yellow' AS service, * FROM yellow_trips UNION ALL BY NAME
                 SELECT 'green' AS service, * FROM green_trips)
           WHERE total_amount IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for service, zone, amounts in groups:
        row, n = actual[service, zone], len(amounts)
        assert row.trips == n
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * n + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance


def test_frequent_routes_respect_support_thresholds(spark, data_dir):
    routes = _rows(
        """SELECT pulocationid, dolocationid, count(*)
           FROM (FROM yellow_trips UNION ALL BY NAME FROM green_trips UNION ALL BY NAME FROM fhv_trips)
           WHERE pulocationid + dolocationid IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    total_trips = sum(trip_count for _, _, trip_count in routes)
    actual = set(map(tuple, estimates.frequent_routes(spark, data_dir).collect()))
    assert {
        (*route, total_trips) for route in routes if route[2] >= 0.002 * total_trips
    } <= actual
    assert actual <= {
        (*route, total_trips) for route in routes if route[2] >= 0.001 * total_trips
    }
