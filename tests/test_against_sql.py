"""Compare each built-in query that has reference SQL with the result of running that SQL on DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from farelake.expected import get_expected_sql
from farelake.ready_made import discover_queries
from tests.comparing import assert_matches_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if get_expected_sql(query)
}


@pytest.fixture(scope="module", params=["tiny_data", "odd_data"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_expected_sql(QUERIES[name]), data_dir
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, name)
            for name in dict.fromkeys(params["name"] for params in selected_params)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    ("name", "cast", "sql_type"),
    [
        ("trip_codes", "cast_integer", "bigint"),
        ("trip_times", "cast_timestamp", "timestamp_ntz"),
    ],
)
def test_text_extracts_depend_on_cast_macros(
    spark, odd_data, monkeypatch, name, cast, sql_type
):
    monkeypatch.setattr(
        f"farelake.functions.macros.{cast}", lambda value: f"CAST(NULL AS {sql_type})"
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(
            QUERIES[name](spark, odd_data), get_expected_sql(QUERIES[name]), odd_data
        )


@pytest.mark.parametrize(
    "name", ["borough_revenue_rollup", "staging_data_tests", "daily_volume_trend"]
)
def test_reports_return_fixed_rows_on_empty_input(spark, no_data, name):
    assert_matches_sql(
        QUERIES[name](spark, no_data), get_expected_sql(QUERIES[name]), no_data
    )
