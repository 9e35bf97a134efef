"""Tests for the skew-safe operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.operators.combine import combine_single_rows
from farelake.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    fits_broadcast,
    join_null_safe,
    join_skewed,
)
from farelake.operators.numbering import number_rows
from farelake.operators.quantiles import (
    MEDIAN_RANK,
    interpolated_percentiles,
    nearest_rank,
    values_at_ranks,
)
from farelake.operators.timelines import (
    aggregate_to_spans,
    compute_daily_peak_concurrency,
    sessionize,
    compute_time_to_next_event,
)
from tests.building import make_df
from tests.comparing import multiset, collect_rows

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_null_safe_join(spark, how):
    rng = random.Random(1)
    keys = [1] * 100 + [None] * 50 + [2] * 40 + [rng.randrange(30) for _ in range(60)]
    facts_df = make_df(
        spark, {"key": "int", "n": "int"}, [(key, n % 3) for n, key in enumerate(keys)]
    )
    lookup_df = make_df(
        spark,
        {"key": "int", "name": "string"},
        [(key, f"#{key}") for key in [None, *range(1, 40, 2)]],
    )
    expected = collect_rows(join_null_safe(facts_df, lookup_df, ["key"], how))
    assert (
        collect_rows(join_skewed(facts_df, lookup_df, ["key"], how, hot_keys=3))
        == expected
    )


def test_fits_broadcast_checks_size_in_bytes(spark, set_conf):
    set_conf(BROADCAST_LIMIT_CONF_KEY, 1000)
    assert fits_broadcast(make_df(spark, {"name": "string"}, [["short"]]))
    assert not fits_broadcast(make_df(spark, {"name": "string"}, [["long" * 300]]))


def test_rows_are_numbered_across_blocks_without_gaps(spark):
    rng = random.Random(2)
    rows = [
        (group, line // 7, line)
        for group in ("a", None)
        for line in rng.sample(range(200), 60)
    ]
    lines_df = make_df(spark, {"g": "string", "block": "int", "line": "int"}, rows)
    numbered_df = number_rows(lines_df, "n", ["g"], ["block"], "line")
    expected = [
        (
            group,
            line,
            sum(
                other_group == group and other_line < line
                for other_group, _, other_line in rows
            ),
        )
        for group, _, line in rows
    ]
    assert collect_rows(numbered_df, "g", "line", "n") == Counter(expected)


def test_order_statistics_are_exact_for_skewed_and_small_groups(spark):
    rng = random.Random(3)
    groups = {
        "hot": [
            rng.choice([7.0, rng.lognormvariate(2, 3), -rng.random(), 0.0])
            for _ in range(3000)
        ],
        "single": [4.0],
        None: [-1e300, 1e-300, 2.0, 1e300],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    values_df = make_df(spark, {"g": "string", "v": "double"}, rows)

    ranks = {"low": "1", "median": MEDIAN_RANK, "p90": nearest_rank(9, 10), "high": "n"}
    for group, n, *actual in values_at_ranks(values_df, ["g"], "v", ranks).collect():
        sorted_values = sorted(groups[group])
        assert n == len(sorted_values)
        assert actual == [
            sorted_values[rank - 1]
            for rank in (1, math.ceil(n / 2), math.ceil(9 * n / 10), n)
        ]

    percentiles = interpolated_percentiles(
        values_df, ["g"], "v", {"p50": 50, "p99": 99}
    ).collect()
    assert len(percentiles) == len(groups)
    for group, _, *actual in percentiles:
        assert actual == pytest.approx(np.percentile(groups[group], [50, 99]))


def test_values_at_ranks_treats_weights_as_frequencies(spark):
    weighted_df = make_df(
        spark,
        {"g": "int", "v": "bigint", "w": "int"},
        [(1, 10, 1), (1, 20, 1), (1, 3_000_000, 3)],
    )
    assert collect_rows(
        values_at_ranks(weighted_df, ["g"], "v", {"median": MEDIAN_RANK}, weight="w")
    ) == multiset((1, 5, 3_000_000))


def test_daily_peak_concurrency_includes_intervals_from_previous_day(spark):
    rng = random.Random(4)
    starts = [rng.randrange(-8, 24) * SECONDS_PER_DAY // 8 for _ in range(150)]
    intervals = [
        (
            rng.choice("ab"),
            start,
            start
            + rng.choice(
                [1, SECONDS_PER_DAY // 8, SECONDS_PER_DAY // 2, SECONDS_PER_DAY]
            ),
        )
        for start in starts
    ]
    daily_peaks = {}
    for key, second, _ in intervals:
        concurrency = sum(
            other_key == key and start <= second < end
            for other_key, start, end in intervals
        )
        daily_peaks[key, second // SECONDS_PER_DAY] = max(
            daily_peaks.get((key, second // SECONDS_PER_DAY), ()),
            (concurrency, -second),
        )
    peaks_df = compute_daily_peak_concurrency(
        make_df(spark, {"k": "string", "s": "bigint", "e": "bigint"}, intervals),
        "k",
        "s",
        "e",
    )
    expected = Counter(
        (key, peak, -negated_second)
        for (key, _), (peak, negated_second) in daily_peaks.items()
    )
    assert collect_rows(peaks_df, "k", "peak", "second") == expected


def test_time_to_next_event_finds_strictly_later_event_across_empty_days(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.randrange(3),
            rng.choice([-1, 0, 9, 400]) * SECONDS_PER_DAY + rng.randrange(-4, 4),
        )
        for _ in range(150)
    ]
    arrivals = [*rows[:120], (7, 0)]
    events = rows[110:]
    schema = {"k": "int", "second": "bigint"}
    wait_times_df = compute_time_to_next_event(
        make_df(spark, schema, arrivals), make_df(spark, schema, events), "k", "second"
    )
    expected = Counter(
        (
            key,
            second,
            count,
            min(
                (
                    event_time - second
                    for event_key, event_time in events
                    if event_key == key and event_time > second
                ),
                default=None,
            ),
        )
        for (key, second), count in Counter(arrivals).items()
    )
    assert collect_rows(wait_times_df) == expected


def test_sessionize_splits_only_when_inactivity_exceeds_gap(spark):
    seconds = [-5, 0, 0, 10, 21, 29, 39, 100]
    events_df = make_df(
        spark,
        {"k": "int", "s": "bigint"},
        [(1, second) for second in seconds] + [(2, 15)],
    )
    event_counts = defaultdict(int)
    for span in sessionize(
        aggregate_to_spans(events_df, "k", "s", 10), "k", 10
    ).collect():
        event_counts[span.k, span.session] += span.points
    assert event_counts == {(1, 0): 4, (1, 1): 3, (1, 2): 1, (2, 0): 1}


def test_combine_single_rows_fills_nulls_for_empty_input(spark):
    assert collect_rows(
        combine_single_rows(
            make_df(spark, {"a": "int"}, [[1]]), make_df(spark, {"b": "string"}, [])
        )
    ) == multiset((1, None))
