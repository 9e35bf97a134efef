"""Tests for the models on held-out months, edge-case rows and empty training sets."""

import sys
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelake.feeds import CAB_SERVICES, YELLOW
from farelake.plans.models import anomalies, duration, forecast, payments, rhythm
from farelake.sources.tables import read_services, read_zones, trips_path
from tests.building import make_df, trip, write_data_folder
from tests.comparing import collect_rows


@pytest.fixture(scope="module")
def yellow(small_data) -> pd.DataFrame:
    return pd.read_parquet(trips_path(small_data, YELLOW))


@pytest.fixture(scope="module")
def learned(yellow) -> pd.DataFrame:
    return yellow[yellow.file_month < date(2021, 1, 1)]


def _mean_absolute_error(actual: pd.Series, predicted) -> float:
    return (actual - predicted).abs().mean(skipna=False)


def test_tip_model_beats_mean_baseline(spark, small_data, yellow, learned):
    eligible_filter = "payment_type == 1 and fare_amount > 0 and tip_amount >= 0"
    scored = payments.predict_tip(spark, small_data).toPandas()
    assert len(scored) == len(yellow.query(eligible_filter)) - len(
        learned.query(eligible_filter)
    )
    baseline_mae = _mean_absolute_error(
        scored.tip_amount, learned.query(eligible_filter).tip_amount.mean()
    )
    assert (
        _mean_absolute_error(scored.tip_amount, scored.predicted_tip)
        <= 0.8 * baseline_mae
    )


def test_payment_type_imputation_beats_majority_class_baseline(
    spark, small_data, yellow, learned
):
    scored = payments.impute_payment_type(spark, small_data).toPandas()
    labeled = scored.dropna(subset="payment_type")
    assert len(scored) - len(labeled) == yellow.payment_type.isna().sum()
    baseline_error_rate = (
        labeled.payment_type != learned.payment_type.mode()[0]
    ).mean()
    assert (
        labeled.payment_type != labeled.predicted_type
    ).mean() <= 0.5 * baseline_error_rate


def test_predictions_have_no_target_leakage(spark, odd_data):
    trips = read_services(spark, odd_data, [YELLOW])
    tip_model = payments.TipModel.fit(trips.where("tip_amount >= 0"))
    cash_model = payments.CashModel.fit(trips)
    unlabeled = trips.drop("tip_amount", "total_amount")
    assert collect_rows(tip_model.predict(unlabeled), "predicted_tip") == collect_rows(
        tip_model.predict(trips), "predicted_tip"
    )
    unlabeled = trips.drop("payment_type")
    assert collect_rows(
        cash_model.predict(unlabeled), "cash_probability"
    ) == collect_rows(cash_model.predict(trips), "cash_probability")


def test_duration_model_beats_mean_baseline(spark, small_data, learned):
    seconds = (learned[YELLOW.dropoff] - learned[YELLOW.pickup]).dt.total_seconds()
    scored = duration.predict_trip_duration(spark, small_data).toPandas()
    baseline_mae = _mean_absolute_error(
        scored.duration_seconds, seconds[seconds.between(1, 10_800)].mean()
    )
    assert (
        _mean_absolute_error(scored.duration_seconds, scored.predicted_seconds)
        <= 0.6 * baseline_mae
    )


def test_duration_model_trains_on_trips_with_missing_or_invalid_distance(
    spark, tmp_path
):
    rows = [
        trip(YELLOW, "2020-01-01 10:00", "2020-01-01 10:50", trip_distance=miles)
        for miles in (None, 0.0, 8_000.0)
    ]
    data_dir = write_data_folder(
        tmp_path,
        yellow_trips=rows + [row | {"file_month": "2020-01-01"} for row in rows],
    )
    scored = duration.predict_trip_duration(spark, data_dir).toPandas()
    assert scored.predicted_seconds.tolist() == pytest.approx([3_000] * 3)


def test_predicted_tip_scales_with_rare_extreme_fares(spark, tmp_path):
    typical, outlier = (
        trip(YELLOW, payment_type=1, fare_amount=fare, tip_amount=tip)
        for fare, tip in ((10.0, 2.0), (1e6, 5e5))
    )
    train_rows = [
        row | {"file_month": "2020-01-01"} for row in [typical] * 50 + [outlier] * 5
    ]
    [scored] = payments.predict_tip(
        spark, write_data_folder(tmp_path, yellow_trips=[*train_rows, outlier])
    ).collect()
    assert scored.predicted_tip == pytest.approx(3e5)


@pytest.mark.parametrize("days", [7, 17, 200])
def test_constant_demand_forecast_is_independent_of_history_length(
    spark, tmp_path, days
):
    history = pd.date_range(end="2021-06-30", periods=days)
    rows = [trip(YELLOW, str(day), pulocationid=1) for day in history] * 3
    data_dir = write_data_folder(
        tmp_path, yellow_trips=rows, taxi_zones=[{"locationid": 1}]
    )
    inputs = read_services(spark, data_dir, [YELLOW]), read_zones(spark, data_dir)
    result = forecast.forecast_pickups(
        *inputs, history[0].date(), date(2021, 6, 30), date(2021, 7, 7)
    ).toPandas()
    assert result.forecast_trips.sum() == pytest.approx(21)


@pytest.mark.parametrize("learned_rows", [0, 1, 4])
def test_predictions_are_finite_with_extreme_input_and_minimal_training_data(
    spark, tmp_path, learned_rows
):
    typical = trip(
        YELLOW,
        "2021-01-01 10:00",
        "2021-01-01 10:10",
        payment_type=1,
        fare_amount=5.0,
        tip_amount=1.0,
    )
    extreme = {
        "fare_amount": 1.7e308,
        "extra": 1.7e308,
        "tip_amount": 1.7e308,
        "trip_distance": 1e300,
    }
    negative = {"trip_distance": -1.0, "extra": -99.0}
    rows = [
        typical | {"trip_distance": 2.0},
        typical | extreme,
        typical | extreme,
        typical | negative,
    ]
    train_rows = [row | {"file_month": "2020-01-01"} for row in rows[:learned_rows]]
    data_dir = write_data_folder(tmp_path, yellow_trips=train_rows + rows)
    for query, column, low, high in (
        (payments.predict_tip, "predicted_tip", 0, sys.float_info.max),
        (payments.impute_payment_type, "cash_probability", 0, 1),
        (duration.predict_trip_duration, "predicted_seconds", 1, 10_800),
    ):
        assert query(spark, data_dir).toPandas()[column].between(
            low, high
        ).tolist() == [True] * len(rows)


def test_zone_clusters_are_converged_compact_and_deterministic(
    spark, small_data, yellow, set_conf
):
    clusters = (
        rhythm.cluster_zones_by_rhythm(spark, small_data)
        .toPandas()
        .set_index("locationid")
        .sort_index()
    )
    known_zone_trips = yellow[
        yellow.pulocationid.isin(read_zones(spark, small_data).toPandas().locationid)
    ]
    counts = pd.crosstab(
        known_zone_trips.pulocationid, known_zone_trips[YELLOW.pickup].dt.hour
    )
    counts = counts[counts.sum(axis=1) >= 20]
    assert clusters.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert [zones.index.min() for _, zones in clusters.groupby("cluster_id")] == sorted(
        set(clusters.cluster_id)
    )

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    cluster_ids, assignments = np.unique(clusters.cluster_id, return_inverse=True)
    centroids = np.array(
        [profiles[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert len(cluster_ids) == 4
    assert (squared_distances.argmin(axis=1) == assignments).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )

    set_conf("spark.sql.shuffle.partitions", 3)
    rerun_clusters = rhythm.cluster_zones_by_rhythm(spark, small_data)
    assert (
        dict(rerun_clusters.select("locationid", "cluster_id").collect())
        == clusters.cluster_id.to_dict()
    )


@pytest.mark.parametrize(
    ("hours", "expected"), [([8, 8, 8], [1, 1, 1]), ([8, 22, 8], [1, 2, 1])]
)
def test_cluster_count_does_not_exceed_distinct_profile_count(
    spark, tmp_path, hours, expected
):
    trips = [
        trip(YELLOW, f"2021-01-01 {hour:02d}:00", pulocationid=zone)
        for zone, hour in enumerate(hours, 1)
    ]
    zones = [{"locationid": zone} for zone in (1, 2, 3)]
    data_dir = write_data_folder(tmp_path, yellow_trips=trips * 20, taxi_zones=zones)
    clusters = rhythm.cluster_zones_by_rhythm(spark, data_dir)
    assert [row.cluster_id for row in sorted(clusters.collect())] == expected


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(
    spark, small_data, yellow
):
    result = (
        forecast.forecast_zone_demand(spark, small_data)
        .orderBy("locationid", "forecast_date")
        .toPandas()
    )
    counts = (
        yellow.groupby(["pulocationid", yellow[YELLOW.pickup].dt.date]).size().to_dict()
    )
    zone_dates = list(zip(result.locationid, result.forecast_date, strict=True))
    assert len(zone_dates) == read_zones(spark, small_data).count() * 31
    assert result.actual_trips.tolist() == [counts.get(key, 0) for key in zone_dates]
    last_week_baseline = [
        counts.get((zone, date(2021, 6, 24 + (day.day - 1) % 7)), 0)
        for zone, day in zone_dates
    ]
    forecast_error = np.linalg.norm(result.actual_trips - result.forecast_trips)
    assert forecast_error <= 0.9 * np.linalg.norm(
        result.actual_trips - last_week_baseline
    )
    assert result.forecast_trips.sum() == pytest.approx(
        result.actual_trips.sum(), rel=0.25
    )

    history = read_services(spark, small_data, [YELLOW]).where(
        "date(pickup_datetime) < '2021-07-01'"
    )
    dates = forecast.FIRST_DAY, forecast.LAST_KNOWN_DAY, forecast.LAST_FORECAST_DAY
    backtest = forecast.forecast_pickups(
        history, read_zones(spark, small_data), *dates
    ).orderBy("locationid", "forecast_date")
    np.testing.assert_allclose(
        backtest.toPandas().forecast_trips, result.forecast_trips
    )
    assert (
        result.forecast_trips[~result.locationid.isin(yellow.pulocationid)] == 0
    ).all()


@pytest.mark.parametrize("route_is_new", [False, True])
def test_injected_anomalies_score_high_on_expected_feature(
    spark, small_data, route_is_new
):
    trips = read_services(spark, small_data, CAB_SERVICES)
    scored = anomalies.score_anomalies(trips)
    complete = scored.dropna(
        subset=[
            name for name in trips.columns if name not in ("ehail_fee", "trip_type")
        ]
    )
    [route] = (
        complete.groupBy("pickup_locationid", "dropoff_locationid")
        .count()
        .orderBy(F.desc("count"))
        .take(1)
    )
    route_trips = complete.where(
        f"pickup_locationid = {route[0]} AND dropoff_locationid = {route[1]} AND fare_amount > 0"
    )
    typical = route_trips.orderBy("anomaly_score", "pickup_datetime").first().asDict()
    faults = {
        "duration": {
            "dropoff_datetime": typical["pickup_datetime"] + pd.Timedelta(hours=20)
        },
        "fare": {
            "fare_amount": typical["fare_amount"] + 400,
            "total_amount": typical["total_amount"] + 400,
        },
        "tip": {
            "tip_amount": typical["tip_amount"] + 300,
            "total_amount": typical["total_amount"] + 300,
        },
        "total": {"total_amount": typical["total_amount"] * 5},
        "distance": {"trip_distance": 50_000.0},
    }
    injected = [
        typical | fault | {"store_and_fwd_flag": name} for name, fault in faults.items()
    ]
    if route_is_new:
        injected = [
            row | {"dropoff_locationid": 9_000 + n, "ratecodeid": 9_000 + n}
            for n, row in enumerate(injected)
        ]

    scores = anomalies.score_anomalies(
        trips.unionByName(make_df(spark, dict(trips.dtypes), injected))
    ).toPandas()

    actual = scores[scores.store_and_fwd_flag.isin(faults)]
    assert sorted(
        actual.oddest_in[actual.oddest_in == actual.store_and_fwd_flag]
    ) == sorted(faults)
    assert actual.anomaly_score.min() > scores.anomaly_score.quantile(0.98)
    assert scores.anomaly_score.median() < 2


def test_extreme_distances_score_above_98th_percentile(spark, small_data):
    scores = anomalies.trip_anomaly_scores(spark, small_data).toPandas()
    assert scores.query(
        "trip_distance > 500"
    ).anomaly_score.min() > scores.anomaly_score.quantile(0.98)


def test_anomaly_scores_are_finite_for_all_edge_case_trips(spark, odd_data):
    scores = anomalies.trip_anomaly_scores(spark, odd_data).toPandas().anomaly_score
    assert len(scores) == read_services(spark, odd_data, CAB_SERVICES).count()
    assert np.isfinite(scores).all()
