from farelake.feeds import YELLOW
from farelake.plans.quality import clean_trips
from tests.building import trip, write_data_folder
from tests.comparing import multiset, collect_rows


def test_assigns_first_matching_rejection_reason(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clean_trips, "COPIES_PER_BLOCK", 3)
    base_trip = trip(
        YELLOW, "2021-01-05 10:00", "2021-01-05 10:00", pulocationid=1, dolocationid=1
    )
    overrides = [{}] * 8 + [
        {"total_amount": 5.0, "dolocationid": None},
        {"total_amount": -5.0, "dolocationid": None},
        {"total_amount": 5.0, YELLOW.dropoff: None, "pulocationid": 2},
        {"total_amount": 0.0, "pulocationid": 2},
    ]
    data_dir = write_data_folder(
        tmp_path,
        yellow_trips=[base_trip | override for override in overrides],
        taxi_zones=[{"locationid": 1}],
    )
    assert collect_rows(
        clean_trips.publish_clean_trips(spark, data_dir), "total_amount", "reason"
    ) == multiset(
        (None, None),
        *[(None, "copy")] * 7,
        (5, "refunded"),
        (-5, "refund"),
        (5, "bad_time"),
        (0, "unknown_zone")
    )
