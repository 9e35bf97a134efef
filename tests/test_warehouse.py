from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from farelake.expected import get_expected_sql
from farelake.feeds import YELLOW
from farelake.months import MonthRange
from farelake.plans.warehouse import build, staging
from farelake.sources.catalog import NamedSources, replace_table
from tests.building import make_df, trip, write_csv
from tests.comparing import multiset, collect_rows, run_sql


def test_replace_table_overwrites_files_from_interrupted_build(spark, warehouse):
    spark.range(5).write.parquet(
        f"{spark.catalog.getDatabase(warehouse).locationUri}/half_built"
    )
    assert collect_rows(
        replace_table(spark.range(2), f"{warehouse}.half_built")
    ) == multiset(0, 1)


def test_full_warehouse_build_is_idempotent(spark, tmp_path, lake, warehouse):
    lines = [
        "VendorID,tpep_pickup_datetime",
        "1,2021-01-15 08:30:00",
        "1.0,2021-01-15 08:30:00",
    ]
    write_csv(tmp_path / "in" / "yellow_tripdata_2019-01.csv", *lines)
    for _ in range(2):
        build.build_cab_warehouse(str(tmp_path / "in"), lake, warehouse)
    staged_df = spark.table(f"{warehouse}.{staging.CAB_VIEW}")
    assert collect_rows(staged_df, "service", "tripid") == {
        ("yellow", "6b4d10ffd954ea47ddde69b022a7766f"): 2
    }


def test_single_month_refresh_leaves_unaffected_partitions_unchanged(
    spark, tmp_path, lake, warehouse
):
    def write_monthly_csv(month: str, vendor_id: int, *days: str) -> None:
        records = [
            f"{vendor_id},{day} 12:00:00" if day else f"{vendor_id}," for day in days
        ]
        write_csv(
            tmp_path / "in" / f"green_tripdata_{month}.csv",
            "VendorID,lpep_pickup_datetime",
            *records,
        )

    def list_jan_1_partition_files() -> list[str]:
        return [
            uri
            for uri in spark.table(f"{warehouse}.green_tripdata").inputFiles()
            if "=2019-01-01" in uri
        ]

    write_monthly_csv("2019-01", 1, "2019-01-01", "2019-01-31")
    write_monthly_csv("2019-02", 2, "2019-01-31", "2019-02-01")
    build.build_cab_warehouse(str(tmp_path / "in"), lake, warehouse)
    [untouched_file] = list_jan_1_partition_files()
    write_monthly_csv("2019-02", 3, "2019-02-02", "")

    build.build_cab_warehouse(
        str(tmp_path / "in"), lake, warehouse, MonthRange.parse("2019-02", "2019-02")
    )

    staged_df = spark.table(f"{warehouse}.{staging.CAB_VIEW}").selectExpr(
        "vendorid", "string(date(pickup_datetime))"
    )
    assert collect_rows(staged_df) == multiset(
        (1, "2019-01-01"), (1, "2019-01-31"), (3, "2019-02-02"), (3, None)
    )
    assert list_jan_1_partition_files() == [untouched_file]


def test_staging_view_uses_source_override_and_limits_rows_by_default(spark, warehouse):
    trips_df = make_df(
        spark, YELLOW.columns, [trip(YELLOW, vendorid=n) for n in range(150)]
    )
    replace_table(trips_df, f"{warehouse}.elsewhere")
    sources = NamedSources(warehouse, {staging.source_name(YELLOW): "elsewhere"})
    assert staging.publish_staging_view(spark, YELLOW, sources).count() == 100

    staging.publish_staging_view(spark, YELLOW, sources, is_test_run=False)
    trips_df.write.insertInto(f"{warehouse}.elsewhere")
    view_name = staging.view_name(warehouse, YELLOW)
    assert spark.catalog.getTable(view_name).tableType == "VIEW"
    assert spark.table(view_name).count() == 300


def test_staging_conforms_uppercase_string_columns_to_schema(spark):
    row = {
        "VENDORID": "1.0",
        "TPEP_PICKUP_DATETIME": "2021-01-15 08:30:00",
        "PAYMENT_TYPE": "2.0",
        "EXTRA": "12.55",
    }
    staged_df = staging.stage_trips(
        make_df(spark, {name.upper(): "string" for name in YELLOW.columns}, [row]),
        YELLOW,
    )
    assert staged_df.dtypes == list(staging.STAGED_COLUMNS.items())
    assert collect_rows(
        staged_df,
        "tripid",
        "payment_type_description",
        "extra",
        "trip_type",
        "ehail_fee",
    ) == multiset(("6b4d10ffd954ea47ddde69b022a7766f", "Cash", Decimal("12.55"), 1, 0))


@pytest.mark.parametrize(
    ("preview", "full", "rows"),
    [
        (staging.staging_test_run, staging.stage_cab_tripdata, 200),
        (staging.preview_fhv_staging, staging.stage_fhv_tripdata, 100),
    ],
)
def test_previews_return_100_rows_per_service_from_full_result(
    spark, odd_data, preview, full, rows
):
    all_rows = multiset(
        *(
            tuple(row.values())
            for row in run_sql(get_expected_sql(full), odd_data).to_pylist()
        )
    )
    preview_rows = collect_rows(preview(spark, odd_data))
    assert preview_rows <= all_rows
    assert preview_rows.total() == rows
