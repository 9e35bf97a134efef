import os
from pathlib import Path

import pytest

from farelake.operators.joins import BROADCAST_LIMIT_CONF_KEY
from farelake.session import build_session
from farelake.sources.catalog import create_run_database
from farelake.sources.lake import Lake
from tests.building import write_data_folder
from tests.odd_data import write_edge_case_data

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            # Use a time zone with daylight saving time to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("odd_data"))


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("no_data"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark) -> str:
    return create_run_database(spark, "test")


@pytest.fixture
def set_conf(spark):
    """Override session config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_fits_broadcast(set_conf):
    """Disable broadcast joins to exercise the code path for large lookup tables."""
    set_conf(BROADCAST_LIMIT_CONF_KEY, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
