import pytest

from farelake.cli import main
from farelake.feeds import FHV
from tests.building import write_csv


def test_backfill_ingests_available_months_and_fails_on_missing_month(
    tmp_path, lake, capsys
):
    write_csv(
        tmp_path / "in" / "fhv_tripdata_2019-01.csv",
        "pickup_datetime",
        "2019-01-01 00:00:00",
    )
    command = [
        "backfill",
        "--service",
        "fhv",
        "--source",
        str(tmp_path / "in"),
        "--lake",
        lake.root,
    ]
    assert main([*command, "--first", "2019-01", "--last", "2019-02"]) == 1
    assert capsys.readouterr().out.splitlines() == [
        "fhv 2019-01 landed",
        "fhv 2019-02 missing",
    ]
    assert main([*command, "--first", "2019-01"]) == 0
    assert lake.trips(FHV).read().count() == 1


@pytest.mark.parametrize(
    "arguments", [["query", "--name", "nonsense", "--data", "x"], ["land-year"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
