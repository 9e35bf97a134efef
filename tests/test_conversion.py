from datetime import datetime

import pyarrow.parquet as pq

from farelake.plans.ingest.conversion import convert_files, deduplicate_column_names
from tests.building import write_csv
from tests.comparing import multiset, collect_rows


def test_conversion_is_atomic_per_file(spark, tmp_path):
    source, target = tmp_path / "in", tmp_path / "out"
    header = "Id,Fare (usd),At,Note,file_key"
    write_csv(
        source / "x" / "good.csv",
        header,
        '1,2.5,2019-03-10 02:30:00,"a, ""b""",',
        "",
        "2,3,NA, c ,",
    )
    write_csv(source / "x" / "alike.csv", header, "3,.5,2019-01-01 00:00:00,d,")
    write_csv(source / "header_only.csv", "a,b")
    write_csv(source / "ragged.csv", "a,b", "1,2", "3")
    write_csv(source / "other.CSV", "a", "1")

    assert collect_rows(convert_files(spark, str(source), str(target))) == multiset(
        ("x/good.csv", "converted", "x/good.parquet", 2, 5),
        ("x/alike.csv", "converted", "x/alike.parquet", 1, 5),
        ("header_only.csv", "converted", "header_only.parquet", 0, 2),
        ("ragged.csv", "failed", None, None, None),
        ("other.CSV", "refused", None, None, None),
    )

    assert sorted(path.name for path in target.iterdir()) == [
        "header_only.parquet",
        "x",
    ]
    assert pq.read_table(target / "header_only.parquet").to_pydict() == {
        "a": [],
        "b": [],
    }
    assert pq.read_table(target / "x" / "alike.parquet")["Id"].to_pylist() == [3]
    assert pq.read_table(target / "x" / "good.parquet").sort_by("Id").to_pydict() == {
        "Id": [1, 2],
        "Fare (usd)": [2.5, 3.0],
        "At": [datetime(2019, 3, 10, 2, 30), None],
        "Note": ['a, "b"', " c "],
        "file_key": [None, None],
    }


def test_single_file_is_converted_in_source_directory_and_replaces_previous_output(
    spark, tmp_path
):
    for lines in (["a", "1", "2"], ["b", "x"]):
        convert_files(spark, write_csv(tmp_path / "one.csv", *lines))
    assert pq.read_table(tmp_path / "one.parquet").to_pydict() == {"b": ["x"]}
    [backup_path] = tmp_path.glob("_previous/*/one.parquet")
    assert pq.read_table(backup_path).to_pydict() == {"a": [1, 2]}


def test_rerun_job_count_does_not_scale_with_file_count(spark, tmp_path):
    job_counts, sc = [], spark.sparkContext
    for num_files in (2, 30):
        for i in range(num_files):
            write_csv(tmp_path / str(num_files) / f"{i}.csv", "a", *["1"] * (i % 2))
        for job_group in (f"first of {num_files}", f"rerun of {num_files}"):
            sc.setLocalProperty("spark.jobGroup.id", job_group)
            convert_files(spark, str(tmp_path / str(num_files)), str(tmp_path / "out"))
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[1] <= job_counts[0] + 2


def test_empty_and_duplicate_column_names_are_made_unique():
    assert deduplicate_column_names(["a", "A", "", "a_1"]) == [
        "a",
        "A_1",
        "column_2",
        "a_1_3",
    ]
