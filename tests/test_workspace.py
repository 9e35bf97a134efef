from types import SimpleNamespace

import pytest

from farelake.workspace import (
    by_default,
    checkpoint_dataframe,
    new_folder,
    run_concurrently,
    shared_folder,
)


def _fake_cluster_session(conf: dict[str, str]):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            _fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_fake_cluster_session({}))


def test_run_and_checkpoint_directories_are_under_shared_folder(spark):
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()
    assert new_folder(spark, "run").startswith(shared_folder(spark))
    assert new_folder(spark, "run") != new_folder(spark, "run")


def test_default_conf_is_unset_on_exit_and_preserves_explicit_value(spark, set_conf):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with by_default(spark, conf_key, 5):
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key, None) is None
    set_conf(conf_key, 7)
    with by_default(spark, conf_key, 5):
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key) == "7"


def test_failing_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
