"""Utilities for storing intermediate results and sharing them between job steps.

Data that must survive executor loss is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid as both a directory name and a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's output."""
    return f"{shared_folder(spark)}/farelake/{unique_name(prefix)}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, truncating its lineage and giving the planner its actual size.

    :func:`checkpoint_dataframe` retains the original plan's size estimate. Repeated self-joins square that estimate
    on every iteration, until computing it takes longer than the job itself.
    """
    spark = frame.sparkSession
    path = new_folder(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def by_default(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Set a session config value for the duration of the block, unless it is already set."""
    already_set = spark.conf.get(setting, None) is not None
    if not already_set:
        spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        if not already_set:
            spark.conf.unset(setting)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently, so that small jobs do not leave the cluster idle, and return their results.

    A failed job does not cancel the others. Once all have finished, the first failure in submission order is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
