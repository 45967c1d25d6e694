"""Intermediate tables materialized on the cluster's shared storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, these
tables survive executor loss, support column pruning, and give the planner size statistics for
choosing between a broadcast and a shuffle.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dialwright.sources.files import get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_intermediate_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="dialwright-")).as_uri())
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named temporary folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _intermediate_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that ``create_temp_folder`` creates in this block when the block exits.

    A job's intermediate tables are as large as its input, and a stream runs for months, so cleanup
    cannot wait until the application exits.
    """
    temp_folders: list[str] = []
    token = _intermediate_folders.set(temp_folders)
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in temp_folders:
            fs, hadoop_path = get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, so it is computed once."""
    return _write_and_reload(df, create_temp_folder(df.sparkSession, prefix))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    folder = create_temp_folder(spark, prefix)
    with short_lived_folders(spark):
        return _write_and_reload(build_df(), folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, prefix: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and return it with aggregate metrics collected during the write."""
    observed_df, get_metrics = observe_metrics(df, *aggregates)
    return materialize(observed_df, prefix), get_metrics()


def observe_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], list]]:
    """Return an observed DataFrame and a function that fetches its metrics after it is written.

    This avoids a second pass. Write the DataFrame without further transformations: a retried task
    is counted exactly once only in the final stage of a job.
    """
    observation = Observation()
    metrics = [
        aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
    ]
    return df.observe(observation, *metrics), lambda: list(observation.get.values())
