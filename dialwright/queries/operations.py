"""End-to-end run of the daily batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialwright.jobs.daily_run import run_daily_operations
from dialwright.queries.parameters import PAY_PERIOD, TODAY
from dialwright.sources.workspace import create_temp_folder


def daily_operations_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six daily jobs and return the row count and control total of each output."""
    return run_daily_operations(
        spark, data_dir, create_temp_folder(spark, "daily"), TODAY, PAY_PERIOD
    )
