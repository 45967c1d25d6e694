"""Queries that compare a job's stored output across reruns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dialwright.functions.date_formats import DECLARED_FORMATS
from dialwright.jobs.accounts import AccountExports, build_master
from dialwright.jobs.compensation import generate_commission_statements
from dialwright.jobs.reruns import write_commission_adjustments, write_rerun_changes
from dialwright.queries.parameters import PAY_PERIOD, PAYDAY
from dialwright.sources.exports import DEFAULT_CSV_OPTIONS, CsvOptions, table_path
from dialwright.sources.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    COMP_PLANS,
    CONTACTS,
    SALES_LOG,
)
from dialwright.sources.workspace import create_temp_folder


def master_rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account master values changed by a rebuild with the declared date formats."""
    input_paths = [
        table_path(data_dir, export) for export in (ACCOUNTS, CONTACTS, ACTIVITIES)
    ]
    temp_dir = create_temp_folder(spark, "reruns")
    for csv_options in (DEFAULT_CSV_OPTIONS, CsvOptions(date_formats=DECLARED_FORMATS)):
        build_master(
            spark, AccountExports(*input_paths, csv_options), f"{temp_dir}/master"
        )
    return write_rerun_changes(
        spark, f"{temp_dir}/master", ["account_id"], f"{temp_dir}/changes"
    )


def commission_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last month's payroll adjustments for runs on payday, a week later and today."""
    input_paths = [table_path(data_dir, export) for export in (SALES_LOG, COMP_PLANS)]
    temp_dir = create_temp_folder(spark, "reruns")
    for cutoff in (PAYDAY, PAYDAY + timedelta(weeks=1), None):
        generate_commission_statements(
            spark, *input_paths, PAY_PERIOD, f"{temp_dir}/pay", loaded_before=cutoff
        )
    return write_commission_adjustments(
        spark, f"{temp_dir}/pay", PAY_PERIOD, f"{temp_dir}/adjustments"
    )
