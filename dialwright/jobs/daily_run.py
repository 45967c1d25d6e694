"""Daily pipeline that runs the jobs in sequence, from raw exports to output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from dialwright.functions.numbers import MONEY, sum_money
from dialwright.jobs.accounts import MASTER_EXPORTS, AccountExports
from dialwright.jobs.call_sheets import make_call_sheet
from dialwright.jobs.compensation import generate_commission_statements
from dialwright.jobs.leads import write_ranking
from dialwright.jobs.reports import build_daily_report
from dialwright.plans.leads import ranked_leads
from dialwright.plans.master import account_master
from dialwright.plans.quality import get_quality_findings
from dialwright.sources import files, schemas
from dialwright.sources.exports import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    find_export,
    is_csv,
    read_export,
    read_sales_log,
    table_path,
)
from dialwright.sources.settings import read_settings_file
from dialwright.sources.sinks import read_stored_table, write_csv, write_table
from dialwright.sources.workspace import short_lived_folders

log = logging.getLogger(__name__)

CLOSE_OF_BUSINESS = time(18)

_AUDIT_SCHEMA = f"job_name string, row_count bigint, control_total {MONEY}"


@dataclass(frozen=True)
class DailyOptions:
    """Configuration for the daily jobs.

    Attributes:
        plan_path: Path to a JSON commission plan; defaults to the input folder's current plan.
        settings_path: Path to JSON call sheet settings; defaults apply if the file is missing.
        csv: CSV read options for the exports, such as date formats.
        fill_counts: Whether to fill blank activity counts in the account export itself with 0.
        time_of_day: The as-of time on the run date used for scoring.
    """

    plan_path: str | None = None
    settings_path: str | None = None
    csv: CsvOptions = DEFAULT_CSV_OPTIONS
    fill_counts: bool = False
    time_of_day: time = CLOSE_OF_BUSINESS


DEFAULT_OPTIONS = DailyOptions()


@dataclass(frozen=True)
class _Job:
    name: str
    control_column: str
    store: Callable[[], DataFrame]


def run_daily_operations(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_date: date,
    period: str,
    options: DailyOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the six daily jobs on a folder of CSV or Parquet exports and return their audit records.

    An audit record holds the row count and a control total for a job's output. The pipeline stops
    at the first failure. A rerun for the same run date and period skips jobs with a completion
    marker and resumes from the unfinished one.
    """
    audit_records = []
    with short_lived_folders(spark):
        for job in _build_jobs(
            spark, input_folder, output_folder, run_date, period, options
        ):
            audit_path = f"{output_folder}/receipts/{run_date}_{period}/{job.name}"
            marker_path = f"{audit_path}/_FINISHED"
            if files.exists(spark, marker_path):
                log.info("%s has finished before; skipping it", job.name)
            else:
                write_table(_build_audit_record(job, job.store()), audit_path)
                files.write_text(spark, marker_path)
            audit_records.append(read_stored_table(spark, audit_path, _AUDIT_SCHEMA))
    return reduce(DataFrame.unionByName, audit_records)


def _build_audit_record(job: _Job, written_df: DataFrame) -> DataFrame:
    return written_df.agg(
        lit(job.name).alias("job_name"),
        count("*").alias("row_count"),
        sum_money(col(job.control_column).cast(MONEY)).alias("control_total"),
    )


def _build_jobs(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_date: date,
    period: str,
    options: DailyOptions,
) -> list[_Job]:
    as_of = datetime.combine(run_date, options.time_of_day)
    csv = options.csv
    *account_paths, prospects_path, log_path = (
        find_export(spark, input_folder, export)
        for export in (*MASTER_EXPORTS, schemas.PROSPECTS, schemas.SALES_LOG)
    )
    plan_path = options.plan_path or table_path(input_folder, schemas.COMP_PLANS)

    def get_partition_path(name: str) -> str:
        return f"{output_folder}/{name}/run_date={run_date}"

    @cache
    def read_account_exports() -> list[DataFrame | None]:
        return AccountExports(*account_paths, csv).read(spark)

    @cache
    def get_log_source() -> str | DataFrame:
        # CSV is validated in full, so read it once for both jobs. With Parquet, each job scans
        # only its own date range.
        return (
            read_sales_log(spark, log_path, csv)
            if is_csv(spark, log_path)
            else log_path
        )

    def run_account_master() -> DataFrame:
        master_df = account_master(
            *read_account_exports(), fill_counts=options.fill_counts
        )
        return write_csv(master_df, get_partition_path("account_master"))

    def run_quality_report() -> DataFrame:
        return write_csv(
            get_quality_findings(*read_account_exports()),
            get_partition_path("quality_report"),
        )

    def run_account_ranking() -> DataFrame:
        master_df = read_export(
            spark, get_partition_path("account_master"), schemas.LEADS
        )
        return write_ranking(
            ranked_leads(master_df, as_of), get_partition_path("ranked_accounts")
        )

    def run_call_sheet() -> DataFrame:
        folder = f"{output_folder}/call_sheet"
        settings = read_settings_file(spark, options.settings_path)
        return make_call_sheet(
            spark, prospects_path, folder, run_date, as_of, settings, csv
        ).sheet

    def run_compensation_statement() -> DataFrame:
        folder = f"{output_folder}/compensation_statement"
        run = generate_commission_statements(
            spark, get_log_source(), plan_path, period, folder, csv=csv
        )
        return run.statements.filter(col("period") == period)

    def run_daily_report() -> DataFrame:
        return write_table(
            build_daily_report(spark, get_log_source(), run_date, csv),
            get_partition_path("daily_report"),
        )

    return [
        _Job("account_master", "total_interactions", run_account_master),
        _Job("quality_report", "affected_rows", run_quality_report),
        _Job("ranked_accounts", "priority_score", run_account_ranking),
        _Job("call_sheet", "combined_score", run_call_sheet),
        _Job("compensation_statement", "total_commission", run_compensation_statement),
        _Job("daily_report", "revenue", run_daily_report),
    ]
