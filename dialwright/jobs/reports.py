"""Jobs that compute and store reports on the sales log."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from dialwright.periods import ONE_DAY, days_in_range
from dialwright.plans import daily_report, estimates, trends
from dialwright.plans.logs import filter_valid_calls
from dialwright.sources import files, sinks
from dialwright.sources.exports import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    read_sales_log,
    require_columns,
)
from dialwright.sources.schemas import SALES_LOG
from dialwright.sources.workspace import materialize_with_metrics, short_lived_folders

log = logging.getLogger(__name__)

DAYS_PER_COMMIT = 92
_LINE_BYTES = 128


def build_daily_report(
    spark: SparkSession,
    log_path: str | DataFrame,
    report_date: date,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> DataFrame:
    """Return one day's metrics and breakdowns as a single row.

    ``log_path`` also accepts a DataFrame returned by ``read_sales_log``.
    """
    sales_log = _read_log(spark, log_path, csv, (report_date, report_date))
    return daily_report.daily_report(sales_log, report_date)


def write_text_reports(
    spark: SparkSession,
    log_path: str,
    output_folder: str,
    report_date: date | None = None,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> DataFrame:
    """Write the text report for one day, or for every day in the log, partitioned by date.

    A rerun overwrites only the dates it covers. Returns those dates with their report text.
    """
    if report_date is None:
        calls = filter_valid_calls(_read_log(spark, log_path, csv))
        reports = daily_report.daily_reports(daily_report.build_report_lines(calls))
    else:
        reports = build_daily_report(spark, log_path, report_date, csv)
    rendered_df, (total_bytes,) = materialize_with_metrics(
        daily_report.render_reports(reports),
        "reports",
        F.sum(octet_length("report_text")),
    )
    output_df = sinks.repartition_for_write(
        rendered_df, ["report_date"], total_bytes or 0
    )
    sinks.replace_text_partitions(
        output_df, output_folder, "report_date", "report_text"
    )
    return rendered_df


def backfill_daily_reports(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    first_day: date,
    last_day: date,
    days_per_commit: int = DAYS_PER_COMMIT,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> DataFrame:
    """Backfill the report lines for a date range, including days with no activity.

    Days are committed in batches, each of which scans only its own dates. Repeating the call
    resumes an interrupted run. If the last run finished, it starts a new one, which picks up
    late-arriving rows. Returns the stored daily totals for the range.
    """
    sales_log = _read_log(spark, log_path, csv, (first_day, last_day))
    checkpoint_path = f"{output_path}/_runs/{first_day}_{last_day}"
    run_id, next_day = _get_resume_point(
        files.list_names(spark, checkpoint_path), first_day, last_day
    )
    for days in batched(days_in_range(next_day, last_day), days_per_commit):
        with short_lived_folders(spark):
            lines, (count,) = materialize_with_metrics(
                daily_report.build_lines_for_days(sales_log, days),
                "lines",
                F.count("*"),
            )
            output_df = sinks.repartition_for_write(
                lines, ["report_date", "rep_name"], count * _LINE_BYTES
            )
            sinks.replace_partitions(output_df, output_path, "report_date")
        files.write_text(spark, f"{checkpoint_path}/{run_id:06d}_{days[-1]}")
        log.info("Stored %d days from %s to %s", len(days), days[0], days[-1])

    schema = daily_report.build_report_lines(filter_valid_calls(sales_log)).schema
    stored_df = sinks.read_stored_table(spark, output_path, schema)
    return daily_report.day_totals(
        stored_df.filter(col("report_date").between(first_day, last_day))
    )


def _get_resume_point(
    markers: list[str], first_day: date, last_day: date
) -> tuple[int, date]:
    """Return the run id and next day to process, given sorted ``<run_id>_<last_committed_day>`` markers."""
    run_id, last_committed_day = (
        markers[-1].split("_") if markers else ("0", last_day.isoformat())
    )
    next_day = date.fromisoformat(last_committed_day) + ONE_DAY
    return (
        (int(run_id), next_day)
        if next_day <= last_day
        else (int(run_id) + 1, first_day)
    )


def write_dashboard(spark: SparkSession, log_path: str, output_path: str) -> DataFrame:
    """Overwrite the dashboard table with KPIs computed from the full log, and return it."""
    return sinks.write_table(
        trends.build_kpi_cube(_read_log(spark, log_path)), output_path
    )


def write_daily_reach(
    spark: SparkSession, log_path: str, output_path: str
) -> DataFrame:
    """Write a sketch of the accounts reached per territory and day, and return the table.

    ``plans.estimates.accounts_reached`` can query any date range from it without rescanning the log.
    """
    return sinks.write_table(
        estimates.build_daily_reach_sketches(_read_log(spark, log_path)), output_path
    )


def _read_log(
    spark: SparkSession,
    log_path: str | DataFrame,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
    date_range: Sequence[date] = (),
) -> DataFrame:
    """Read the sales log and check the columns reports require. Revenue and campaigns are optional."""
    sales_log = read_sales_log(spark, log_path, csv, date_range)
    require_columns(sales_log, ["outcome"], SALES_LOG.name)
    return sales_log
