"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialwright.queries.parameters import AS_OF
from dialwright.sources.exports import table_path
from dialwright.sources.schemas import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    ACTIVITIES,
    COMP_PLANS,
    SALES_LOG,
    ExportSchema,
)
from dialwright.sources.workspace import create_temp_folder
from dialwright.streaming import follow_ups, goal_alerts, ingest, live_tables, sessions


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return all calls, partitioning by day and quarantining those with no valid date."""
    result = ingest.ingest_sales_log(
        spark, *_prepare_job_paths(spark, data_dir, SALES_LOG)
    )
    date_columns = "call_date", "call_time", "call_day"
    return result.calls.unionByName(result.quarantine, allowMissingColumns=True).select(
        "src_order", "status", *date_columns, "rep_name", "outcome", "revenue"
    )


def activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest activities, deduplicating redelivered records."""
    return ingest.ingest_activities(
        spark, *_prepare_job_paths(spark, data_dir, ACTIVITIES)
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics from the sales log stream."""
    return live_tables.track_daily_figures(
        spark, *_prepare_job_paths(spark, data_dir, SALES_LOG)
    )


def territory_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute territory metrics over one-hour windows that slide every 15 minutes."""
    return live_tables.track_territory_windows(
        spark, *_prepare_job_paths(spark, data_dir, SALES_LOG)
    )


def commission_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly commission statements from the sales log stream."""
    return live_tables.accrue_commissions(
        spark, *_prepare_job_paths(spark, data_dir, SALES_LOG, COMP_PLANS)
    )


def goals_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox, with one alert for each monthly goal that a rep has reached."""
    return goal_alerts.raise_goal_alerts(
        spark, *_prepare_job_paths(spark, data_dir, SALES_LOG, COMP_PLANS)
    )


def lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current lead score and next action for each account with activity."""
    paths = _prepare_job_paths(spark, data_dir, ACTIVITIES, ACCOUNTS)
    return live_tables.refresh_lead_scores(spark, *paths, AS_OF)


def account_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each account in the change feed."""
    return live_tables.mirror_accounts(
        spark, *_prepare_job_paths(spark, data_dir, ACCOUNT_UPDATES)
    )


def dialing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rep's calls into dialing sessions."""
    return sessions.track_dialing_sessions(
        spark, *_prepare_job_paths(spark, data_dir, SALES_LOG)
    )


def missed_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualified calls with no follow-up within three days."""
    paths = _prepare_job_paths(spark, data_dir, SALES_LOG, ACTIVITIES)
    return follow_ups.track_missed_follow_ups(spark, *paths, AS_OF)


def _prepare_job_paths(
    spark: SparkSession, data_dir: str, *inputs: ExportSchema
) -> list[str]:
    """Return a job's input paths, followed by a new temporary output directory."""
    return [
        *(table_path(data_dir, export) for export in inputs),
        create_temp_folder(spark, "stream"),
    ]
