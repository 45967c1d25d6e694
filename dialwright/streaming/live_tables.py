"""Tables maintained incrementally with Spark's built-in streaming aggregation.

Each job runs the same plan as its batch counterpart. There are no watermarks, because a late row
must update its day, month or account no matter how late it arrives. State holds one small row per
result key, and rows are partially aggregated before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, window

from dialwright.functions.calls import aggregate_metrics
from dialwright.functions.dates import has_time_of_day
from dialwright.operators.cleaning import filter_not_null
from dialwright.plans import account_changes, compensation, daily_report, master, scores
from dialwright.plans.logs import filter_valid_calls
from dialwright.sources.commission_plans import CURRENT_PLAN, read_plan
from dialwright.sources.exports import read_export
from dialwright.sources.schemas import ACCOUNT_UPDATES, ACCOUNTS, ACTIVITIES, SALES_LOG
from dialwright.sources.workspace import materialize
from dialwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    upsert_aggregates,
    read_export_stream,
)

DASHBOARD_WINDOW = "60 minutes"
DASHBOARD_REFRESH = "15 minutes"
DASHBOARD_WATERMARK_DELAY = timedelta(hours=24)


def track_daily_figures(
    spark: SparkSession,
    log_path: str,
    output_folder: str,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily report metrics for every day in the sales log."""
    calls_df = filter_valid_calls(read_export_stream(spark, log_path, SALES_LOG, pace))
    return upsert_aggregates(
        daily_report.compute_daily_metrics(calls_df),
        ["report_date"],
        output_folder,
        pace,
    )


def track_territory_windows(
    spark: SparkSession,
    log_path: str,
    output_folder: str,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-territory metrics over one-hour windows that slide every 15 minutes.

    Calls without a time of day are excluded, as are those that arrived over a day late. Lateness
    is based on each row's ``loaded_at``, so batch boundaries cannot change the result.
    """
    timestamped_df = read_export_stream(spark, log_path, SALES_LOG, pace).filter(
        has_time_of_day(col("call_date"))
    )
    metric_names = ("total_calls", "connects", "converted", "revenue")
    windowed_df = (
        filter_valid_calls(filter_not_null(timestamped_df, "territory"))
        .filter(col("loaded_at") <= col("call_time") + lit(DASHBOARD_WATERMARK_DELAY))
        .groupBy("territory", window("call_time", DASHBOARD_WINDOW, DASHBOARD_REFRESH))
        .agg(*aggregate_metrics(*metric_names))
        .select("territory", col("window.start").alias("window_start"), *metric_names)
    )
    return upsert_aggregates(
        windowed_df, ["territory", "window_start"], output_folder, pace
    )


def accrue_commissions(
    spark: SparkSession,
    log_path: str,
    plan_path: str,
    output_folder: str,
    pace: TriggerOptions = AVAILABLE_NOW,
    plan_name: str = CURRENT_PLAN,
) -> DataFrame:
    """Maintain monthly commission statements, rounding only after summing each month's revenue."""
    rules = read_plan(spark, plan_path, plan_name)
    revenue_df = compensation.monthly_revenue(
        read_export_stream(spark, log_path, SALES_LOG, pace)
    )

    def compute_statements(updates_df: DataFrame) -> DataFrame:
        return compensation.statements(
            compensation.with_commission_rule(updates_df, rules)
        )

    return upsert_aggregates(
        revenue_df, compensation.STATEMENT_KEY, output_folder, pace, compute_statements
    )


def refresh_lead_scores(
    spark: SparkSession,
    activities_path: str,
    accounts_path: str,
    output_folder: str,
    as_of: datetime,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Rescore a known account whenever an activity is logged for it.

    Accounts are cleaned once, at job start, and materialized with only their scoring inputs. Each
    batch is materialized before the join, so the planner can tell whether to broadcast it.
    """
    cleaned_df = master.clean_accounts(read_export(spark, accounts_path, ACCOUNTS))
    input_cols = (
        name
        for name in ("campaign_type", *scores.VALUE_INPUTS)
        if name in cleaned_df.columns
    )
    accounts_df = materialize(cleaned_df.select("account_id", *input_cols), "accounts")
    summaries_df = master.summarize_activities(
        read_export_stream(spark, activities_path, ACTIVITIES, pace)
    )

    def rescore(updates_df: DataFrame) -> DataFrame:
        leads_df = materialize(updates_df, "batch").join(accounts_df, "account_id")
        return scores.score_leads(leads_df, as_of).select(
            "account_id",
            "total_interactions",
            "last_contact",
            "engagement_score",
            "priority_score",
            "next_action",
        )

    return upsert_aggregates(summaries_df, ["account_id"], output_folder, pace, rescore)


def mirror_accounts(
    spark: SparkSession,
    feed_path: str,
    output_folder: str,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest change feed record for each account; deletes are kept as tombstones."""
    changes_df = account_changes.get_latest_changes(
        read_export_stream(spark, feed_path, ACCOUNT_UPDATES, pace)
    )
    return upsert_aggregates(changes_df, ["account_id"], output_folder, pace)
