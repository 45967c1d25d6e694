"""Account contact history, point-in-time scoring and score backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dialwright.functions.calls import aggregate_metrics
from dialwright.functions.dates import timestamp_ntz_literal, month_start
from dialwright.functions.generators import explode_variants
from dialwright.functions.numbers import percent, sum_money
from dialwright.operators.cleaning import coerce_numbers, filter_not_null
from dialwright.periods import ONE_DAY, month_end
from dialwright.plans import scores
from dialwright.plans.logs import filter_valid_activities, filter_valid_calls
from dialwright.plans.master import clean_accounts


def contact_history(
    activities: DataFrame, as_of: datetime, max_recent: int = 5
) -> DataFrame:
    """Return each account's touch count, active days, longest contact gap and recent activities.

    Hot accounts stay cheap: the set of distinct days is bounded by the date range, and the top-N
    limit on recent activities is applied both before and after the shuffle.
    """
    activity_time = col("activity_time")
    activity_type = col("activity_type")
    past_activities = filter_valid_activities(activities, as_of.date()).filter(
        activity_time <= timestamp_ntz_literal(as_of)
    )

    days = sort_array(collect_set("activity_day"))
    gaps = transform("days", lambda day, i: datediff(get("days", i + 1), day))
    contact_stats = (
        past_activities.groupBy("account_id")
        .agg(count("*").alias("touches"), days.alias("days"))
        .select(
            "account_id",
            "touches",
            size("days").cast("bigint").alias("active_days"),
            array_max(gaps).alias("longest_gap_days"),
        )
    )

    recency_window = Window.partitionBy("account_id").orderBy(
        activity_time.desc(), activity_type.asc_nulls_last()
    )
    ranked_activity = struct(
        "place",
        struct(activity_time.alias("activity_date"), activity_type).alias("activity"),
    )
    recent_activities = (
        past_activities.withColumn("place", row_number().over(recency_window))
        .filter(col("place") <= max_recent)
        .groupBy("account_id")
        .agg(sort_array(collect_list(ranked_activity))["activity"].alias("recent"))
    )
    return contact_stats.join(recent_activities, "account_id")


def score_accounts_as_of(
    accounts: DataFrame, activities: DataFrame, score_dates: Sequence[date]
) -> DataFrame:
    """Compute each account's call sheet scores and tier as of the start of each ``score_date``.

    Only earlier activities are included. A single aggregation by account covers all dates.
    """

    def value_before(day: date, column_name: str) -> Column:
        return when(col("activity_time") < timestamp_ntz_literal(day), col(column_name))

    activity_stats = (
        filter_valid_activities(activities, max(score_dates) - ONE_DAY)
        .groupBy("account_id")
        .agg(
            *(
                count(value_before(day, "activity_id")).alias(f"count {day}")
                for day in score_dates
            ),
            *(
                F.max(value_before(day, "activity_time")).alias(f"last {day}")
                for day in score_dates
            ),
        )
    )
    snapshots = explode_variants(
        {
            "score_date": day,
            "total_interactions": coalesce(f"count {day}", lit(0)),
            "last_contact": col(f"last {day}"),
            "as_of": timestamp_ntz_literal(day),
        }
        for day in score_dates
    )
    cleaned = coerce_numbers(
        clean_accounts(filter_not_null(accounts, "account_id")), scores.VALUE_INPUTS
    )
    history = (
        scores.with_value_and_fit(cleaned)
        .join(activity_stats, "account_id", "left")
        .select("account_id", "ltv_score", "fit_score", snapshots)
    )
    return scores.with_tier(scores.with_engagement(history, col("as_of"))).select(
        "account_id", "score_date", *scores.COMPONENT_SCORES, "combined_score", "tier"
    )


def with_previous_tier(history: DataFrame) -> DataFrame:
    """Add each account's tier from the previous score date; null for its first date."""
    account_window = Window.partitionBy("account_id").orderBy("score_date")
    return history.withColumn("previous_tier", lag("tier").over(account_window))


def with_month_results(
    history: DataFrame, sales_log: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Add ``total_calls``, ``converted`` and ``revenue`` for the month starting on ``score_date``.

    These columns are null if the account was not called in that month.
    """
    monthly_metrics = (
        filter_valid_calls(
            filter_not_null(sales_log, "account_id"),
            min(months),
            month_end(max(months)),
        )
        .groupBy("account_id", month_start(col("report_date")).alias("score_date"))
        .agg(*aggregate_metrics("total_calls", "converted", "revenue"))
    )
    return history.join(monthly_metrics, ["account_id", "score_date"], "left")


def backtest_scores(
    history: DataFrame, sales_log: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Aggregate actual conversions and revenue by tier for each scored month."""
    return (
        with_month_results(history, sales_log, months)
        .groupBy("score_date", "tier")
        .agg(
            count("*").alias("accounts"),
            count("total_calls").alias("called_accounts"),
            count_if(col("converted") > 0).alias("converted_accounts"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("conversion_rate", percent("converted_accounts", "called_accounts"))
    )
