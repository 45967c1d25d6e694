"""Conversion analysis by script, rep and industry, last-touch attribution and cohort retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    months_between,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from dialwright.functions.calls import aggregate_metrics, is_converted, roll_up_metrics
from dialwright.functions.commission import REVENUE_TYPES
from dialwright.functions.dates import month_start, year_month
from dialwright.functions.lookups import lookup
from dialwright.functions.numbers import percent, sum_money
from dialwright.operators.asof import join_as_of, to_asof_events
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.skew import HotKeys, broadcast_if_small
from dialwright.periods import month_end
from dialwright.plans.logs import filter_valid_calls, filter_touchpoints
from dialwright.plans.master import CHANNELS, get_unique_accounts
from dialwright.sources.workspace import materialize

CONTROL_SCRIPT = "control"
SIGNIFICANT_Z = 1.96
ATTRIBUTION_WINDOW = timedelta(days=30)


def compute_script_ab_test(
    sales_log: DataFrame, control_script: str = CONTROL_SCRIPT
) -> DataFrame:
    """Run a two-proportion z-test of each call script against the control, within each campaign."""
    script_metrics = (
        filter_not_null(sales_log, "campaign_type", "call_script", "outcome")
        .groupBy("campaign_type", "call_script")
        .agg(*aggregate_metrics("calls", "conversions"))
    )
    is_control = col("call_script") == control_script
    campaign_window = Window.partitionBy("campaign_type")
    with_control = script_metrics.withColumns(
        {
            f"control_{name}": F.max(when(is_control, col(name))).over(campaign_window)
            for name in ("calls", "conversions")
        }
    )
    calls = col("calls")
    conversions = col("conversions")
    control_calls = col("control_calls")
    control_conversions = col("control_conversions")
    pooled_rate = (conversions + control_conversions) / (calls + control_calls)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / calls + 1 / control_calls)
    )
    return (
        with_control.filter(~is_control & control_calls.isNotNull())
        .withColumn(
            "rate_difference", conversions / calls - control_conversions / control_calls
        )
        .withColumn("z_score", try_divide("rate_difference", standard_error))
        .withColumn(
            "significant", coalesce(F.abs("z_score") > SIGNIFICANT_Z, lit(False))
        )
    )


def coaching_flags(sales_log: DataFrame) -> DataFrame:
    """Flag reps converting significantly below expectation for their territory and campaign mix."""
    market_keys = ["territory", "campaign_type"]
    rep_market_metrics = materialize(
        filter_not_null(sales_log, "rep_name", *market_keys, "outcome")
        .groupBy("rep_name", *market_keys)
        .agg(*aggregate_metrics("calls", "conversions")),
        "rep-markets",
    )
    calls = col("calls")
    conversions = F.sum("conversions")
    rate = col("rate")
    benchmarks = rep_market_metrics.groupBy(market_keys).agg(
        (conversions / F.sum(calls)).alias("rate")
    )
    expected = F.sum(calls * rate)
    variance = F.sum(calls * rate * (1 - rate))
    return (
        rep_market_metrics.join(broadcast_if_small(benchmarks), market_keys)
        .groupBy("rep_name")
        .agg(
            *roll_up_metrics("calls", "conversions"),
            expected.alias("expected_conversions"),
            try_divide(conversions - expected, sqrt(variance)).alias("z_score"),
        )
        .withColumn(
            "needs_coaching", coalesce(col("z_score") < -SIGNIFICANT_Z, lit(False))
        )
    )


def industry_fit(accounts: DataFrame, sales_log: DataFrame) -> DataFrame:
    """Compute conversion rate per industry and size band, and ``lift`` over the overall rate."""
    size = col("company_size")
    size_band = (
        when(size >= 1000, "large")
        .when(size >= 100, "medium")
        .when(size >= 0, "small")
        .otherwise("unknown")
    )
    account_metrics = (
        filter_not_null(sales_log, "account_id", "outcome")
        .groupBy("account_id")
        .agg(*aggregate_metrics("calls", "conversions"))
    )
    segments = materialize(
        account_metrics.join(
            filter_not_null(get_unique_accounts(accounts), "industry"), "account_id"
        )
        .groupBy("industry", size_band.alias("size_band"))
        .agg(count("*").alias("accounts"), *roll_up_metrics("calls", "conversions")),
        "industries",
    )
    overall_rate = segments.agg(percent(F.sum("conversions"), F.sum("calls"))).scalar()
    rate = percent("conversions", "calls")
    return segments.withColumns(
        {"conversion_rate": rate, "lift": try_divide(rate, overall_rate)}
    )


def conversion_attribution(
    sales_log: DataFrame,
    activities: DataFrame,
    lookback: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Attribute each conversion to its account's last prior touchpoint within ``lookback``.

    Timestamp ties are broken by channel priority: meeting, then email, then call.
    """
    conversions = filter_valid_calls(sales_log.filter(is_converted())).select(
        "src_order", "account_id", "call_time", "revenue"
    )
    activity_time = col("activity_time")
    activity_type = col("activity_type")
    channel_priority = lookup(
        activity_type, {label: rank for rank, label in enumerate(CHANNELS.values())}
    )
    touchpoint = struct(
        activity_time.alias("touch_time"), activity_type.alias("touch_type")
    )
    events = to_asof_events(
        filter_touchpoints(activities),
        "account_id",
        activity_time,
        channel_priority,
        touchpoint,
    )
    hot_keys = HotKeys.across(
        [sales_log.filter(is_converted()), activities], ["account_id"]
    )
    joined = join_as_of(
        conversions, events, hot_keys, "call_time", "src_order", strict=True
    )
    recent_event = when(
        col("event.touch_time") >= col("call_time") - lit(lookback), col("event")
    )
    return joined.withColumn("event", recent_event).select(
        *conversions.columns, "event.*"
    )


def retention_cohorts(sales_log: DataFrame, last_month: date) -> DataFrame:
    """Compute retention revenue by cohort (month of first sale) and months since acquisition.

    Every cohort has a row for each whole month through ``last_month``, with or without revenue.
    """
    metrics_by_month = map_from_entries(collect_list(struct("months_after", "figures")))
    cohort_age = months_between(lit(last_month.replace(day=1)), "cohort").cast("int")
    month_metrics = try_element_at("months", "months_after")
    return (
        _cohort_months(sales_log, month_end(last_month))
        .groupBy("cohort")
        .agg(metrics_by_month.alias("months"))
        .withColumn("months_after", explode(sequence(lit(0), cohort_age)))
        .select(
            year_month(col("cohort")).alias("cohort"),
            "months_after",
            col("months")[0]["accounts"].alias("cohort_accounts"),
            coalesce(month_metrics["retained"], lit(0)).alias("retained_accounts"),
            coalesce(month_metrics["revenue"], lit(0)).alias("retention_revenue"),
        )
    )


def _cohort_months(sales_log: DataFrame, last_day: date) -> DataFrame:
    """Aggregate metrics into a ``figures`` struct for each cohort and month with bookings."""
    acquisition_revenue, retention_revenue = (
        when(col("revenue_type") == REVENUE_TYPES[revenue_type], col("revenue"))
        for revenue_type in ("acquisition", "retention")
    )
    account_months = (
        filter_valid_calls(
            filter_not_null(sales_log, "account_id", "revenue_type", "revenue"),
            last_day=last_day,
        )
        .groupBy("account_id", month_start(col("report_date")).alias("month"))
        .agg(
            bool_or(acquisition_revenue > 0).alias("acquired"),
            bool_or(retention_revenue > 0).alias("retained"),
            sum_money(retention_revenue).alias("revenue"),
        )
    )
    first_sale_month = F.min(when(col("acquired"), col("month")))
    month_metrics = struct(
        count("*").alias("accounts"),
        count_if("retained").alias("retained"),
        sum_money("revenue").alias("revenue"),
    )
    return (
        account_months.withColumn(
            "cohort", first_sale_month.over(Window.partitionBy("account_id"))
        )
        .filter(col("month") >= col("cohort"))
        .groupBy(
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_after"),
        )
        .agg(month_metrics.alias("figures"))
    )
