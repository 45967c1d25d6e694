"""Daily call and revenue metrics, with breakdowns by rep and campaign."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    grouping,
    lit,
    sort_array,
    struct,
    when,
)

from dialwright.functions.calls import (
    DAILY_METRICS,
    daily_rates,
    aggregate_metrics,
    roll_up_metrics,
)
from dialwright.functions.report_text import report_text
from dialwright.plans.logs import filter_valid_calls

DAY, REP, CAMPAIGN = "day", "rep", "campaign"

_LINE_KEY = ("report_date", "rep_name", "campaign_type")
_LINE_METRICS = (*DAILY_METRICS, "calls")


def compute_daily_metrics(calls: DataFrame) -> DataFrame:
    """Compute metrics and rates for each day that has calls."""
    return (
        calls.groupBy("report_date")
        .agg(*aggregate_metrics(*DAILY_METRICS))
        .withColumns(daily_rates())
    )


def build_report_lines(calls: DataFrame) -> DataFrame:
    """Aggregate daily metrics at the day, rep and campaign levels in a single pass.

    ``level`` identifies each row's aggregation level. This flat layout scales to any number of
    reps. Calls with a null rep or campaign are left out of that breakdown but count toward the
    daily total.
    """
    level = (
        when(grouping("rep_name") == 0, REP)
        .when(grouping("campaign_type") == 0, CAMPAIGN)
        .otherwise(DAY)
    )
    grouping_sets = [
        ["report_date"],
        ["report_date", "rep_name"],
        ["report_date", "campaign_type"],
    ]
    return (
        calls.groupBy(*_LINE_KEY)
        .agg(*aggregate_metrics(*_LINE_METRICS))
        .groupingSets(grouping_sets, *_LINE_KEY)
        .agg(level.alias("level"), *roll_up_metrics(*_LINE_METRICS))
        .filter(_is_level(DAY) | coalesce("rep_name", "campaign_type").isNotNull())
    )


def build_lines_for_days(sales_log: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build report lines for exactly the given days, zero-filling days without calls."""
    calls = filter_valid_calls(sales_log, min(days), max(days)).filter(
        col("report_date").isin(*days)
    )
    zero_lines = sales_log.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(days))).alias("report_date"),
        lit(DAY).alias("level"),
        *(lit(0).alias(name) for name in _LINE_METRICS),
    )
    return (
        build_report_lines(calls)
        .unionByName(zero_lines, allowMissingColumns=True)
        .groupBy(*_LINE_KEY, "level")
        .agg(*roll_up_metrics(*_LINE_METRICS))
    )


def day_totals(lines: DataFrame) -> DataFrame:
    """Select the day-level metrics from the report lines and add their rates."""
    return (
        lines.filter(_is_level(DAY))
        .select("report_date", *DAILY_METRICS)
        .withColumns(daily_rates())
    )


def daily_reports(lines: DataFrame) -> DataFrame:
    """Aggregate report lines into one row per day, with breakdown arrays in display order."""
    return _with_rates(lines.groupBy("report_date").agg(*_report_aggregates()))


def daily_report(sales_log: DataFrame, report_date: date) -> DataFrame:
    """Build a single-row report for one day, with zeros and empty arrays if it has no calls."""
    lines = build_report_lines(filter_valid_calls(sales_log, report_date, report_date))
    return _with_rates(
        lines.agg(lit(report_date).alias("report_date"), *_report_aggregates())
    )


def render_reports(reports: DataFrame) -> DataFrame:
    """Render each daily report as text for leadership."""
    return reports.select("report_date", report_text().alias("report_text"))


def _is_level(level: str) -> Column:
    return col("level") == level


def _report_aggregates() -> list[Column]:
    """Return the aggregate expressions that combine one day's lines into a report row."""
    totals = (
        coalesce(F.max(when(_is_level(DAY), col(name))), lit(0)).alias(name)
        for name in DAILY_METRICS
    )
    conversions = col("converted").alias("conversions")
    rep = struct("rep_name", "calls", conversions, "revenue")
    rep_with_sort_key = struct((-col("converted")).alias("negated"), rep.alias("rep"))
    campaign = struct("campaign_type", "calls", conversions)
    return [
        *totals,
        sort_array(collect_list(when(_is_level(REP), rep_with_sort_key)))["rep"].alias(
            "rep_breakdown"
        ),
        sort_array(collect_list(when(_is_level(CAMPAIGN), campaign))).alias(
            "campaign_breakdown"
        ),
    ]


def _with_rates(reports: DataFrame) -> DataFrame:
    rates = (rate.alias(name) for name, rate in daily_rates().items())
    breakdowns = ("rep_breakdown", "campaign_breakdown")
    return reports.select("report_date", *DAILY_METRICS, *rates, *breakdowns)
