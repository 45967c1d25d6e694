"""Performance trends and comparisons across territories, campaigns and reps.

Every window here runs over metrics pre-aggregated by day or period, so its partition size is
bounded by the date range or the number of territories, never by the number of calls.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    lit,
    rank,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from dialwright.functions.calls import (
    DAILY_METRICS,
    RESULT_METRICS,
    aggregate_metrics,
    roll_up_metrics,
)
from dialwright.functions.generators import explode_variants
from dialwright.functions.numbers import MONEY, percent, round_scaled
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.ranking import with_row_number
from dialwright.periods import ONE_DAY
from dialwright.plans.logs import filter_valid_calls

DAYS_PER_WEEK = 7
NULL_LABEL = "(none)"
TOTAL_LABEL = "(all)"


def filter_trailing_week_calls(sales_log: DataFrame, end_date: date) -> DataFrame:
    """Return the calls in the seven days ending on ``end_date``, inclusive."""
    return filter_valid_calls(
        sales_log, end_date - (DAYS_PER_WEEK - 1) * ONE_DAY, end_date
    )


def compute_weekly_trend(sales_log: DataFrame, end_date: date) -> DataFrame:
    """Return calls and conversions for each day with data in the trailing week, oldest first."""
    return (
        filter_trailing_week_calls(sales_log, end_date)
        .groupBy("report_date")
        .agg(*aggregate_metrics("calls", "conversions"))
        .withColumn("conversion_rate", round_scaled(percent("conversions", "calls"), 1))
        .orderBy("report_date")
    )


def aggregate_daily_metrics(calls: DataFrame, dimension: str) -> DataFrame:
    """Aggregate calls, conversions and revenue by day and non-null ``dimension``, such as rep."""
    return (
        filter_not_null(calls, dimension)
        .groupBy("report_date", dimension)
        .agg(*aggregate_metrics(*RESULT_METRICS))
    )


def compare_territories(sales_log: DataFrame) -> DataFrame:
    """Return daily metrics per territory, with its revenue share and revenue rank for the day."""
    day_window = Window.partitionBy("report_date")
    day_revenue = F.sum("revenue").over(day_window).cast("double")
    return (
        filter_valid_calls(filter_not_null(sales_log, "territory"))
        .groupBy("report_date", "territory")
        .agg(*aggregate_metrics("total_calls", "converted", "revenue"))
        .withColumns(
            {
                "conversion_rate": percent("converted", "total_calls"),
                "revenue_share": try_divide(col("revenue").cast("double"), day_revenue),
                "revenue_rank": rank().over(day_window.orderBy(desc("revenue"))),
            }
        )
    )


def find_top_and_struggling_reps(sales_log: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's top reps by conversions, and those who called most without converting."""
    has_conversions = col("conversions") > 0
    candidates = (
        aggregate_daily_metrics(filter_valid_calls(sales_log), "rep_name")
        .filter(col("calls") > 0)
        .withColumns(
            {
                "list_name": when(has_conversions, "top").otherwise("struggling"),
                "_first_by": -when(has_conversions, col("conversions")).otherwise(
                    col("calls")
                ),
                "_then_by": when(has_conversions, -col("revenue")),
            }
        )
    )
    partition_keys = ["report_date", "list_name"]
    sort_keys = ["_first_by", "_then_by", "rep_name"]
    ranked = with_row_number(
        candidates, partition_keys, sort_keys, "list_position", top_n
    )
    return ranked.select(*partition_keys, "list_position", "rep_name", *RESULT_METRICS)


def compute_campaign_trends(sales_log: DataFrame) -> DataFrame:
    """Return weekly and monthly campaign metrics, with changes between consecutive periods."""
    week = trunc("report_date", "week")
    month = trunc("report_date", "month")
    grains = [
        {
            "grain": "week",
            "period_start": week,
            "_before": date_sub(week, DAYS_PER_WEEK),
        },
        {"grain": "month", "period_start": month, "_before": add_months(month, -1)},
    ]
    campaign_window = Window.partitionBy("grain", "campaign_type").orderBy(
        "period_start"
    )

    def compute_change(metric: str) -> Column:
        is_consecutive = lag("period_start").over(campaign_window) == col("_before")
        return when(is_consecutive, col(metric) - lag(metric).over(campaign_window))

    return (
        aggregate_daily_metrics(filter_valid_calls(sales_log), "campaign_type")
        .select("*", explode_variants(grains))
        .groupBy("grain", "period_start", "campaign_type", "_before")
        .agg(*roll_up_metrics(*RESULT_METRICS))
        .withColumns(
            {
                "conversion_rate": percent("conversions", "calls"),
                "calls_change": compute_change("calls"),
                "revenue_change": compute_change("revenue").cast(MONEY),
            }
        )
        .drop("_before")
    )


def compute_rep_trailing_week(sales_log: DataFrame) -> DataFrame:
    """Return each rep's rolling metrics over seven calendar days, for every day they worked."""
    rep_window = Window.partitionBy("rep_name").orderBy("_day_number")
    rolling_window = rep_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return (
        aggregate_daily_metrics(filter_valid_calls(sales_log), "rep_name")
        .withColumn("_day_number", unix_date("report_date"))
        .select(
            "rep_name",
            "report_date",
            F.sum("calls").over(rolling_window).alias("calls"),
            F.sum("conversions").over(rolling_window).alias("conversions"),
            F.sum("revenue").over(rolling_window).cast(MONEY).alias("revenue"),
        )
        .withColumn("conversion_rate", percent("conversions", "calls"))
    )


def build_kpi_cube(sales_log: DataFrame) -> DataFrame:
    """Aggregate KPIs by month, territory and campaign, including all subtotals.

    ``total_level`` is a bitmask: 4, 2 and 1 mark totals over months, territories and campaigns.
    Calls are pre-aggregated by rep and dimensions, leaving few rows per rep, then repartitioned by
    rep so that the eightfold explode and the distinct rep count need no large shuffle of their own.
    """
    dimensions = {"period": 4, "territory": 2, "campaign_type": 1}
    level = col("total_level")
    labels = {
        name: when(level.bitwiseAND(bit) > 0, TOTAL_LABEL).otherwise(col(name))
        for name, bit in dimensions.items()
    }
    return (
        filter_valid_calls(sales_log)
        .fillna(NULL_LABEL, subset=["territory", "campaign_type"])
        .groupBy("rep_name", *dimensions)
        .agg(*aggregate_metrics(*DAILY_METRICS))
        .repartition("rep_name")
        .withColumn("total_level", explode(sequence(lit(0), lit(7))))
        .withColumns(labels)
        .groupBy("rep_name", level, *dimensions)
        .agg(*roll_up_metrics(*DAILY_METRICS))
        .groupBy(level, *dimensions)
        .agg(*roll_up_metrics(*DAILY_METRICS), count("rep_name").alias("active_reps"))
    )
