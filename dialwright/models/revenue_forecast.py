"""Forecast daily revenue per territory using a weekly trend and day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from dialwright.functions.calls import aggregate_metrics
from dialwright.operators.cleaning import filter_not_null
from dialwright.periods import month_end
from dialwright.plans.logs import filter_valid_calls
from dialwright.plans.trends import DAYS_PER_WEEK

MIN_TREND_WEEKS = 8


def forecast_revenue(
    sales_log: DataFrame, month: date, half_life_weeks: float = 26
) -> DataFrame:
    """Return daily forecast and actual revenue in ``month`` for each territory with prior history.

    Weekly revenue is forecast by a weighted least-squares fit to all of a territory's weekly
    totals, with weights that halve every ``half_life_weeks``. It is then allocated by each
    weekday's historical share of revenue. All territories are fitted in a single aggregation,
    and weeks without sales count as zero.
    """
    first_day = month.replace(day=1)
    last_day = month_end(month)
    day = col("report_date")
    week = _week_number(day, first_day)
    weighted_revenue = when(
        week < 0, col("revenue") * _decay_weight(week, half_life_weeks)
    ).otherwise(0)
    weekday_totals = (
        F.sum(when(F.weekday(day) == weekday, weighted_revenue))
        for weekday in range(DAYS_PER_WEEK)
    )
    actuals = collect_list(when(week >= 0, struct(day, "revenue")))
    territory_stats = (
        filter_valid_calls(filter_not_null(sales_log, "territory"), last_day=last_day)
        .groupBy("territory", day)
        .agg(*aggregate_metrics("revenue"))
        .groupBy("territory")
        .agg(
            (-F.min(week)).alias("weeks"),
            F.sum(weighted_revenue).alias("total"),
            F.sum(weighted_revenue * week).alias("total_times_week"),
            array(*(greatest(total, lit(0.0)) for total in weekday_totals)).alias(
                "weekdays"
            ),
            map_from_entries(actuals).alias("booked"),
        )
        .filter(col("weeks") > 0)
    )

    forecast_date = col("forecast_date")
    weekday_sum = aggregate("weekdays", lit(0.0), lambda acc, x: acc + x)
    weekday_share = try_divide(get("weekdays", F.weekday(forecast_date)), weekday_sum)
    weekly_revenue = _fitted_weekly_revenue(
        _week_number(forecast_date, first_day), half_life_weeks
    )
    forecast = greatest(weekly_revenue * weekday_share, lit(0.0))
    days = explode(sequence(lit(first_day), lit(last_day)))
    return territory_stats.withColumn("forecast_date", days).select(
        "territory",
        forecast_date,
        forecast.alias("forecast_revenue"),
        coalesce(try_element_at("booked", forecast_date), lit(0)).alias(
            "actual_revenue"
        ),
    )


def _week_number(day: Column, first_day: date) -> Column:
    """Return the week offset from the forecast's first day; the last week of history is -1."""
    return floor(datediff(day, lit(first_day)) / DAYS_PER_WEEK).cast("int")


def _decay_weight(week: Column, half_life_weeks: float) -> Column:
    return F.pow(lit(2.0), week / half_life_weeks)


def _fitted_weekly_revenue(week: Column, half_life_weeks: float) -> Column:
    """Evaluate the fitted trend at ``week``, using the weighted mean if history is too short."""
    n_weeks, total = col("weeks"), col("total")

    def compute_weighted_moment(power: int) -> Column:
        return aggregate(
            sequence(-n_weeks, lit(-1)),
            lit(0.0),
            lambda acc, past_week: acc
            + _decay_weight(past_week, half_life_weeks) * past_week**power,
        )

    total_weight, first_moment, second_moment = map(compute_weighted_moment, range(3))
    mean_week = first_moment / total_weight
    sum_squared_deviations = second_moment - first_moment * mean_week
    slope = try_divide(
        col("total_times_week") - total * mean_week, sum_squared_deviations
    )
    return total / total_weight + when(
        n_weeks >= MIN_TREND_WEEKS, slope * (week - mean_week)
    ).otherwise(0.0)
