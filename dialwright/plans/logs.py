"""Filtered views of the sales log and activities, used as inputs by most plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dialwright.functions.dates import year_month
from dialwright.functions.numbers import MONEY
from dialwright.operators.cleaning import (
    filter_not_null,
    filter_valid_dates,
    with_optional_columns,
)
from dialwright.plans.master import CHANNELS
from dialwright.sources.schemas import CALL_DAY


def filter_valid_calls(
    sales_log: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Keep calls with a valid date in range, adding ``call_time``, ``report_date`` and ``period``.

    Missing revenue or campaign columns are added as nulls. If the log is partitioned by
    ``call_day``, partitions outside the date range are pruned.
    """
    if (CALL_DAY, "date") in sales_log.dtypes and (first_day or last_day):
        date_bounds = (
            lit(day.isoformat())
            for day in (first_day or date.min, last_day or date.max)
        )
        sales_log = sales_log.filter(
            col(CALL_DAY).between(*(day.cast("date") for day in date_bounds))
        )
    normalized_log = with_optional_columns(
        sales_log, {"revenue": MONEY, "campaign_type": "string"}
    )
    call_date = col("call_date")
    return filter_valid_dates(
        normalized_log, "call_date", "call_time", first_day, last_day
    ).withColumns(
        {
            "revenue": col("revenue").cast(MONEY),
            "report_date": call_date.try_cast("date"),
            "period": year_month(call_date),
        }
    )


def filter_valid_activities(
    activities: DataFrame, last_day: date | None = None
) -> DataFrame:
    """Keep activities that have an account ID and a valid date.

    Adds ``activity_time`` and ``activity_day``.
    """
    with_account = filter_not_null(activities, "account_id")
    valid_activities = filter_valid_dates(
        with_account, "activity_date", "activity_time", last_day=last_day
    )
    return valid_activities.withColumn(
        "activity_day", col("activity_date").try_cast("date")
    )


def filter_touchpoints(
    activities: DataFrame, last_day: date | None = None
) -> DataFrame:
    """Keep valid customer-facing activities: calls, emails and meetings."""
    touchpoints = activities.filter(col("activity_type").isin(*CHANNELS.values()))
    return filter_valid_activities(touchpoints, last_day)
