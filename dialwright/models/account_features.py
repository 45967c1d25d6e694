"""Build point-in-time account features and outcome labels for each prediction horizon."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from dialwright.functions.calls import is_converted
from dialwright.functions.dates import month_start
from dialwright.functions.generators import explode_variants
from dialwright.functions.lookups import lookup
from dialwright.functions.numbers import sum_money
from dialwright.models.training import log_features, traits
from dialwright.operators.cleaning import filter_not_null
from dialwright.periods import ONE_DAY
from dialwright.plans.logs import filter_valid_activities, filter_valid_calls
from dialwright.plans.master import CHANNELS, get_unique_accounts

RECENT_DAYS = 30
INACTIVITY_DAYS = 60
# Lookback window for the time-decayed call and activity counts.
PACE_MONTHS = 4

CATEGORIES = ("campaign_type", "industry")
ATTRIBUTE_FEATURES = (
    "log_company_size",
    "no_company_size",
    "log_revenue_potential",
    "no_revenue_potential",
    "past_rate",
    "no_past_rate",
)
ACCOUNT_FEATURES = (
    *ATTRIBUTE_FEATURES,
    "call_pace",
    "conversion_share",
    "activity_pace",
    "recent_activity",
    "silence",
)


@dataclass(frozen=True)
class Horizon:
    """A prediction's cutoff date and label window.

    Features use only data from before the cutoff. Any gap between the cutoff and ``first_day`` is
    the action window, in which a rep can act on the prediction.
    """

    cut_off: date
    first_day: date
    last_day: date


def attribute_features() -> dict[str, Column]:
    """Build an account's ``ATTRIBUTE_FEATURES``, normalizing rates entered as percentages."""
    raw_rate = col("historical_conversion_rate")
    rate = when(raw_rate.between(0, 1), raw_rate).when(
        raw_rate.between(1, 100), raw_rate / 100
    )
    return {
        **log_features("company_size"),
        **log_features("revenue_potential"),
        "past_rate": coalesce(rate, lit(0.0)),
        "no_past_rate": rate.isNull().cast("double"),
    }


def build_account_examples(
    accounts: DataFrame,
    activities: DataFrame,
    sales_log: DataFrame,
    horizons: Sequence[Horizon],
) -> DataFrame:
    """Build one example per account and horizon, with each horizon identified by ``cut_off``.

    Each row contains the ``ACCOUNT_FEATURES`` and ``traits`` as of the cutoff, the type of the
    first touch in the action window as ``step``, and the labels ``converted`` and ``revenue``.
    Each log is scanned and shuffled once for all horizons.
    """
    latest_horizon = max(horizons, key=lambda horizon: horizon.cut_off)
    valid_calls = filter_valid_calls(
        filter_not_null(sales_log, "account_id"), last_day=latest_horizon.last_day
    )
    valid_activities = filter_valid_activities(
        activities, latest_horizon.first_day - ONE_DAY
    )
    per_horizon = explode_variants(
        {"cut_off": horizon.cut_off, "log": col("logs")[i], "crm": col("crms")[i]}
        for i, horizon in enumerate(horizons)
    )
    return (
        get_unique_accounts(accounts)
        .join(
            _aggregate_per_account(valid_calls, _call_metrics, horizons, "logs"),
            "account_id",
            "left",
        )
        .join(
            _aggregate_per_account(
                valid_activities, _activity_metrics, horizons, "crms"
            ),
            "account_id",
            "left",
        )
        .withColumns(attribute_features())
        .select("*", per_horizon)
        .withColumns(_history_features())
        .select(
            "account_id",
            "cut_off",
            *ACCOUNT_FEATURES,
            *CATEGORIES,
            traits(*CATEGORIES),
            "crm.step",
            coalesce("log.converted", lit(False)).alias("converted"),
            coalesce("log.revenue", lit(0)).alias("revenue"),
        )
    )


def get_distinct_months(df: DataFrame, time_col: str) -> list[date]:
    """Return the sorted start dates of the calendar months present in ``time_col``."""
    return sorted(
        month for (month,) in df.select(month_start(col(time_col))).distinct().collect()
    )


def with_cold_start_traits(examples: DataFrame, months: Sequence[date]) -> DataFrame:
    """Add an indicator for each of a log's first months, when all accounts appear inactive.

    The last month never gets one, so it provides a baseline for predicting the next month.
    """
    is_cold_start = col("cut_off").isin(*months[:-1][:PACE_MONTHS])
    month_traits = when(is_cold_start, traits("cut_off")).otherwise(array())
    return examples.withColumn("traits", concat("traits", month_traits))


def _aggregate_per_account(
    df: DataFrame,
    metrics_fn: Callable[[Horizon], Column],
    horizons: Sequence[Horizon],
    output_col: str,
) -> DataFrame:
    return df.groupBy("account_id").agg(
        array(*map(metrics_fn, horizons)).alias(output_col)
    )


def _decayed_count(day: Column, cut_off: date) -> Column:
    """Count rows before the cutoff with linear decay, so longer logs do not inflate the count."""
    age_days = datediff(lit(cut_off), day)
    lookback_days = PACE_MONTHS * RECENT_DAYS
    return F.sum(when(age_days > 0, greatest(lookback_days - age_days, lit(0)))) / (
        lookback_days / 2
    )


def _call_metrics(horizon: Horizon) -> Column:
    day = col("report_date")
    before_cut_off = day < horizon.cut_off
    in_label_window = day.between(horizon.first_day, horizon.last_day)
    return struct(
        _decayed_count(day, horizon.cut_off).alias("pace"),
        count_if(before_cut_off).alias("calls"),
        count_if(before_cut_off & is_converted()).alias("conversions"),
        bool_or(in_label_window & is_converted()).alias("converted"),
        sum_money(when(in_label_window, col("revenue"))).alias("revenue"),
    )


def _activity_metrics(horizon: Horizon) -> Column:
    day = col("activity_day")
    age_days = datediff(lit(horizon.cut_off), day)
    # One integer sort key orders touches by day, then strongest channel, and encodes their type.
    activity_types = list(reversed(CHANNELS.values()))
    type_rank = lookup(
        col("activity_type"), {name: i for i, name in enumerate(activity_types)}
    )
    first_touch = F.min(
        when(
            (age_days <= 0) & (day < horizon.first_day),
            type_rank - age_days * len(activity_types),
        )
    )
    return struct(
        _decayed_count(day, horizon.cut_off).alias("pace"),
        count_if(age_days.between(1, RECENT_DAYS)).alias("recent"),
        F.min(when(age_days > 0, age_days)).alias("silent_days"),
        get(lit(activity_types), first_touch % len(activity_types)).alias("step"),
    )


def _history_features() -> dict[str, Column]:
    def zero_if_null(col_name: str) -> Column:
        return coalesce(col_name, lit(0))

    return {
        "call_pace": log(zero_if_null("log.pace") + 2),
        # Additive smoothing with a prior of one conversion in nine calls.
        "conversion_share": log(
            (zero_if_null("log.conversions") + 1) / (zero_if_null("log.calls") + 9)
        ),
        "activity_pace": log1p(zero_if_null("crm.pace")),
        "recent_activity": log1p(zero_if_null("crm.recent")),
        "silence": least("crm.silent_days", lit(INACTIVITY_DAYS)) / INACTIVITY_DAYS,
    }
