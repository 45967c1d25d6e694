"""Monthly commission statements and derived payroll reports.

The sales log is always aggregated by month, rep and territory before joining rules, so a hot key,
such as a pooled dialer with a third of all calls, does not skew the join.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    last_day,
    lit,
    posexplode,
    raise_error,
    struct,
    substring,
    when,
)

from dialwright.functions.commission import (
    FALLBACK_RULE,
    REVENUE_TYPES,
    RULE_FIELDS,
    commission,
    goal_attainment,
    revenue_sums,
    total_commission,
)
from dialwright.functions.numbers import MONEY, sum_money
from dialwright.operators.cleaning import filter_not_null
from dialwright.periods import month_end
from dialwright.plans.logs import filter_valid_calls

PAYEE_KEY = ("rep_name", "territory")
STATEMENT_KEY = (*PAYEE_KEY, "period")
INVALID_RULE_MESSAGE = "the commission plan lacks a rate or weight for: "


def payable_calls(
    sales_log: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return commission-eligible calls: those with a date, a rep and a territory."""
    return filter_valid_calls(
        filter_not_null(sales_log, *PAYEE_KEY), start_date, end_date
    )


def monthly_revenue(
    sales_log: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Sum retention and acquisition revenue for each rep, territory and month with calls."""
    calls = payable_calls(sales_log, start_date, end_date)
    return calls.groupBy(*STATEMENT_KEY).agg(*revenue_sums())


def with_commission_rule(
    df: DataFrame, rules: DataFrame, rule_column: str = "rule"
) -> DataFrame:
    """Add the territory's commission rule as a struct, or the fallback if the plan has none.

    The struct holds the five numeric rule fields, a ``usable`` flag, and a ``listed`` flag that
    indicates whether the territory is in the plan.
    """
    rule_struct = struct(*RULE_FIELDS, "usable", lit(True).alias("listed"))
    defaults = {**FALLBACK_RULE, "usable": True, "listed": False}
    fallback = struct(*(lit(value).alias(field) for field, value in defaults.items()))
    joined = df.join(
        rules.select("territory", rule_struct.alias(rule_column)), "territory", "left"
    )
    return joined.select(
        *df.columns, coalesce(rule_column, fallback).alias(rule_column)
    )


def require_valid_rule(rule_column: str = "rule") -> Column:
    """Return the rule column, failing the job on an invalid rule to prevent silent null payouts."""
    error = raise_error(concat(lit(INVALID_RULE_MESSAGE), "territory"))
    return when(col(rule_column)["usable"], col(rule_column)).otherwise(error)


def statements(revenue_with_rules: DataFrame) -> DataFrame:
    """Compute commission and goal attainment per rep, territory and month.

    Expects ``monthly_revenue`` output passed through ``with_commission_rule``. A rep with multiple
    territories has one row per territory, each measured against the full goals.
    """
    rule = col("rule")
    return revenue_with_rules.withColumn("rule", require_valid_rule()).select(
        *STATEMENT_KEY,
        *(f"{kind}_revenue" for kind in REVENUE_TYPES),
        *(commission(rule, kind).alias(f"{kind}_commission") for kind in REVENUE_TYPES),
        total_commission(rule).alias("total_commission"),
        *(
            goal_attainment(rule, kind).alias(f"{kind}_goal_pct")
            for kind in REVENUE_TYPES
        ),
    )


def sort_statements(statements_df: DataFrame) -> DataFrame:
    """Sort statements by period, then commission descending, then rep and territory."""
    return statements_df.orderBy("period", desc("total_commission"), *PAYEE_KEY)


def commission_totals(statements_df: DataFrame) -> DataFrame:
    """Sum the commission owed per period, using the rounded amounts shown on the statements."""
    return statements_df.groupBy("period").agg(
        count("*").alias("statements"),
        count_distinct("rep_name").alias("reps"),
        sum_money(col("total_commission").cast(MONEY)).alias("total_commission"),
    )


def with_year_to_date(statements_df: DataFrame) -> DataFrame:
    """Return statements with the calendar year-to-date commission per rep and territory."""
    ytd_window = Window.partitionBy(
        *PAYEE_KEY, substring("period", 1, len("YYYY"))
    ).orderBy("period")
    ytd_total = F.sum(col("total_commission").cast(MONEY)).over(ytd_window)
    return statements_df.select(
        *STATEMENT_KEY,
        "retention_revenue",
        "acquisition_revenue",
        "total_commission",
        ytd_total.cast(MONEY).alias("ytd_total"),
    )


def projected_earnings(
    sales_log: DataFrame, rules: DataFrame, today: date
) -> DataFrame:
    """Compute each rep's month-to-date and year-to-date commission, with run-rate projections."""
    revenue = monthly_revenue(sales_log, date(today.year, 1, 1), today)
    statements_df = statements(with_commission_rule(revenue, rules))
    amount = col("total_commission").cast(MONEY)
    totals_to_date = statements_df.groupBy("rep_name").agg(
        sum_money(when(col("period") == f"{today:%Y-%m}", amount)).alias(
            "month_to_date"
        ),
        sum_money(amount).alias("year_to_date"),
    )
    mtd_total, ytd_total = (
        col(f"{span}_to_date").cast("double") for span in ("month", "year")
    )
    days_in_year = 365 + calendar.isleap(today.year)
    return totals_to_date.withColumns(
        {
            "projected_month": mtd_total * month_end(today).day / today.day,
            "projected_year": ytd_total * days_in_year / today.timetuple().tm_yday,
        }
    )


def plan_comparison(
    revenue: DataFrame, current: DataFrame, proposed: DataFrame
) -> DataFrame:
    """Compare total commission per rep and territory under the current and proposed plans."""
    revenue_with_rules = with_commission_rule(
        with_commission_rule(revenue, current, "current"), proposed, "proposed"
    )
    totals = (
        sum_money(total_commission(require_valid_rule(plan)).cast(MONEY)).alias(
            f"{plan}_commission"
        )
        for plan in ("current", "proposed")
    )
    difference = col("proposed_commission") - col("current_commission")
    return (
        revenue_with_rules.groupBy(*PAYEE_KEY)
        .agg(count("*").alias("months"), *totals)
        .withColumn("difference", difference.cast(MONEY))
    )


def true_ups(sales_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the commission to pay or claw back for late-arriving rows loaded after month end."""
    on_time = col("on_time")
    revenue = (
        payable_calls(sales_log)
        .withColumn("on_time", col("loaded_at").cast("date") <= last_day("report_date"))
        .groupBy(*STATEMENT_KEY)
        .agg(
            *revenue_sums(),
            *revenue_sums(on_time, "paid_"),
            count_if(~on_time).alias("late_rows"),
        )
    )
    paid = total_commission(require_valid_rule(), "paid_").cast(MONEY)
    owed = total_commission(require_valid_rule()).cast(MONEY)
    return (
        with_commission_rule(revenue.filter(col("late_rows") > 0), rules)
        .filter(paid != owed)
        .select(
            "period",
            *PAYEE_KEY,
            paid.alias("paid_commission"),
            owed.alias("owed_commission"),
            (owed - paid).cast(MONEY).alias("true_up"),
            "late_rows",
        )
    )


def adjustments(statement_versions: DataFrame, last_version: int) -> DataFrame:
    """Return commission changes between consecutive statement versions (``version`` starts at 1).

    Each row has ``previous_commission``, ``commission`` and their difference, ``adjustment``. A rep
    missing from a version counts as 0, so adjustments always sum to the last version's commission.
    Each statement is exploded into its own version and the next to avoid a self-join.
    """
    amount = col("total_commission").cast(MONEY)
    version = col("version")
    exploded = statement_versions.select(
        "rep_name",
        "territory",
        "period",
        amount.alias("amount"),
        posexplode(array(version, version + 1)).alias("age", "version"),
    )
    current, previous = (
        sum_money(when(col("age") == lag, col("amount"))) for lag in (0, 1)
    )
    return (
        exploded.filter(version <= last_version)
        .groupBy("rep_name", "territory", "period", version)
        .agg(
            previous.alias("previous_commission"),
            current.alias("commission"),
            (current - previous).cast(MONEY).alias("adjustment"),
        )
        .filter(col("adjustment") != 0)
    )
