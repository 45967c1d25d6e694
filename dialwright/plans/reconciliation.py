"""Payroll reconciliation: classify each booked sale as paid, paid again, or unpaid with a reason.

A sale is paid again if it duplicates an earlier log row, ignoring ``src_order`` and ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from dialwright.functions.calls import roll_up_metrics
from dialwright.functions.commission import (
    REVENUE_TYPES,
    revenue_sums,
    total_commission,
)
from dialwright.functions.date_formats import DECLARED_FORMATS
from dialwright.functions.dates import year_month
from dialwright.functions.generators import explode_variants
from dialwright.functions.lookups import column
from dialwright.functions.numbers import MONEY, sum_money
from dialwright.operators.cleaning import column_as_timestamp
from dialwright.operators.skew import HotKeys, join_lookup
from dialwright.plans.compensation import require_valid_rule, with_commission_rule
from dialwright.sources.workspace import materialize

PAID, PAID_AGAIN = "paid", "paid_again"
NO_TERRITORY, UNKNOWN_PERIOD = "(none)", "unknown"


def summary(sales_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate row counts, revenue and potential commission by period, territory and status.

    A sale with an invalid date is assigned to its intended month if a declared format parses it.
    Duplicate rows are counted before the shuffle, so they are never gathered into a single task.
    """
    log_rows = col("log_rows")
    original_and_duplicates = explode_variants(
        [
            {"repeats": False, "log_rows": 1},
            {"repeats": True, "log_rows": col("_copies") - 1},
        ]
    )
    month = year_month(column_as_timestamp(sales_log, "call_date", DECLARED_FORMATS))
    totals = (
        sales_log.groupBy(*_business_columns(sales_log))
        .agg(count("*").alias("_copies"))
        .select(
            "call_date",
            "rep_name",
            "territory",
            "revenue_type",
            "revenue",
            original_and_duplicates,
        )
        .filter(log_rows > 0)
        .withColumn("revenue", col("revenue") * log_rows)
        .groupBy(
            coalesce(month, lit(UNKNOWN_PERIOD)).alias("period"),
            coalesce("territory", lit(NO_TERRITORY)).alias("territory"),
            _payment_status(sales_log, col("repeats")).alias("status"),
        )
        .agg(*roll_up_metrics("log_rows", "revenue"), *revenue_sums())
    )
    commission = total_commission(require_valid_rule()).cast(MONEY).alias("commission")
    return with_commission_rule(totals, rules).select(
        "period", "territory", "status", "log_rows", "revenue", commission
    )


def find_payroll_exceptions(sales_log: DataFrame) -> DataFrame:
    """Return the rows whose revenue is not paid exactly once, each with its ``status``."""
    sale_key = struct(*_business_columns(sales_log))
    sales = sales_log.filter(col("revenue") != 0).withColumn("_sale", sale_key)
    duplicates = (
        sales.groupBy("_sale")
        .agg(F.min("src_order").alias("_first"), F.max("src_order").alias("_last"))
        .filter(col("_first") < col("_last"))
    )
    return (
        join_lookup(
            sales, materialize(duplicates, "repeats"), HotKeys.of(sales, ["_sale"])
        )
        .withColumn(
            "status", _payment_status(sales_log, col("src_order") > col("_first"))
        )
        .filter(col("status") != PAID)
        .drop("_sale", "_first", "_last")
    )


def find_discrepancies(reconciled: DataFrame, statements: DataFrame) -> DataFrame:
    """Return periods and territories whose paid revenue in ``summary`` differs from statements."""
    group_keys = "period", "territory"
    statement_revenue = sum(
        col(f"{revenue_type}_revenue") for revenue_type in REVENUE_TYPES
    )
    return (
        reconciled.filter(col("status").isin(PAID, PAID_AGAIN))
        .select(*group_keys, "revenue")
        .union(statements.select(*group_keys, -statement_revenue))
        .groupBy(*group_keys)
        .agg(sum_money("revenue").alias("difference"))
        .filter(col("difference") != 0)
    )


def _business_columns(sales_log: DataFrame) -> list[Column]:
    return [column(name) for name in sales_log.drop("src_order", "loaded_at").columns]


def _payment_status(sales_log: DataFrame, is_duplicate: Column) -> Column:
    is_paid_type = col("revenue_type").isin(*REVENUE_TYPES.values())
    return (
        when(column_as_timestamp(sales_log, "call_date").isNull(), "bad_date")
        .when(col("rep_name").isNull(), "no_rep")
        .when(col("territory").isNull(), "no_territory")
        .when(is_paid_type, when(is_duplicate, PAID_AGAIN).otherwise(PAID))
        .otherwise("other_type")
    )
