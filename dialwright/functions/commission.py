"""Compute commission and goal attainment from monthly revenue and a territory's rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from dialwright.functions.numbers import percent, round_scaled, sum_money

# Commissionable revenue types, keyed by column prefix.
REVENUE_TYPES = {"retention": "Retention", "acquisition": "Acquisition"}

# Default rule for territories missing from the plan. Applied as a whole, never merged per field.
FALLBACK_RULE = {
    "retention_weight": 0.6,
    "acquisition_weight": 0.4,
    "retention_goal": 50000.0,
    "acquisition_goal": 30000.0,
    "base_rate": 0.08,
}
RULE_FIELDS = tuple(FALLBACK_RULE)


def revenue_sums(condition: Column | None = None, prefix: str = "") -> list[Column]:
    """Return a revenue sum per commissionable type, optionally filtered by ``condition``."""
    revenue = col("revenue") if condition is None else when(condition, col("revenue"))
    return [
        sum_money(when(col("revenue_type") == label, revenue)).alias(
            f"{prefix}{revenue_type}_revenue"
        )
        for revenue_type, label in REVENUE_TYPES.items()
    ]


def _unrounded_commission(rule: Column, revenue_type: str, prefix: str = "") -> Column:
    revenue = col(f"{prefix}{revenue_type}_revenue").cast("double")
    return revenue * rule["base_rate"] * rule[f"{revenue_type}_weight"]


def commission(rule: Column, revenue_type: str) -> Column:
    """Compute the commission for one revenue type, rounded to the cent."""
    return round_scaled(_unrounded_commission(rule, revenue_type), 2)


def total_commission(rule: Column, prefix: str = "") -> Column:
    """Sum both commissions, then round; may differ by a cent from the sum of the rounded parts."""
    retention, acquisition = (
        _unrounded_commission(rule, revenue_type, prefix)
        for revenue_type in REVENUE_TYPES
    )
    return round_scaled(retention + acquisition, 2)


def goal_attainment(rule: Column, revenue_type: str) -> Column:
    """Compute revenue as a percentage of goal, to 1 decimal (0 if no goal). Never affects pay."""
    attainment = percent(
        col(f"{revenue_type}_revenue").cast("double"), rule[f"{revenue_type}_goal"]
    )
    return coalesce(round_scaled(attainment, 1), lit(0.0))
