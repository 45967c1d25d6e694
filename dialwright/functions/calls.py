"""Sales log aggregations shared by the batch reports and streaming jobs.

There are two call counts: ``total_calls`` counts all rows, and ``calls`` counts rows with a
non-null outcome. Outcomes are matched exactly and do not form a cumulative funnel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from dialwright.functions.numbers import percent, round_exact, sum_money

# Outcomes where the call reached a contact.
CONNECTED = "Connected"
QUALIFIED = "Qualified"
CONVERTED = "Converted"

DAILY_METRICS = ("total_calls", "connects", "qualified", "converted", "revenue")
RESULT_METRICS = ("calls", "conversions", "revenue")


def is_converted() -> Column:
    """Return whether a call ended in a sale."""
    return col("outcome") == CONVERTED


_METRIC_AGGREGATES = {
    "total_calls": lambda: count("*"),
    "calls": lambda: count("outcome"),
    "connects": lambda: count_if(col("outcome") == CONNECTED),
    "qualified": lambda: count_if(col("outcome") == QUALIFIED),
    "converted": lambda: count_if(is_converted()),
    "conversions": lambda: count_if(is_converted()),
    "revenue": lambda: sum_money("revenue"),
}


def aggregate_metrics(*names: str) -> list[Column]:
    """Return the aggregate expression for each metric, aliased to the metric name."""
    return [_METRIC_AGGREGATES[name]().alias(name) for name in names]


def roll_up_metrics(*names: str) -> list[Column]:
    """Return aggregate expressions that roll up the given metrics from a finer grain."""
    return [
        (sum_money(name) if name == "revenue" else F.sum(name)).alias(name)
        for name in names
    ]


def reported_rate(numerator: Column | str, calls: Column | str) -> Column:
    """Compute a daily report percentage, rounded to 1 decimal place, or 0 if there are no calls."""
    return coalesce(round_exact(percent(numerator, calls), 1), lit(0.0))


def daily_rates() -> dict[str, Column]:
    """Return the conversion and connect rates derived from ``DAILY_METRICS``."""
    return {
        "conversion_rate": reported_rate("converted", "total_calls"),
        "connect_rate": reported_rate("connects", "total_calls"),
    }
