"""Metrics computed from sketches and value counts to avoid shuffling the full log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from dialwright.functions.calls import CONNECTED, CONVERTED, QUALIFIED, is_converted
from dialwright.functions.dates import year_month
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.quantiles import exact_quantiles
from dialwright.plans.logs import filter_valid_calls

ALL_PERIODS = "all"

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_REACH_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.025% of its input rows.
_MAX_TRACKED_ACCOUNTS = 10_000
# About the square root of the number of tasks that scan 100 TB.
_SKETCH_MERGE_GROUPS = 1_000


def build_daily_reach_sketches(sales_log: DataFrame) -> DataFrame:
    """Count connected calls and build an HLL sketch of their accounts, per territory and day."""
    connected_calls = sales_log.filter(
        col("outcome").isin(CONNECTED, QUALIFIED, CONVERTED)
    )
    return (
        filter_valid_calls(filter_not_null(connected_calls, "territory", "account_id"))
        .groupBy("territory", "report_date")
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg("account_id", _REACH_SKETCH_BITS).alias("accounts_sketch"),
        )
    )


def accounts_reached(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts reached per territory, by month and across all periods.

    Expects the output of ``build_daily_reach_sketches``.
    """
    return (
        daily_sketches.withColumn("period", year_month(col("report_date")))
        .groupingSets([["territory", "period"], ["territory"]], "territory", "period")
        .agg(
            F.sum("calls").alias("calls"),
            hll_sketch_estimate(hll_union_agg("accounts_sketch")).alias(
                "accounts_reached"
            ),
        )
        .fillna(ALL_PERIODS, subset=["period"])
    )


def compute_sale_size_percentiles(sales_log: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 sale amounts per territory and revenue type.

    Amounts in cents have limited cardinality, so the value counts stay small as the log grows.
    """
    keys = ["territory", "revenue_type"]
    sales = filter_not_null(sales_log, *keys).filter(
        is_converted() & (col("revenue") > 0)
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return exact_quantiles(sales, keys, "revenue", "conversions", quantiles)


def find_most_contacted_accounts(
    activities: DataFrame, min_share: float = 0.0025
) -> DataFrame:
    """Find accounts whose estimated share of all activities is at least ``min_share``.

    Each task emits one frequent-items sketch, so raw account IDs are not shuffled. The sketches are
    merged in two stages so that no single task receives them all.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = lit(max(top_k, _MAX_TRACKED_ACCOUNTS))
    sketch = call_function(
        "approx_top_k_accumulate", col("account_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    total = col("total_activities")
    return (
        filter_not_null(activities, "account_id")
        .select(
            "account_id", (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("activities"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(
            merged_sketch.alias("sketch"), F.sum("activities").alias("total_activities")
        )
        .select(
            inline(frequent_items).alias("account_id", "estimated_activities"), total
        )
        .filter(col("estimated_activities") >= total * min_share)
    )
