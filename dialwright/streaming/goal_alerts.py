"""Emit a single alert when a rep reaches a monthly retention or acquisition goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dialwright.functions.commission import REVENUE_TYPES
from dialwright.functions.lookups import lookup
from dialwright.functions.numbers import MONEY, sum_money
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.ranking import keep_first_per_key
from dialwright.operators.sequences import running_total, scan_groups
from dialwright.operators.skew import HotKeys
from dialwright.plans.compensation import payable_calls, with_commission_rule
from dialwright.sources.commission_plans import CURRENT_PLAN, read_plan
from dialwright.sources.incremental import AppendTable, KeyedTable
from dialwright.sources.schemas import SALES_LOG
from dialwright.sources.workspace import materialize
from dialwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    read_export_stream,
    run_foreach_batch,
)

GOAL_KEY = ["period", "rep_name", "territory", "revenue_type"]
ARRIVAL_ORDER = ("loaded_at", "src_order")

_KEY_SCHEMA = ", ".join(f"{name} string" for name in GOAL_KEY)
_BALANCE_SCHEMA = f"{_KEY_SCHEMA}, revenue {MONEY}"
_ALERT_SCHEMA = f"{_KEY_SCHEMA}, goal double, src_order bigint, loaded_at timestamp_ntz, revenue_so_far {MONEY}"


def raise_goal_alerts(
    spark: SparkSession,
    log_path: str,
    plan_path: str,
    output_folder: str,
    pace: TriggerOptions = AVAILABLE_NOW,
    plan_name: str = CURRENT_PLAN,
) -> DataFrame:
    """Append an alert to ``outbox`` for each goal reached, and return the outbox. Nothing is sent.

    Files must arrive in ``loaded_at`` order; rows within a batch may be in any order. A later
    refund does not retract an alert or allow a second one for the same goal.
    """
    rules = read_plan(spark, plan_path, plan_name)
    alert_schema = StructType.fromDDL(_ALERT_SCHEMA)
    outbox = AppendTable(
        spark, f"{output_folder}/outbox", alert_schema, layout="period"
    )
    balances = KeyedTable(
        spark,
        f"{output_folder}/balances",
        StructType.fromDDL(_BALANCE_SCHEMA),
        GOAL_KEY,
    )

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        # Balances are committed last, so a retried batch starts from the same opening balances.
        if balances.has(batch_id):
            return
        sales = materialize(sales, "sales")
        opening_balances = balances.read().join(
            sales.select(GOAL_KEY).distinct(), GOAL_KEY, "left_semi"
        )
        entries = sales.unionByName(opening_balances, allowMissingColumns=True)
        alerts = find_first_sales_reaching_goal(entries, rules)
        outbox.append(batch_id, alerts.join(outbox.read(), GOAL_KEY, "left_anti"))
        balances.upsert(
            batch_id,
            entries.groupBy(GOAL_KEY).agg(sum_money("revenue").alias("revenue")),
        )

    sales_stream = filter_not_null(
        read_export_stream(spark, log_path, SALES_LOG, pace), "revenue"
    )
    payable_sales = payable_calls(
        sales_stream.filter(col("revenue_type").isin(*REVENUE_TYPES.values()))
    )
    run_foreach_batch(
        payable_sales.select(*GOAL_KEY, *ARRIVAL_ORDER, "revenue"),
        process_batch,
        output_folder,
        pace,
    )
    return outbox.read()


def find_first_sales_reaching_goal(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the first sale at which cumulative revenue reaches each goal.

    Opening balances are entries with a null arrival time, so they sort before all sales.
    """
    cumulative_revenue = running_total(col("revenue"))
    running_totals = scan_groups(
        entries, HotKeys.of(entries, GOAL_KEY), ARRIVAL_ORDER, so_far=cumulative_revenue
    )
    goals = {
        label: col("rule")[f"{revenue_type}_goal"]
        for revenue_type, label in REVENUE_TYPES.items()
    }
    goal = col("goal")
    revenue = col("so_far").cast(MONEY)
    sales_meeting_goal = (
        with_commission_rule(filter_not_null(running_totals, "src_order"), rules)
        .withColumn("goal", lookup(col("revenue_type"), goals))
        .filter((goal != 0) & (revenue >= goal))
        .select(*GOAL_KEY, goal, *ARRIVAL_ORDER, revenue.alias("revenue_so_far"))
    )
    return keep_first_per_key(sales_meeting_goal, GOAL_KEY, ARRIVAL_ORDER)
