"""Deal analytics from opportunity state history: open pipeline, stage transitions and wins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from dialwright.functions.dates import (
    SECONDS_PER_DAY,
    month_start,
    year_month,
    seconds_between,
)
from dialwright.functions.generators import explode_variants
from dialwright.functions.numbers import percent, sum_money
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.quantiles import exact_median
from dialwright.operators.ranking import keep_first_per_key
from dialwright.operators.sequences import previous_non_null, scan_groups
from dialwright.operators.skew import HotKeys
from dialwright.plans.master import get_unique_accounts
from dialwright.sources.workspace import materialize

# The stages of a deal, in their usual order.
OPEN_STAGES = ("Prospecting", "Qualification", "Proposal", "Negotiation")
WON = "Closed Won"
LOST = "Closed Lost"

STATE_ORDER = ("modified_at", "src_order")


def is_won() -> Column:
    """Return a null-safe predicate for won deals."""
    return col("stage").eqNullSafe(WON)


def is_open() -> Column:
    """Return a predicate for deals that are neither won nor lost. A null stage counts as open."""
    return ~is_won() & ~col("stage").eqNullSafe(LOST)


def get_latest_states(states: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest state of each deal, optionally also grouped by the ``per`` columns."""
    return keep_first_per_key(
        states, ["opportunity_id", *per], [desc(name) for name in STATE_ORDER]
    )


def account_deals(accounts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Summarize open and won deals per account.

    Includes the stage and probability of each account's largest open deal.
    """
    amount = col("amount")
    totals = {
        "open_deals": count_if(is_open()),
        "won_deals": count_if(is_won()),
        "open_amount": sum_money(when(is_open(), amount)),
        "won_amount": sum_money(when(is_won(), amount)),
        "weighted_open_amount": _weighted_sum(is_open()),
    }
    amount_desc_key = struct(
        amount.isNull(), -amount, "opportunity_id", "stage", "probability"
    )
    account_totals = (
        get_latest_states(opportunities)
        .groupBy("account_id")
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            F.min(when(is_open(), amount_desc_key)).alias("largest"),
        )
    )
    return (
        get_unique_accounts(accounts)
        .join(account_totals, "account_id", "left")
        .select(
            "account_id",
            "account_name",
            *(coalesce(name, lit(0)).alias(name) for name in totals),
            col("largest.stage").alias("top_stage"),
            col("largest.probability").alias("top_probability"),
        )
    )


def deal_velocity(opportunities: DataFrame) -> DataFrame:
    """Compute sales velocity (revenue per day) by territory.

    Velocity is open deals x win rate x mean won amount / mean days to win.
    """
    latest_state = F.max(struct(*STATE_ORDER, "territory", "stage", "amount"))
    deals = (
        opportunities.groupBy("opportunity_id")
        .agg(latest_state.alias("current"), F.min("modified_at").alias("opened_at"))
        .select("current.*", "opened_at")
    )
    cycle_seconds = seconds_between(col("opened_at"), col("modified_at"))
    won_count = count_if(is_won())
    closed_count = count_if(~is_open())
    expected_revenue = col("open_deals") * col("win_rate") * col("avg_won_amount")
    return (
        filter_not_null(deals, "territory")
        .groupBy("territory")
        .agg(
            count_if(is_open()).alias("open_deals"),
            won_count.alias("won_deals"),
            (closed_count - won_count).alias("lost_deals"),
            try_divide(won_count, closed_count).alias("win_rate"),
            _mean(when(is_won(), col("amount"))).alias("avg_won_amount"),
            (_mean(when(is_won(), cycle_seconds)) / SECONDS_PER_DAY).alias(
                "avg_cycle_days"
            ),
        )
        .withColumn("revenue_per_day", try_divide(expected_revenue, "avg_cycle_days"))
    )


def stage_funnel(opportunities: DataFrame) -> DataFrame:
    """Count stage transitions and compute the mean and median days spent in the source stage."""
    hot_keys = HotKeys.of(opportunities, ["opportunity_id"])
    entries = _stage_entries(filter_not_null(opportunities, "stage"), hot_keys)
    stage_intervals = scan_groups(
        entries, hot_keys, STATE_ORDER, since=previous_non_null(col("modified_at"))
    )
    transitions = materialize(
        filter_not_null(stage_intervals, "since").select(
            "opportunity_id",
            col("before.stage").alias("from_stage"),
            col("stage").alias("to_stage"),
            seconds_between(col("since"), col("modified_at")).alias("seconds"),
        ),
        "moves",
    )
    transition_keys = ["from_stage", "to_stage"]
    return (
        transitions.groupBy(transition_keys)
        .agg(
            count("*").alias("moves"),
            count_distinct("opportunity_id").alias("deals"),
            (_mean(col("seconds")) / SECONDS_PER_DAY).alias("avg_days"),
        )
        .join(
            exact_median(transitions, transition_keys, "seconds", "median_seconds"),
            transition_keys,
        )
        .withColumn(
            "median_days", col("median_seconds").cast("double") / SECONDS_PER_DAY
        )
        .drop("median_seconds")
    )


def forecast_vs_actual(
    opportunities: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compare the start-of-month open deal forecast with actual wins, per month and territory.

    Only a deal's last state of each month can be in effect when a later month begins, so each
    deal's window partition has at most one row per month.
    """
    states_with_month = opportunities.withColumn(
        "month", month_start(col("modified_at"))
    )
    superseded_in = lead("month").over(
        Window.partitionBy("opportunity_id").orderBy("month")
    )
    close_month = month_start(col("close_date"))
    is_latest = col("superseded_in").isNull()
    is_effective = (col("month") < close_month) & (
        is_latest | (col("superseded_in") >= close_month)
    )
    forecast, won = col("forecast"), col("won")
    return (
        get_latest_states(states_with_month, per=["month"])
        .withColumn("superseded_in", superseded_in)
        .filter(
            col("territory").isNotNull() & close_month.between(first_month, last_month)
        )
        .withColumns(
            {"forecast": is_open() & is_effective, "won": is_won() & is_latest}
        )
        .filter(forecast | won)
        .groupBy(year_month(close_month).alias("period"), "territory")
        .agg(
            count_if(forecast).alias("forecast_deals"),
            _weighted_sum(forecast).alias("forecast_amount"),
            count_if(won).alias("won_deals"),
            sum_money(when(won, col("amount"))).alias("actual_amount"),
        )
        .withColumn("attainment_pct", percent("actual_amount", "forecast_amount"))
    )


def stage_win_probability(opportunities: DataFrame) -> DataFrame:
    """Estimate the probability of eventually winning from each open stage, per territory.

    A territory's observed stage transitions form an absorbing Markov chain, whose transition
    matrix fits in one row.
    """
    stages = (*OPEN_STAGES, WON, LOST)
    states = opportunities.filter(col("stage").isin(*stages))
    transition_counts = (
        _stage_entries(
            states, HotKeys.of(opportunities, ["opportunity_id"]), "territory"
        )
        .groupBy("before.territory", col("before.stage").alias("source"), "stage")
        .count()
    )

    def count_transitions(source: str, target: str) -> Column:
        matches_transition = (col("source") == source) & (col("stage") == target)
        return F.sum(when(matches_transition, col("count")).otherwise(0)).alias(
            _transition_name(source, target)
        )

    transition_matrices = (
        filter_not_null(transition_counts, "territory")
        .groupBy("territory")
        .agg(
            *(
                count_transitions(source, target)
                for source in OPEN_STAGES
                for target in stages
            )
        )
        .withColumns(
            {stage: _sum_outgoing_transitions(stage, stages) for stage in OPEN_STAGES}
        )
    )
    for index, stage in enumerate(OPEN_STAGES):
        transition_matrices = _eliminate_stage(
            transition_matrices, stage, stages[index + 1 :]
        )
    results = explode_variants(
        {
            "stage": stage,
            "moves": col(stage),
            "win_probability": col(_transition_name(stage, WON)),
        }
        for stage in OPEN_STAGES
    )
    return transition_matrices.select("territory", results).filter(col("moves") > 0)


def _weighted_sum(condition: Column) -> Column:
    """Sum matching amounts weighted by rep-assigned probability.

    The sum is computed exactly before it is cast to double.
    """
    weighted_total = F.sum(when(condition, col("amount") * col("probability")))
    return coalesce(weighted_total.cast("double") / 100, lit(0.0))


def _mean(value: Column) -> Column:
    """Return the mean of decimals as a double; ``avg`` keeps only a few extra decimal places."""
    return try_divide(F.sum(value).cast("double"), count(value))


def _stage_entries(states: DataFrame, hot_keys: HotKeys, *extra_cols: str) -> DataFrame:
    """Return the states where a deal enters a stage, with any previous state in ``before``."""
    previous_state = previous_non_null(struct("stage", *extra_cols))
    projected = states.select("opportunity_id", *STATE_ORDER, "stage", *extra_cols)
    with_previous = scan_groups(projected, hot_keys, STATE_ORDER, before=previous_state)
    return with_previous.filter(~col("before.stage").eqNullSafe(col("stage")))


def _transition_name(source: str, target: str) -> str:
    return f"{source} to {target}"


def _sum_outgoing_transitions(stage: str, targets: Sequence[str]) -> Column:
    return sum(col(_transition_name(stage, target)) for target in targets)


def _eliminate_stage(
    transition_matrices: DataFrame, stage: str, remaining_stages: Sequence[str]
) -> DataFrame:
    """Eliminate a stage by redistributing its incoming transitions across its successors.

    Once all open stages are eliminated, each leads only to won or lost. A stage with no outgoing
    transitions counts as lost. The update uses no subtraction, which avoids cancellation error.
    """
    outgoing_total = _sum_outgoing_transitions(stage, remaining_stages)
    outgoing_probabilities = {
        _transition_name(stage, target): coalesce(
            try_divide(_transition_name(stage, target), outgoing_total),
            lit(float(target == LOST)),
        )
        for target in remaining_stages
    }
    updated_transitions = {
        _transition_name(source, target): col(_transition_name(source, target))
        + col(_transition_name(source, stage)) * col(_transition_name(stage, target))
        for source in OPEN_STAGES
        if source != stage
        for target in remaining_stages
    }
    return transition_matrices.withColumns(outgoing_probabilities).withColumns(
        updated_transitions
    )
