"""Identify habits associated with more sales and recommend the best change for each rep.

A habit is a binary attribute of a call or deal, such as a particular script or time of day. Its
effect is the Mantel-Haenszel difference in success rates, stratified by rep so that differences
in rep skill do not confound the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    format_string,
    lit,
    lower,
    percentile_approx,
    sqrt,
    struct,
    trim,
    try_divide,
    weekday,
    when,
)

from dialwright.functions.calls import is_converted
from dialwright.functions.dates import has_time_of_day
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.skew import broadcast_if_small
from dialwright.plans.deals import STATE_ORDER, is_open, is_won
from dialwright.plans.effectiveness import SIGNIFICANT_Z
from dialwright.plans.logs import filter_valid_calls
from dialwright.sources.workspace import materialize

CALLS, DEALS = "calls", "deals"
NO_ADVICE = "Keep going: no habit that matters is behind your peers"

# Reps with enough cases are benchmarked against the top quartile of their peers.
PEER_QUANTILE = 0.75
MIN_CASES = 10

_ANY = "any"


def coaching_advice(sales_log: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Return one row per rep with their results, the habit to change and expected extra sales."""
    habit_counts = materialize(count_habits(sales_log, opportunities), "habits")
    totals = habit_counts.filter(col("habit") == _ANY)

    def sum_for_kind(col_name: str, kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col(col_name)).otherwise(0))

    rep_metrics = totals.groupBy("rep_name").agg(
        sum_for_kind("cases", CALLS).alias(CALLS),
        sum_for_kind("successes", CALLS).alias("conversions"),
        sum_for_kind("cases", DEALS).alias("closed_deals"),
        sum_for_kind("successes", DEALS).alias("won_deals"),
    )
    recommendations = rep_metrics.join(
        _select_best_changes(_habit_shares(habit_counts, totals)), "rep_name", "left"
    )
    return recommendations.fillna({"expected_extra_sales": 0.0, "advice": NO_ADVICE})


def count_habits(sales_log: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count cases and successes per rep, ``kind`` and habit, with totals per rep and ``kind``."""
    cases = _call_habits(sales_log).unionByName(_deal_habits(opportunities))
    return (
        filter_not_null(cases, "rep_name")
        .withColumn("habit", explode(array_append("habits", _ANY)))
        .filter(col("habit").isNotNull())
        .groupBy("rep_name", "kind", "habit")
        .agg(count("*").alias("cases"), count_if("success").alias("successes"))
    )


def estimate_habit_effects(habit_counts: DataFrame) -> DataFrame:
    """Estimate each habit's effect on the success rate, along with its ``z_score``."""
    cases = col("cases")
    all_cases = col("all_cases")
    totals = habit_counts.filter(col("habit") == _ANY).select(
        "rep_name",
        "kind",
        cases.alias("all_cases"),
        (col("successes") / cases).alias("rate"),
    )
    rate = col("rate")
    excess_successes = F.sum(col("successes") - cases * rate)
    weight = cases * (1 - cases / all_cases)
    variance = F.sum(weight * rate * (1 - rate) * try_divide(all_cases, all_cases - 1))
    return (
        habit_counts.filter(col("habit") != _ANY)
        .join(totals, ["rep_name", "kind"])
        .groupBy("kind", "habit")
        .agg(
            try_divide(excess_successes, F.sum(weight)).alias("effect"),
            try_divide(excess_successes, sqrt(variance)).alias("z_score"),
        )
    )


def _call_habits(sales_log: DataFrame) -> DataFrame:
    hour = when(has_time_of_day(col("call_date")), F.hour("call_time"))
    habits = array(
        when(hour < 10, "made before 10:00"),
        when(hour.between(12, 13), "made over lunch"),
        when(hour >= 16, "made after 16:00"),
        when(weekday("report_date") >= 5, "made at the weekend"),
        concat(lit("made with the "), lower(trim("call_script")), lit(" script")),
    )
    return _build_cases(
        filter_valid_calls(filter_not_null(sales_log, "outcome")),
        CALLS,
        habits,
        is_converted(),
    )


def _deal_habits(opportunities: DataFrame) -> DataFrame:
    """Derive habits from each closed deal's initial state, since later states leak the outcome."""
    state = struct(
        *STATE_ORDER, "rep_name", "stage", "amount", "probability", "close_date"
    )
    initial_state = col("first")
    planned_days = datediff(
        initial_state["close_date"], initial_state["modified_at"].cast("date")
    )
    habits = array(
        when(initial_state["amount"].isNull(), "opened without an amount"),
        when(initial_state["probability"].isNull(), "opened without a probability"),
        when(planned_days.isNull(), "opened without a close date"),
        when(planned_days < 30, "planned to close within 30 days"),
    )
    deals = (
        opportunities.groupBy("opportunity_id")
        .agg(F.min(state).alias("first"), F.max(state).alias("last"))
        .select("last.*", initial_state)
    )
    return _build_cases(deals.filter(~is_open()), DEALS, habits, is_won())


def _build_cases(
    df: DataFrame, kind: str, habits: Column, success: Column
) -> DataFrame:
    columns = {"kind": lit(kind), "habits": habits, "success": success}
    return df.withColumns(columns).select("rep_name", *columns)


def _habit_shares(habit_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the share of each rep's cases with each habit that has a significant effect."""
    significant_effects = estimate_habit_effects(habit_counts).filter(
        F.abs("z_score") > SIGNIFICANT_Z
    )
    return (
        totals.filter(col("cases") >= MIN_CASES)
        .select("rep_name", "kind", col("cases").alias("all_cases"))
        .join(broadcast_if_small(significant_effects), "kind")
        .join(habit_counts, ["rep_name", "kind", "habit"], "left")
        .withColumn("own_share", coalesce("cases", lit(0)) / col("all_cases"))
    )


def _select_best_changes(shares: DataFrame) -> DataFrame:
    """Select each rep's habit with the largest positive gain from matching top peers, if any."""
    share = col("own_share")
    target = col("target_share")
    is_beneficial = col("effect") > 0
    peer_quantiles = percentile_approx(share, [1 - PEER_QUANTILE, PEER_QUANTILE])
    targets = shares.groupBy("kind", "habit").agg(peer_quantiles.alias("peers"))

    gain = (target - share) * col("all_cases") * col("effect")
    habit = concat_ws(" ", "kind", "habit")
    verb = when(is_beneficial, "Raise").otherwise("Cut")
    advice = format_string(
        "%s the share of %s from %.0f%% to %.0f%%",
        verb,
        habit,
        share * 100,
        target * 100,
    ).alias("advice")
    change = struct(
        gain.alias("expected_extra_sales"), habit.alias("habit"), share, target, advice
    )
    return (
        shares.join(broadcast_if_small(targets), ["kind", "habit"])
        .withColumn("target_share", col("peers")[is_beneficial.cast("int")])
        .filter(gain > 0)
        .groupBy("rep_name")
        .agg(F.max(change).alias("best"))
        .select("rep_name", "best.*")
    )
