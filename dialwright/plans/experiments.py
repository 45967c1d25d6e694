"""Evaluation of recommended actions against the outreach experiment.

Treatments were randomly assigned, so their measured effects are causal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.sequences import previous_non_null, running_total, scan_groups
from dialwright.operators.skew import HotKeys, join_lookup
from dialwright.plans.logs import filter_valid_activities
from dialwright.plans.master import (
    ACTIVITY_COUNT_COLUMNS,
    CHANNELS,
    summarize_activities,
    clean_accounts,
)
from dialwright.plans.scores import VALUE_INPUTS, score_leads

TREATMENTS = tuple(CHANNELS.values())
CONTROL_ARM = "Wait"


def get_completed_trials(experiment: DataFrame) -> DataFrame:
    """Return deduplicated trials that have an account, a known experiment arm and an outcome."""
    return (
        filter_not_null(experiment, "account_id", "converted")
        .filter(col("step").isin(CONTROL_ARM, *TREATMENTS))
        .select("trial_id", "account_id", "assigned_at", "step", "converted")
        .distinct()
    )


def score_trials_at_assignment(
    trials: DataFrame, accounts: DataFrame, activities: DataFrame
) -> DataFrame:
    """Compute lead scores as of assignment time for the completed trials of known accounts.

    Only activities dated strictly before a trial count. Running totals over a combined timeline of
    trials and activities avoid joining each trial to its account's activities, and let the scan of
    a skewed catch-all account be split across tasks.
    """
    hot_keys = HotKeys.across(
        [filter_not_null(activities, "account_id"), trials], ["account_id"]
    )
    activity_counts = summarize_activities(
        filter_valid_activities(activities), "activity_time"
    ).select("account_id", "activity_time", *ACTIVITY_COUNT_COLUMNS)
    timeline = trials.unionByName(activity_counts, allowMissingColumns=True).withColumn(
        "time", coalesce("assigned_at", "activity_time")
    )
    running_counts = {
        name: running_total(coalesce(name, lit(0))) for name in ACTIVITY_COUNT_COLUMNS
    }
    # Trials have a null activity_time, so they sort before activities with the same timestamp.
    order_cols = ["time", "activity_time", "trial_id"]
    last_contact = previous_non_null(col("activity_time"))
    with_history = scan_groups(
        timeline, hot_keys, order_cols, last_contact=last_contact, **running_counts
    )

    known_accounts = clean_accounts(filter_not_null(accounts, "account_id"))
    feature_cols = [
        name
        for name in (*VALUE_INPUTS, "campaign_type")
        if name in known_accounts.columns
    ]
    enriched_trials = join_lookup(
        filter_not_null(with_history, "step").drop("time", "activity_time"),
        known_accounts.select("account_id", "src_order", *feature_cols),
        hot_keys,
    )
    return score_leads(
        filter_not_null(enriched_trials, "src_order"), col("assigned_at")
    )


def compute_uplift_by_action(scored_trials: DataFrame) -> DataFrame:
    """Compute the conversion rate and uplift for each ``next_action`` and ``step``.

    ``uplift`` is the conversion rate minus the control arm's rate for the same recommended action.
    It is null if that action has no control trials.
    """
    conversion_rate = col("converted_share")
    control_rate = F.max(when(col("step") == CONTROL_ARM, conversion_rate)).over(
        Window.partitionBy("next_action")
    )
    return (
        scored_trials.groupBy("next_action", "step")
        .agg(count("*").alias("trials"), count_if("converted").alias("conversions"))
        .withColumn("converted_share", col("conversions") / col("trials"))
        .withColumn("uplift", conversion_rate - control_rate)
    )


def evaluate_policy(trials: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Evaluate per-account recommendations on completed holdout trials, returning one row.

    The policy's conversion rate is estimated from trials whose random assignment matches the
    recommended ``next_action``. Its gains over the control arm and the best single treatment are
    reported alongside the mean predicted ``uplift``. Metrics with no supporting trials are null.
    """
    assigned_arm = col("step")

    def conversion_rate(condition: Column) -> Column:
        return avg(when(condition, col("converted").cast("double")))

    policy_rate = conversion_rate(assigned_arm == col("next_action"))
    best_treatment_rate = greatest(
        *(conversion_rate(assigned_arm == treatment) for treatment in TREATMENTS)
    )
    joined = join_lookup(trials, recommendations, HotKeys.of(trials, ["account_id"]))
    return filter_not_null(joined, "next_action").agg(
        count("*").alias("trials"),
        (policy_rate - conversion_rate(assigned_arm == CONTROL_ARM)).alias(
            "gain_over_waiting"
        ),
        (policy_rate - best_treatment_rate).alias("gain_over_best_step"),
        avg("uplift").alias("promised_gain"),
    )
