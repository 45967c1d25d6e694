"""Recommend the next step (call, email or meeting) with the highest conversion uplift per account.

A single outcome model with interactions between steps and account features is trained on past
trials, then used to score every step. Trials come from a randomized experiment or, if none is
available, from the logs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, explode, greatest, lit, when

from dialwright.functions.dates import timestamp_ntz_literal, month_start
from dialwright.models.account_features import (
    ACCOUNT_FEATURES,
    CATEGORIES,
    Horizon,
    build_account_examples,
    get_distinct_months,
    with_cold_start_traits,
)
from dialwright.models.training import fit_model, traits
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.skew import HotKeys, join_lookup
from dialwright.periods import ONE_DAY
from dialwright.plans.experiments import (
    CONTROL_ARM,
    TREATMENTS,
    get_completed_trials,
    evaluate_policy,
)
from dialwright.sources.workspace import materialize

log = logging.getLogger(__name__)

# Length of the experiment's conversion window.
EXPERIMENT_DAYS = 14
# Length of a trial derived from the logs, and of the action window at its start.
TRIAL_DAYS, STEP_DAYS = 28, 7

# Numeric features that may moderate a step's effect, in addition to the categorical features.
_MODERATORS = (
    "log_company_size",
    "no_company_size",
    "past_rate",
    "recent_activity",
    "silence",
)


@dataclass(frozen=True)
class EvaluatedRecommendations:
    """Per-account recommendations and their ``evaluate_policy`` metrics on held-out trials."""

    advice: DataFrame
    held_out: Row


def recommend_and_evaluate(
    accounts: DataFrame,
    activities: DataFrame,
    sales_log: DataFrame,
    experiment: DataFrame,
    cut_off: date,
) -> EvaluatedRecommendations:
    """Run ``recommend_steps_from_experiment`` as of ``cut_off`` and evaluate on later trials."""
    predictions = recommend_steps_from_experiment(
        accounts, activities, sales_log, experiment, cut_off
    )
    recommendations = materialize(predictions, "advice")
    holdout_trials = get_completed_trials(
        experiment.filter(col("assigned_at") >= timestamp_ntz_literal(cut_off))
    )
    holdout_metrics = evaluate_policy(holdout_trials, recommendations).first()
    log.info(
        "In %(trials)d held-out trials the advice gained %(gain_over_waiting)s over waiting "
        "(%(promised_gain)s expected) and %(gain_over_best_step)s over the best single step",
        holdout_metrics.asDict(),
    )
    return EvaluatedRecommendations(recommendations, holdout_metrics)


def default_to_wait_without_uplift(recommendations: DataFrame) -> DataFrame:
    """Recommend waiting, with zero uplift, for accounts whose best step has no positive uplift."""
    step = when(col("uplift") > 0, col("next_action")).otherwise(CONTROL_ARM)
    return recommendations.withColumns(
        {"next_action": step, "uplift": greatest("uplift", lit(0.0))}
    )


def recommend_steps_from_experiment(
    accounts: DataFrame,
    activities: DataFrame,
    sales_log: DataFrame,
    experiment: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Recommend each account's best step using all trials completed before ``as_of_date``.

    Ties are broken by order in ``TREATMENTS``. ``uplift`` is the conversion probability with that
    step minus the probability with no step, and is negative if every step is harmful. Steps were
    randomly assigned, so the uplift estimates their causal effect. Each trial uses features as of
    the start of its month, and duplicate trials are counted once.
    """
    is_complete = col("assigned_at") < timestamp_ntz_literal(
        as_of_date - EXPERIMENT_DAYS * ONE_DAY
    )
    cut_off = month_start(col("assigned_at"))
    outcomes = materialize(
        get_completed_trials(experiment.filter(is_complete)).withColumn(
            "cut_off", cut_off
        ),
        "trials",
    )
    months = get_distinct_months(outcomes, "cut_off")
    horizons = [Horizon(day, day, day) for day in (*months, as_of_date)]
    examples = build_account_examples(accounts, activities, sales_log, horizons)
    account_features = materialize(
        examples.drop("step", "converted", "revenue"), "examples"
    )
    trials = join_lookup(
        outcomes, account_features, HotKeys.of(outcomes, ["account_id", "cut_off"])
    )
    trials = with_cold_start_traits(filter_not_null(trials, "traits"), months)
    return _recommend_steps(
        trials, account_features.filter(col("cut_off") == as_of_date)
    )


def recommend_steps_from_logs(
    accounts: DataFrame,
    activities: DataFrame,
    sales_log: DataFrame,
    as_of_date: date,
    trials_per_account: int = 4,
) -> DataFrame:
    """Recommend steps like ``recommend_steps_from_experiment``, for teams without an experiment.

    The classifier trains on the latest ``trials_per_account`` four-week windows. The treatment is
    the first touch in a window's first week, if any, and the label is a conversion in the following
    three weeks, so a sale is never attributed to a later touch. Steps were not randomly assigned:
    the uplift controls for the features, but not for unobserved confounders known to the rep.
    """
    cut_offs = (
        as_of_date - lag * TRIAL_DAYS * ONE_DAY for lag in range(trials_per_account + 1)
    )
    horizons = [
        Horizon(day, day + STEP_DAYS * ONE_DAY, day + (TRIAL_DAYS - 1) * ONE_DAY)
        for day in cut_offs
    ]
    examples = materialize(
        build_account_examples(accounts, activities, sales_log, horizons), "trials"
    )
    trials = examples.filter(col("cut_off") < as_of_date).fillna(CONTROL_ARM, ["step"])
    return _recommend_steps(trials, examples.filter(col("cut_off") == as_of_date))


def _recommend_steps(trials: DataFrame, accounts: DataFrame) -> DataFrame:
    numeric_features = _step_features()
    categorical_interactions = traits(*(("step", category) for category in CATEGORIES))
    treatment_features = {
        **numeric_features,
        "traits": concat("traits", categorical_interactions),
    }
    feature_cols = [*ACCOUNT_FEATURES, *numeric_features]
    model = fit_model(
        trials.withColumns(treatment_features), feature_cols, col("converted")
    )

    candidates = accounts.withColumn("step", explode(lit([CONTROL_ARM, *TREATMENTS])))
    likelihoods = (
        model.transform(candidates.withColumns(treatment_features))
        .groupBy("account_id")
        .agg(*(_likelihood_for_step(step) for step in (CONTROL_ARM, *TREATMENTS)))
    )
    max_likelihood = greatest(*map(_likelihood_column_name, TREATMENTS))
    best_step = coalesce(
        *(
            when(col(_likelihood_column_name(step)) == max_likelihood, step)
            for step in TREATMENTS
        )
    )
    return likelihoods.select(
        "account_id",
        best_step.alias("next_action"),
        (max_likelihood - col(_likelihood_column_name(CONTROL_ARM))).alias("uplift"),
        *map(_likelihood_column_name, (CONTROL_ARM, *TREATMENTS)),
    )


def _likelihood_column_name(step: str) -> str:
    return f"likelihood_{step.lower()}"


def _likelihood_for_step(step: str) -> Column:
    return F.max(when(col("step") == step, col("prediction"))).alias(
        _likelihood_column_name(step)
    )


def _step_features() -> dict[str, Column]:
    features = {}
    for step in TREATMENTS:
        indicator = features[f"{step}_taken"] = (col("step") == step).cast("double")
        features.update(
            {f"{step}_{name}": indicator * col(name) for name in _MODERATORS}
        )
    return features
