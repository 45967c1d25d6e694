"""Fit the engagement, lifetime value and fit score weights to observed conversions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
)

from dialwright.plans.scores import COMPONENT_SCORES
from dialwright.sources.workspace import materialize_with_metrics

COEFFICIENTS = ("intercept", "weight_engagement", "weight_ltv", "weight_fit")

_L2_PENALTY = np.diag([0.0, 1.0, 1.0, 1.0])
# Newton's method converges quadratically, so after a step this small the next is rounding error.
_STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Objective:
    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_score_weights(training_df: DataFrame) -> DataFrame:
    """Fit a logistic regression of a boolean ``label`` on the three unscaled scores.

    Minimises the summed log loss plus an L2 penalty of half the squared weights. Returns one row,
    with null coefficients unless both classes are present. Newton's method reaches the exact
    optimum in about six aggregations; Spark ML's L-BFGS needs dozens of passes to approximate it.
    """
    points = training_df.groupBy(*COMPONENT_SCORES).agg(
        count("*").alias("accounts"), count_if("label").alias("converted")
    )
    totals = (coalesce(F.sum(name), lit(0)) for name in ("accounts", "converted"))
    points, (n_accounts, n_converted) = materialize_with_metrics(
        points, "points", *totals
    )
    coefficients = [None] * len(COEFFICIENTS)
    if 0 < n_converted < n_accounts:
        initial_weights = np.array(
            [np.log(n_converted / (n_accounts - n_converted)), 0, 0, 0]
        )
        coefficients = _minimise(points, initial_weights).tolist()
    return training_df.sparkSession.range(1, numPartitions=1).select(
        lit(n_accounts).cast("bigint").alias("accounts"),
        lit(n_converted).cast("bigint").alias("converted_accounts"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in zip(COEFFICIENTS, coefficients, strict=True)
        ),
    )


def _minimise(points: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Minimise the objective using Newton's method with step halving."""
    current = _evaluate_objective(points, weights)
    step = np.linalg.solve(current.curvature, current.gradient)
    while np.abs(step).max() > _STEP_TOLERANCE:
        candidate = _evaluate_objective(points, weights - step)
        if candidate.value > current.value * (1 + 1e-12):
            step /= 2
        else:
            weights, current = weights - step, candidate
            step = np.linalg.solve(current.curvature, current.gradient)
    return weights - step


def _evaluate_objective(points: DataFrame, weights: np.ndarray) -> _Objective:
    """Compute the penalised loss, gradient and Hessian in one pass over the distinct points."""
    features = [lit(1.0), *map(col, COMPONENT_SCORES)]
    logit = sum(
        value * weight for value, weight in zip(features, weights.tolist(), strict=True)
    )
    accounts = col("accounts")
    converted = col("converted")
    z = col("logit")
    prob = 1 / (1 + exp(-z))
    loss = accounts * (greatest(z, lit(0.0)) + log1p(exp(-F.abs(z)))) - converted * z
    residual = accounts * prob - converted
    variance = accounts * prob * (1 - prob)
    total_loss, gradient, hessian = (
        points.withColumn("logit", logit)
        .agg(
            F.sum(loss),
            array(*(F.sum(residual * x) for x in features)),
            array(
                *(array(*(F.sum(variance * x * y) for y in features)) for x in features)
            ),
        )
        .first()
    )
    l2_grad = _L2_PENALTY @ weights
    return _Objective(
        total_loss + weights @ l2_grad / 2, gradient + l2_grad, hessian + _L2_PENALTY
    )
