"""Predict each account's conversion probability and revenue for an upcoming month.

Both models train on earlier months, with features as of month start and labels as of month end.
Results include the month's actual outcomes, as recorded in the log so far, for model evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, when

from dialwright.models.account_features import (
    ACCOUNT_FEATURES,
    Horizon,
    build_account_examples,
    get_distinct_months,
    with_cold_start_traits,
)
from dialwright.models.training import fit_model
from dialwright.periods import ONE_DAY, month_end
from dialwright.plans.logs import filter_valid_calls
from dialwright.sources.workspace import materialize


def train_and_predict_conversion(
    accounts: DataFrame,
    activities: DataFrame,
    sales_log: DataFrame,
    month: date,
    model_path: str,
    training_months: int | None = None,
) -> DataFrame:
    """Train on the months before ``month``, save the model, and score all accounts for ``month``.

    ``model_path`` must not exist: a saved model may be in use, so it is never overwritten.
    ``training_months`` limits training to that many of the latest months; the default uses all.
    """
    train_df, forecast_df = _build_train_and_forecast_sets(
        accounts, activities, sales_log, month, training_months
    )
    model = fit_model(train_df, ACCOUNT_FEATURES, col("converted"))
    model.save(model_path)
    return _predict_likelihoods(model, forecast_df)


def predict_conversion(
    accounts: DataFrame,
    activities: DataFrame,
    sales_log: DataFrame,
    month: date,
    model_path: str,
) -> DataFrame:
    """Score every account for a month with a saved model, without retraining."""
    forecast_df = build_account_examples(
        accounts, activities, sales_log, _monthly_horizons([month.replace(day=1)])
    )
    return _predict_likelihoods(PipelineModel.load(model_path), forecast_df)


def forecast_account_value(
    accounts: DataFrame, activities: DataFrame, sales_log: DataFrame, month: date
) -> DataFrame:
    """Forecast each account's revenue for a month, training on all earlier months in the log.

    Poisson regression suits non-negative amounts that are mostly zero, and its fitted values sum
    to the total revenue in the training set.
    """
    train_df, forecast_df = _build_train_and_forecast_sets(
        accounts, activities, sales_log, month
    )
    revenue = greatest(col("revenue").cast("double"), lit(0.0))
    (mean_positive_revenue,) = train_df.agg(avg(when(revenue > 0, revenue))).first()
    label_scale = mean_positive_revenue or 1.0
    model = fit_model(train_df, ACCOUNT_FEATURES, revenue / label_scale, "poisson")
    return model.transform(forecast_df).select(
        "account_id",
        (col("prediction") * label_scale).alias("predicted_revenue"),
        col("revenue").alias("actual_revenue"),
    )


def _monthly_horizons(months: Sequence[date]) -> list[Horizon]:
    return [Horizon(start, start, month_end(start)) for start in months]


def _build_train_and_forecast_sets(
    accounts: DataFrame,
    activities: DataFrame,
    sales_log: DataFrame,
    month: date,
    training_months: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    first_day = month.replace(day=1)
    prior_months = get_distinct_months(
        filter_valid_calls(sales_log, last_day=first_day - ONE_DAY), "report_date"
    )
    horizons = _monthly_horizons(
        [
            *(prior_months[-training_months:] if training_months else prior_months),
            first_day,
        ]
    )
    examples = materialize(
        build_account_examples(accounts, activities, sales_log, horizons), "examples"
    )
    is_train = col("cut_off") < first_day
    return with_cold_start_traits(
        examples.filter(is_train), prior_months
    ), examples.filter(~is_train)


def _predict_likelihoods(model: PipelineModel, examples: DataFrame) -> DataFrame:
    likelihood = col("prediction").alias("likelihood")
    return model.transform(examples).select("account_id", likelihood, "converted")
