"""Queries that train and apply the machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from dialwright.models import account_forecasts
from dialwright.models.coaching import coaching_advice
from dialwright.models.deal_forecast import forecast_open_deals
from dialwright.models.next_step import (
    recommend_and_evaluate,
    recommend_steps_from_logs,
)
from dialwright.models.revenue_forecast import forecast_revenue
from dialwright.models.score_weights import fit_score_weights
from dialwright.models.segments import assign_segments
from dialwright.plans.account_history import score_accounts_as_of, with_month_results
from dialwright.plans.scores import COMPONENT_SCORES
from dialwright.queries.parameters import DEAL_CUT_OFF, LAST_MONTH, SCORE_DATES
from dialwright.sources import files
from dialwright.sources.exports import read_table, read_tables, table_path
from dialwright.sources.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    OPPORTUNITIES,
    OUTREACH_TRIALS,
    SALES_LOG,
)
from dialwright.sources.workspace import create_temp_folder


def conversion_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's conversion probability as of the start of last month, with actual outcomes."""
    history_tables = _read_history_tables(spark, data_dir)
    model_path = f"{create_temp_folder(spark, 'models')}/conversion"
    return account_forecasts.train_and_predict_conversion(
        *history_tables, LAST_MONTH, model_path
    )


def account_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's start-of-month revenue forecast and actual revenue for last month."""
    return account_forecasts.forecast_account_value(
        *_read_history_tables(spark, data_dir), LAST_MONTH
    )


def fitted_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three component score weights to last month's conversions."""
    accounts, activities, sales_log = _read_history_tables(spark, data_dir)
    scored = score_accounts_as_of(accounts, activities, [LAST_MONTH])
    outcomes = with_month_results(scored, sales_log, [LAST_MONTH])
    is_converted = coalesce("converted", lit(0)) > 0
    return fit_score_weights(outcomes.withColumn("label", is_converted))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by engagement, LTV and fit as of the start of this month."""
    scored = score_accounts_as_of(
        *read_tables(spark, data_dir, ACCOUNTS, ACTIVITIES), SCORE_DATES[-1:]
    )
    return assign_segments(scored.select("account_id", *COMPONENT_SCORES))


def deal_win_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the win probability and expected amount of each deal open at the start of the year."""
    return forecast_open_deals(
        *read_tables(spark, data_dir, OPPORTUNITIES, ACCOUNTS), DEAL_CUT_OFF
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's start-of-month daily revenue forecast and actuals for last month."""
    return forecast_revenue(read_table(spark, data_dir, SALES_LOG), LAST_MONTH)


def learned_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the step (call, email or meeting) with the highest conversion uplift per account.

    The model is trained on the outreach experiment as of the start of last month and evaluated
    on later trials. If ``data_dir`` has no experiment data, recommendations use only the logs.
    """
    history_tables = _read_history_tables(spark, data_dir)
    if not files.exists(spark, table_path(data_dir, OUTREACH_TRIALS)):
        return recommend_steps_from_logs(*history_tables, LAST_MONTH)
    trials = read_table(spark, data_dir, OUTREACH_TRIALS)
    return recommend_and_evaluate(*history_tables, trials, LAST_MONTH).advice


def rep_coaching_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the behavior change with the highest expected gain for each rep."""
    return coaching_advice(*read_tables(spark, data_dir, SALES_LOG, OPPORTUNITIES))


def _read_history_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, ACCOUNTS, ACTIVITIES, SALES_LOG)
