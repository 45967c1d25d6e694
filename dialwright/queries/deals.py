"""Queries for open and closed deals and their stage transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialwright.plans import deals
from dialwright.queries.parameters import DEAL_MONTHS
from dialwright.sources.exports import read_table, read_tables
from dialwright.sources.schemas import ACCOUNTS, OPPORTUNITIES


def account_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open and won deals per account, with the largest open deal's stage and probability."""
    return deals.account_deals(*read_tables(spark, data_dir, ACCOUNTS, OPPORTUNITIES))


def deal_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each territory's deal velocity as expected revenue per day."""
    return deals.deal_velocity(read_table(spark, data_dir, OPPORTUNITIES))


def deal_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deal stage transitions and the time spent in each stage."""
    return deals.stage_funnel(read_table(spark, data_dir, OPPORTUNITIES))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weighted pipeline forecast at the start of each month with the amount won that month."""
    opportunities = read_table(spark, data_dir, OPPORTUNITIES)
    return deals.forecast_vs_actual(opportunities, DEAL_MONTHS[0], DEAL_MONTHS[-1])


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate win probability by territory and stage from historical stage transitions."""
    return deals.stage_win_probability(read_table(spark, data_dir, OPPORTUNITIES))
