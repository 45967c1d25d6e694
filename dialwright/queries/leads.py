"""Queries for ranked leads, their summaries, and intermediate scoring results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialwright.jobs import leads as jobs
from dialwright.jobs.accounts import AccountExports
from dialwright.operators.ranking import with_dense_rank
from dialwright.plans import experiments, leads, scores
from dialwright.plans.leads import RANKING_COLUMNS
from dialwright.queries.parameters import AS_OF
from dialwright.sources.exports import read_table, read_tables, table_path
from dialwright.sources.schemas import ACCOUNTS, ACTIVITIES, OUTREACH_TRIALS, PROSPECTS
from dialwright.sources.workspace import create_temp_folder


def ranked_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each prospect's scores, rank and next action."""
    result = jobs.rank_leads(
        spark,
        table_path(data_dir, PROSPECTS),
        create_temp_folder(spark, "leads"),
        AS_OF,
    )
    return result.ranked.select(
        "src_order", "prospect_name", "rep_name", *RANKING_COLUMNS
    )


def ranked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each account's scores, rank and next action, computed from the raw exports."""
    exports = AccountExports.in_folder(data_dir)
    return jobs.rank_accounts(
        spark, exports, create_temp_folder(spark, "ranked"), AS_OF
    ).select(
        "src_order",
        "account_id",
        "account_name",
        "full_name",
        "last_contact",
        *RANKING_COLUMNS,
    )


def lead_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead count and mean priority score."""
    return _load_scored_leads(spark, data_dir).agg(*leads.build_summary_aggregates())


def top_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten leads by priority score."""
    return leads.get_top_leads(_load_scored_leads(spark, data_dir))


def scoring_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the call sheet and lead scoring models, split by whether numeric inputs are missing."""
    return scores.compare_models(read_table(spark, data_dir, PROSPECTS), AS_OF)


def engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's engagement score, based on recency, frequency and channels used."""
    return _load_scored_leads(spark, data_dir).select("src_order", "engagement_score")


def fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's fit score, based on campaign type and revenue potential."""
    return _load_scored_leads(spark, data_dir).select(
        "src_order", "campaign_type", "fit_score"
    )


def next_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's recommended next action and the scores it is based on."""
    scored = _load_scored_leads(spark, data_dir)
    return scored.select("src_order", "engagement_score", "ltv_score", "next_action")


def next_action_trial_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outreach step's conversion uplift, grouped by the action recommended at assignment."""
    trials = experiments.get_completed_trials(
        read_table(spark, data_dir, OUTREACH_TRIALS)
    )
    history_tables = read_tables(spark, data_dir, ACCOUNTS, ACTIVITIES)
    return experiments.compute_uplift_by_action(
        experiments.score_trials_at_assignment(trials, *history_tables)
    )


def priority_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's dense rank by priority score; ties share a rank."""
    scored = _load_scored_leads(spark, data_dir).select("src_order", "priority_score")
    return with_dense_rank(scored, "priority_score", "priority_rank")


def _load_scored_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_leads(read_table(spark, data_dir, PROSPECTS), AS_OF)
