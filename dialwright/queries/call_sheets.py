"""Queries for call sheets, their summaries, and intermediate scoring results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialwright.functions.dates import days_since, timestamp_ntz_literal
from dialwright.jobs import call_sheets as jobs
from dialwright.jobs.accounts import AccountExports
from dialwright.periods import ONE_DAY, weekdays_in_range
from dialwright.plans import call_sheets, scores
from dialwright.queries.parameters import AS_OF, TODAY
from dialwright.sources.exports import read_table, read_tables, table_path
from dialwright.sources.schemas import PROSPECTS, REP_ROSTER, SHEET_CONFIGS
from dialwright.sources.settings import (
    DEFAULT_CAPACITY,
    SheetSettings,
    parse_sheet_configs,
    get_territory_capacities,
)
from dialwright.sources.workspace import create_temp_folder


def call_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return today's call sheet with each rep's top 25 prospects."""
    prospects_path = table_path(data_dir, PROSPECTS)
    return jobs.make_call_sheet(
        spark, prospects_path, create_temp_folder(spark, "sheet"), TODAY, AS_OF
    ).sheet


def call_sheet_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one call sheet for each stored configuration."""
    prospects, configs = read_tables(spark, data_dir, PROSPECTS, SHEET_CONFIGS)
    return call_sheets.build_sheets_by_config(
        prospects, AS_OF, parse_sheet_configs(configs)
    )


def call_sheet_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return today's call sheet built from accounts, contacts and activities."""
    exports = AccountExports.in_folder(data_dir)
    output_dir = create_temp_folder(spark, "sheet")
    return jobs.make_call_sheet_from_master(
        spark, exports, output_dir, TODAY, AS_OF
    ).sheet


def call_sheet_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the last five weekday sheets, rerun Monday with ten calls per rep, and return the archive."""
    prospects_path = table_path(data_dir, PROSPECTS)
    archive_dir = create_temp_folder(spark, "archive")
    jobs.archive_call_sheets(
        spark,
        prospects_path,
        archive_dir,
        weekdays_in_range(TODAY - 6 * ONE_DAY, TODAY),
    )
    monday = TODAY - TODAY.weekday() * ONE_DAY
    rerun_settings = SheetSettings(default_capacity=10)
    archived = jobs.archive_call_sheets(
        spark, prospects_path, archive_dir, [monday], rerun_settings
    )
    return archived.select("run_date", "src_order", *call_sheets.BRIEF_COLUMNS)


def call_sheet_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count today's calls per tier."""
    return call_sheets.tier_summary(_build_call_sheet(spark, data_dir))


def call_sheet_rep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rep's calls for today and the prospects excluded by the capacity limit."""
    return call_sheets.rep_load(read_table(spark, data_dir, PROSPECTS), AS_OF)


def calls_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count today's calls per rep, sorted by count descending."""
    return call_sheets.calls_per_rep(_build_call_sheet(spark, data_dir))


def territory_call_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each territory's top prospects evenly among the reps on its roster."""
    *tables, configs = read_tables(
        spark, data_dir, PROSPECTS, REP_ROSTER, SHEET_CONFIGS
    )
    capacities = get_territory_capacities(configs, "standard")
    return call_sheets.assign_territory_prospects(*tables, AS_OF, capacities)


def approx_tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-territory thresholds that put about 10% of prospects in tier 1 and 50% in tiers 1-2."""
    return call_sheets.suggest_tier_thresholds(
        read_table(spark, data_dir, PROSPECTS), AS_OF
    )


def days_since_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of full days since each prospect's last contact."""
    prospects = scores.clean_prospects(read_table(spark, data_dir, PROSPECTS))
    days = days_since(col("last_contact"), timestamp_ntz_literal(AS_OF))
    return prospects.select("src_order", "last_contact", days.alias("days_since"))


def engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's engagement score, based on recency and frequency."""
    return _load_scored_prospects(spark, data_dir).select(
        "src_order", "engagement_score"
    )


def lifetime_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's LTV score, based on company size, revenue potential and conversion history."""
    return _load_scored_prospects(spark, data_dir).select("src_order", "ltv_score")


def fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's fit score, based on campaign type."""
    return _load_scored_prospects(spark, data_dir).select(
        "src_order", "campaign_type", "fit_score"
    )


def combined_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's three component scores and their weighted sum."""
    return _load_scored_prospects(spark, data_dir).select(
        "src_order", *scores.COMPONENT_SCORES, "combined_score"
    )


def tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's combined score and tier."""
    return _load_scored_prospects(spark, data_dir).select(
        "src_order", "combined_score", "tier"
    )


def call_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prospects within each rep's capacity limit, with their call positions."""
    capped = call_sheets.cap_per_rep(
        _load_scored_prospects(spark, data_dir), DEFAULT_CAPACITY
    )
    return capped.select("src_order", *call_sheets.BRIEF_COLUMNS)


def all_prospects_as_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the call sheet columns for all scored prospects, with no capacity limit."""
    return call_sheets.select_sheet_columns(_load_scored_prospects(spark, data_dir))


def sheet_in_calling_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's call sheet sorted by tier, then score descending, without writing it."""
    return call_sheets.sort_call_sheet(_build_call_sheet(spark, data_dir))


def _load_scored_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_prospects(read_table(spark, data_dir, PROSPECTS), AS_OF)


def _build_call_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return call_sheets.call_sheet(read_table(spark, data_dir, PROSPECTS), AS_OF)
