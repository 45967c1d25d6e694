"""Test that every query expressible in SQL returns the same rows as its DuckDB reference SQL."""

import pytest

from dialwright.queries import (
    accounts,
    accounts_sql,
    call_sheets,
    call_sheets_sql,
    common_sql,
    compensation,
    compensation_sql,
    deals,
    deals_sql,
    leads,
    leads_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql, connect_duckdb

REFERENCE_SQL = {
    accounts.account_master: accounts_sql.ACCOUNT_MASTER,
    accounts.primary_contact: accounts_sql.PRIMARY_CONTACTS,
    accounts.activity_summary: accounts_sql.ACTIVITY_SUMMARY,
    accounts.accounts_with_contact: accounts_sql.ACCOUNTS_WITH_CONTACT,
    accounts.accounts_with_activity: accounts_sql.ACCOUNTS_WITH_ACTIVITY,
    accounts.account_upsert: accounts_sql.MERGED_ACCOUNTS,
    accounts.account_owner_history: accounts_sql.OWNER_HISTORY,
    accounts.revenue_credit_audit: accounts_sql.CREDIT_FINDINGS,
    accounts.activity_summary_merge: accounts_sql.ACTIVITY_SUMMARY,
    accounts.contact_history: accounts_sql.CONTACT_HISTORY,
    accounts.account_score_history: accounts_sql.SCORE_HISTORY,
    accounts.score_backtest: accounts_sql.SCORE_BACKTEST,
    accounts.duplicate_account_clusters: accounts_sql.DUPLICATE_CLUSTERS,
    accounts.account_merge: accounts_sql.SURVIVING_ACCOUNTS,
    accounts.account_family_rollup: accounts_sql.FAMILY_ROLLUP,
    quality.validated_prospects: quality_sql.VALIDATED_PROSPECTS,
    quality.activities_with_dates: quality_sql.ACTIVITIES_WITH_DATES,
    quality.prospect_numbers: quality_sql.PROSPECT_NUMERIC_VALUES,
    quality.account_whole_numbers: quality_sql.ACCOUNT_INTEGER_VALUES,
    quality.unique_contacts: quality_sql.UNIQUE_CONTACTS,
    quality.quality_report: quality_sql.QUALITY_FINDINGS,
    quality.duplicate_audit: quality_sql.DUPLICATE_COUNTS,
    quality.invalid_date_audit: quality_sql.INVALID_DATE_COUNTS,
    quality.removed_duplicates: quality_sql.REMOVED_DUPLICATES,
    quality.date_format_recovery: quality_sql.RECOVERED_DATES,
    quality.date_formats_to_declare: quality_sql.SUGGESTED_DATE_FORMATS,
    quality.suspicious_values: quality_sql.SUSPICIOUS_VALUES,
    quality.orphan_records: quality_sql.ORPHAN_RECORDS,
    call_sheets.call_sheet: call_sheets_sql.CALL_SHEET,
    call_sheets.call_sheet_configured: call_sheets_sql.CONFIGURED_SHEETS,
    call_sheets.call_sheet_from_master: call_sheets_sql.SHEET_FROM_MASTER,
    call_sheets.call_sheet_archive: call_sheets_sql.SHEET_ARCHIVE,
    call_sheets.call_sheet_tier_summary: call_sheets_sql.TIER_SUMMARY,
    call_sheets.call_sheet_rep_summary: call_sheets_sql.REP_LOAD,
    call_sheets.calls_per_rep: call_sheets_sql.CALLS_PER_REP,
    call_sheets.territory_call_assignment: call_sheets_sql.TERRITORY_ASSIGNMENT,
    call_sheets.days_since_contact: call_sheets_sql.DAYS_SINCE_CONTACT,
    call_sheets.engagement_scores: call_sheets_sql.ENGAGEMENT_SCORES,
    call_sheets.lifetime_values: call_sheets_sql.LIFETIME_VALUES,
    call_sheets.fit_scores: call_sheets_sql.FIT_SCORES,
    call_sheets.combined_scores: call_sheets_sql.COMBINED_SCORES,
    call_sheets.tiers: call_sheets_sql.TIERS,
    call_sheets.call_positions: call_sheets_sql.CALL_POSITIONS,
    call_sheets.all_prospects_as_sheet: call_sheets_sql.ALL_PROSPECTS_AS_SHEET,
    call_sheets.sheet_in_calling_order: call_sheets_sql.CALL_SHEET,
    leads.ranked_leads: leads_sql.RANKED_LEADS,
    leads.ranked_accounts: leads_sql.RANKED_ACCOUNTS,
    leads.lead_summary: leads_sql.LEAD_SUMMARY,
    leads.top_leads: leads_sql.TOP_LEADS,
    leads.scoring_model_comparison: leads_sql.MODEL_COMPARISON,
    leads.engagement_scores: leads_sql.ENGAGEMENT_SCORES,
    leads.fit_scores: leads_sql.FIT_SCORES,
    leads.next_actions: leads_sql.NEXT_ACTIONS,
    leads.priority_ranks: leads_sql.PRIORITY_RANKS,
    accounts.accounts_as_csv: common_sql.ACCOUNT_ROWS,
    compensation.stored_statements: compensation_sql.ALL_STATEMENTS,
    compensation.compensation_statement: compensation_sql.MONTH_STATEMENT,
    compensation.statement_with_declared_dates: compensation_sql.STATEMENT_WITH_DECLARED_DATES,
    compensation.compensation_rerun: compensation_sql.RESTATED_STATEMENTS,
    compensation.compensation_plan_rules: compensation_sql.PLAN_RULES,
    compensation.commission_totals: compensation_sql.COMMISSION_TOTALS,
    compensation.ytd_compensation: compensation_sql.YEAR_TO_DATE,
    compensation.projected_earnings: compensation_sql.PROJECTED_EARNINGS,
    compensation.compensation_plan_comparison: compensation_sql.PLAN_COMPARISON,
    compensation.commission_true_ups: compensation_sql.TRUE_UPS,
    compensation.payroll_reconciliation: compensation_sql.PAYROLL_RECONCILIATION,
    compensation.revenue_by_type: compensation_sql.REVENUE_BY_TYPE,
    compensation.rules_applied: compensation_sql.RULES_APPLIED,
    compensation.commissions: compensation_sql.COMMISSIONS,
    compensation.goal_attainment: compensation_sql.GOAL_ATTAINMENT,
    compensation.statements_in_payout_order: compensation_sql.ALL_STATEMENTS,
    reports.daily_report: reports_sql.DAILY_REPORT,
    reports.daily_report_text: reports_sql.REPORT_TEXTS,
    reports.daily_report_backfill: reports_sql.BACKFILLED_DAYS,
    reports.weekly_trend: reports_sql.WEEKLY_TREND,
    reports.report_from_stored_log: reports_sql.REPORT_FROM_STORED_LOG,
    reports.calls_today: reports_sql.CALLS_TODAY,
    reports.calls_this_week: reports_sql.CALLS_THIS_WEEK,
    reports.calls_in_pay_period: reports_sql.CALLS_IN_PAY_PERIOD,
    reports.daily_kpis: reports_sql.DAILY_METRICS,
    reports.daily_rates: reports_sql.DAILY_RATES,
    reports.rep_breakdown: reports_sql.REP_BREAKDOWN,
    reports.campaign_breakdown: reports_sql.CAMPAIGN_BREAKDOWN,
    reports.territory_comparison: reports_sql.TERRITORY_COMPARISON,
    reports.top_and_struggling_reps: reports_sql.TOP_AND_STRUGGLING_REPS,
    reports.weekly_monthly_trends: reports_sql.CAMPAIGN_TRENDS,
    reports.dashboard_kpi_cube: reports_sql.KPI_CUBE,
    reports.rep_trailing_week: reports_sql.REP_TRAILING_WEEK,
    reports.call_script_test: reports_sql.SCRIPT_TEST,
    reports.rep_coaching_flags: reports_sql.COACHING_FLAGS,
    reports.industry_fit: reports_sql.INDUSTRY_FIT,
    reports.conversion_attribution: reports_sql.CONVERSION_ATTRIBUTION,
    reports.retention_cohorts: reports_sql.RETENTION_COHORTS,
    deals.account_opportunities: deals_sql.ACCOUNT_DEALS,
    deals.deal_velocity: deals_sql.DEAL_VELOCITY,
    deals.deal_stage_funnel: deals_sql.STAGE_FUNNEL,
    deals.forecast_vs_actual: deals_sql.FORECAST_VS_ACTUAL,
    streams.log_ingest: streams_sql.INGESTED_CALLS,
    streams.activity_dedup: streams_sql.UNIQUE_ACTIVITIES,
    streams.daily_kpis: reports_sql.DAILY_METRICS,
    streams.territory_windows: streams_sql.TERRITORY_WINDOWS,
    streams.commission_accrual: compensation_sql.ALL_STATEMENTS,
    streams.goals_reached: streams_sql.GOALS_REACHED,
    streams.lead_scores: streams_sql.ACTIVE_ACCOUNT_SCORES,
    streams.account_sync: streams_sql.MIRRORED_ACCOUNTS,
    streams.dialing_sessions: streams_sql.DIALING_SESSIONS,
    streams.missed_follow_ups: streams_sql.MISSED_FOLLOW_UPS,
}

DAILY_JOBS = [
    accounts.account_master,
    call_sheets.call_sheet,
    leads.ranked_leads,
    compensation.compensation_statement,
    reports.daily_report,
]

# Queries that take a different code path for hot keys or tables too large to broadcast.
SIZE_AWARE_QUERIES = [
    accounts.account_owner_history,
    accounts.revenue_credit_audit,
    accounts.duplicate_account_clusters,
    accounts.account_family_rollup,
    quality.removed_duplicates,
    call_sheets.call_sheet_configured,
    call_sheets.territory_call_assignment,
    leads.priority_ranks,
    reports.rep_coaching_flags,
    reports.conversion_attribution,
    deals.deal_stage_funnel,
    streams.goals_reached,
    streams.missed_follow_ups,
]

# Queries that return rows or write output even when the input is empty.
EMPTY_INPUT_QUERIES = [
    *DAILY_JOBS,
    accounts.activity_summary_merge,
    accounts.duplicate_account_clusters,
    accounts.account_family_rollup,
    call_sheets.call_sheet_configured,
    call_sheets.call_sheet_tier_summary,
    leads.lead_summary,
    streams.log_ingest,
    streams.daily_kpis,
]


def name_of(query) -> str:
    return f"{query.__module__.rpartition('.')[2]}.{query.__name__}"


def assert_query_matches_sql(spark, query, data_dir):
    assert_matches_sql(
        query(spark, data_dir), REFERENCE_SQL[query], connect_duckdb(data_dir)
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_matches_sql_on_edge_cases(spark, awkward_dir, query):
    assert_query_matches_sql(spark, query, awkward_dir)


@pytest.mark.parametrize("query", DAILY_JOBS, ids=name_of)
def test_matches_sql_on_sample_exports(spark, data_root, query):
    assert_query_matches_sql(spark, query, f"{data_root}/sf0.01")


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("query", SIZE_AWARE_QUERIES, ids=name_of)
def test_matches_sql_with_hot_keys(spark, awkward_dir, query):
    assert_query_matches_sql(spark, query, awkward_dir)


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES, ids=name_of)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_query_matches_sql(spark, query, empty_dir)


def test_sorts_reps_by_calls_descending_and_trend_by_date(spark, data_root):
    reps = call_sheets.calls_per_rep(spark, f"{data_root}/sf0.01").collect()
    assert len({rep.calls for rep in reps}) > 1
    assert reps == sorted(reps, key=lambda rep: (-rep.calls, rep.rep_name))
    report_dates = [
        row.report_date
        for row in reports.weekly_trend(spark, f"{data_root}/sf0.01").collect()
    ]
    assert len(report_dates) > 3 and report_dates == sorted(report_dates)
