"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from dialwright.jobs.accounts import MASTER_EXPORTS
from dialwright.plans.master import account_master
from dialwright.queries import (
    accounts,
    call_sheets,
    compensation,
    deals,
    leads,
    quality,
    reports,
)
from dialwright.sources.exports import read_tables

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query):
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        accounts.account_score_history,
        call_sheets.call_sheet_configured,
        call_sheets.territory_call_assignment,
        compensation.ytd_compensation,
        deals.forecast_vs_actual,
        reports.conversion_attribution,
        reports.retention_cohorts,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plan_of, query):
    plan = plan_of(query)
    assert not [
        node for node in (*UNSCALABLE_OPERATORS, "SinglePartition") if node in plan
    ]


@pytest.mark.parametrize(
    "query",
    [
        accounts.contact_history,
        call_sheets.call_positions,
        quality.unique_contacts,
        reports.top_and_struggling_reps,
    ],
    ids=lambda query: query.__name__,
)
def test_window_group_limit_applies_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_global_ranking_avoids_window_and_hash_shuffle(plan_of):
    plan = plan_of(leads.priority_ranks)
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_top_leads_avoids_global_sort(plan_of):
    plan = plan_of(leads.top_leads)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_daily_report_scans_once_with_date_pushdown_and_column_pruning(plan_of):
    plan = plan_of(reports.daily_report)
    assert (
        "GreaterThanOrEqual(call_date,2026-03-18), LessThan(call_date,2026-03-19)"
        in plan
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "loaded_at" not in read_schema and "territory" not in read_schema


def test_score_history_shuffles_each_input_once(plan_of):
    assert plan_of(accounts.account_score_history).count("hashpartitioning") == 2


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (reports.approx_deal_size_percentiles, "EqualTo(outcome,Converted)"),
        (reports.approx_most_contacted_accounts, "IsNotNull(account_id)"),
        (call_sheets.approx_tier_thresholds, "IsNotNull(territory)"),
    ],
)
def test_approx_queries_preserve_scan_parallelism_and_push_down_filters(
    plan_of, plans_run, query, pushed
):
    plans = plan_of(query) + "".join(plans_run())
    assert "Coalesce" not in plans and pushed in plans


@pytest.mark.usefixtures("everything_is_large")
def test_account_master_shuffles_each_export_once_by_account_id(plan_of):
    def build_master(spark, data_dir):
        return account_master(*read_tables(spark, data_dir, *MASTER_EXPORTS))

    plan = plan_of(build_master)
    assert len(re.findall(r"\) Exchange", plan)) == 4
    assert plan.count("hashpartitioning(account_id") == 3
