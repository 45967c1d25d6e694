"""Queries for commission statements, payroll reports, and intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialwright.functions.commission import RULE_FIELDS
from dialwright.functions.date_formats import DECLARED_FORMATS
from dialwright.jobs.compensation import (
    reconcile_payroll,
    generate_commission_statements,
)
from dialwright.plans import compensation
from dialwright.plans.compensation import STATEMENT_KEY
from dialwright.queries.parameters import PAY_PERIOD, PAYDAY, TODAY
from dialwright.sources.commission_plans import (
    CURRENT_PLAN,
    parse_plan_rules,
    read_plan,
)
from dialwright.sources.exports import CsvOptions, read_table, table_path
from dialwright.sources.schemas import COMP_PLANS, SALES_LOG
from dialwright.sources.workspace import create_temp_folder


def compensation_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return last month's commission and goal attainment per rep and territory."""
    output_dir = create_temp_folder(spark, "statements")
    return generate_commission_statements(
        spark, *_get_input_paths(data_dir), PAY_PERIOD, output_dir
    ).statements


def statement_with_declared_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return last month's statements, including sales dated in the two declared formats."""
    output_dir = create_temp_folder(spark, "statements")
    csv_options = CsvOptions(date_formats=DECLARED_FORMATS)
    return generate_commission_statements(
        spark, *_get_input_paths(data_dir), PAY_PERIOD, output_dir, csv=csv_options
    ).statements


def stored_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the statements for all months, partitioned by period."""
    output_dir = create_temp_folder(spark, "statements")
    return generate_commission_statements(
        spark, *_get_input_paths(data_dir), None, output_dir
    ).statements


def compensation_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements as of payday, with only last month restated to include late-arriving sales."""
    output_dir = create_temp_folder(spark, "statements")
    generate_commission_statements(
        spark, *_get_input_paths(data_dir), None, output_dir, loaded_before=PAYDAY
    )
    return generate_commission_statements(
        spark, *_get_input_paths(data_dir), PAY_PERIOD, output_dir
    ).statements


def payroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked revenue by month, territory and status (paid, paid twice, or unpaid reason)."""
    return reconcile_payroll(
        spark, *_get_input_paths(data_dir), create_temp_folder(spark, "reconciliation")
    )


def compensation_plan_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each plan's territory rules and flag those usable for calculating commission."""
    return parse_plan_rules(read_table(spark, data_dir, COMP_PLANS))


def commission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total commission owed for each month."""
    return compensation.commission_totals(_build_statements(spark, data_dir))


def ytd_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly commission with a year-to-date running total."""
    return compensation.with_year_to_date(_build_statements(spark, data_dir))


def projected_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each rep's commission for the current month and year from their run rate."""
    sales_log = read_table(spark, data_dir, SALES_LOG)
    return compensation.projected_earnings(
        sales_log, _load_plan(spark, data_dir), TODAY
    )


def compensation_plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare commission per rep and territory under the current and proposed plans."""
    plans = _load_plan(spark, data_dir), _load_plan(spark, data_dir, "proposed")
    return compensation.plan_comparison(revenue_by_type(spark, data_dir), *plans)


def commission_true_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commission true-ups and clawbacks for sales and refunds loaded after month end."""
    return compensation.true_ups(
        read_table(spark, data_dir, SALES_LOG), _load_plan(spark, data_dir)
    )


def revenue_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate retention and acquisition revenue by rep, territory and month."""
    return compensation.monthly_revenue(read_table(spark, data_dir, SALES_LOG))


def rules_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's rate, weights and goals, from the plan or the default rule."""
    rule_columns = (f"rule.{name}" for name in RULE_FIELDS)
    return _load_revenue_with_rules(spark, data_dir).select(
        *STATEMENT_KEY, *rule_columns
    )


def commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly commission by revenue type and in total."""
    commission_columns = (
        "retention_commission",
        "acquisition_commission",
        "total_commission",
    )
    return _build_statements(spark, data_dir).select(
        *STATEMENT_KEY, *commission_columns
    )


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and acquisition revenue as percentages of their goals."""
    attainment_columns = "retention_goal_pct", "acquisition_goal_pct"
    return _build_statements(spark, data_dir).select(
        *STATEMENT_KEY, *attainment_columns
    )


def statements_in_payout_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements for all months, sorted by commission descending."""
    return compensation.sort_statements(_build_statements(spark, data_dir))


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, SALES_LOG), table_path(data_dir, COMP_PLANS)


def _load_plan(
    spark: SparkSession, data_dir: str, plan_name: str = CURRENT_PLAN
) -> DataFrame:
    return read_plan(spark, table_path(data_dir, COMP_PLANS), plan_name)


def _load_revenue_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return compensation.with_commission_rule(
        revenue_by_type(spark, data_dir), _load_plan(spark, data_dir)
    )


def _build_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return compensation.statements(_load_revenue_with_rules(spark, data_dir))
