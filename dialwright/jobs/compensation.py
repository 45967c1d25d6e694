"""Jobs that compute commission statements and reconcile them with the sales log."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dialwright.functions.commission import total_commission
from dialwright.functions.dates import timestamp_ntz_literal
from dialwright.functions.numbers import MONEY, sum_money
from dialwright.periods import period_days
from dialwright.plans import compensation, reconciliation
from dialwright.sources import files
from dialwright.sources.commission_plans import CURRENT_PLAN, PlanError, read_plan
from dialwright.sources.exports import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    read_export,
    read_sales_log,
    require_columns,
)
from dialwright.sources.schemas import SALES_LOG
from dialwright.sources.sinks import read_stored_table, replace_partitions, write_table
from dialwright.sources.workspace import (
    materialize_with_metrics,
    short_lived_folders,
    observe_metrics,
)

log = logging.getLogger(__name__)

_PAY_COLUMNS = ("territory", "revenue_type", "revenue")


class ReconciliationError(ValueError):
    """Raised when the commission statements do not reconcile with the sales log."""


@dataclass(frozen=True)
class StatementRun:
    """All stored statements, plus the total commission and fallback territories for this run."""

    statements: DataFrame
    total_commission: Decimal
    fallback_territories: DataFrame


def generate_commission_statements(
    spark: SparkSession,
    log_path: str | DataFrame,
    plan_path: str,
    period: str | None,
    output_folder: str,
    *,
    plan_name: str = CURRENT_PLAN,
    loaded_before: datetime | None = None,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> StatementRun:
    """Write commission statements partitioned by period, highest commission first.

    A rerun overwrites only the partitions it has rows for, so other months already paid are
    unchanged and an empty month writes nothing.

    Args:
        spark: The Spark session.
        log_path: Path to the sales log, or a DataFrame returned by ``read_sales_log``.
        plan_path: Path to a JSON plan or a table of plans.
        period: The month to process as ``YYYY-MM``, or None for every month in the log.
        output_folder: Path to the Parquet table of statements.
        plan_name: The plan to select from a table of plans.
        loaded_before: Exclusive cutoff on ``loaded_at``, e.g. to reproduce a past payroll run.
        csv: Read options used if the log is CSV.

    Raises:
        PlanError: The plan is missing or unreadable, or a rule in use lacks its rate or a weight.
    """
    rules = read_plan(spark, plan_path, plan_name)
    date_range = period_days(period) if period else ()
    sales_log = read_sales_log(spark, log_path, csv, date_range)
    require_columns(sales_log, _PAY_COLUMNS, SALES_LOG.name)
    if loaded_before is not None:
        sales_log = sales_log.filter(
            col("loaded_at") < timestamp_ntz_literal(loaded_before)
        )
    rule = col("rule")
    revenue, (row_count, commission_sum, invalid_rule_territory, fallback_count) = (
        materialize_with_metrics(
            compensation.with_commission_rule(
                compensation.monthly_revenue(sales_log, *date_range), rules
            ),
            "revenue",
            F.count("*"),
            sum_money(total_commission(rule).cast(MONEY)),
            F.min(when(~rule["usable"], col("territory"))),
            F.count(when(~rule["listed"], 1)),
        )
    )
    if invalid_rule_territory is not None:
        raise PlanError(compensation.INVALID_RULE_MESSAGE + invalid_rule_territory)

    period_label = period or "all-periods"
    statements = compensation.statements(revenue)
    if row_count:
        replace_partitions(
            compensation.sort_statements(statements), output_folder, "period"
        )
        log.info(
            "%s: %d statements, total commission %s",
            period_label,
            row_count,
            commission_sum,
        )
    else:
        log.warning(
            "%s: no sales to pay; are the log's dates in an undeclared format?",
            period_label,
        )

    fallback_path = f"{output_folder}/_fallback_territories/{period_label}"
    fallback_territories = (
        revenue.filter(~rule["listed"]).select("territory").distinct()
    )
    if fallback_count or files.exists(spark, fallback_path):
        _warn_fallback_territories(fallback_territories, fallback_path)
    return StatementRun(
        read_stored_table(spark, output_folder, statements.schema),
        commission_sum,
        read_stored_table(spark, fallback_path, fallback_territories.schema),
    )


def reconcile_payroll(
    spark: SparkSession,
    log_path: str,
    plan_path: str,
    output_folder: str,
    *,
    statements_path: str | None = None,
    plan_name: str = CURRENT_PLAN,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> DataFrame:
    """Reconcile booked revenue with the statements and return it by period, territory and status.

    The result is written to ``summary``. Rows whose revenue is unpaid or paid more than once are
    written to ``exceptions``.

    Args:
        spark: The Spark session.
        log_path: Path to the sales log.
        plan_path: Path to a JSON plan or a table of plans.
        output_folder: Destination folder for the two tables.
        statements_path: Path to the stored statements for all periods; recomputed if omitted.
        plan_name: The plan to select from a table of plans.
        csv: Read options used if the log is CSV.

    Raises:
        ReconciliationError: Revenue classified as paid differs from the revenue on the statements.
    """
    rules = read_plan(spark, plan_path, plan_name)
    with short_lived_folders(spark):
        sales_log = read_export(spark, log_path, SALES_LOG, csv)
        require_columns(sales_log, _PAY_COLUMNS, SALES_LOG.name)
        summary = write_table(
            reconciliation.summary(sales_log, rules), f"{output_folder}/summary"
        )
        write_table(
            reconciliation.find_payroll_exceptions(sales_log),
            f"{output_folder}/exceptions",
        )
        if statements_path is None:
            statements = compensation.monthly_revenue(sales_log)
        else:
            statements = spark.read.parquet(statements_path)
        mismatch = (
            reconciliation.find_discrepancies(summary, statements)
            .orderBy("period", "territory")
            .first()
        )
    if mismatch:
        raise ReconciliationError(
            f"{mismatch.period}, {mismatch.territory}: the log and the statements differ by {mismatch.difference}"
        )
    return summary


def _warn_fallback_territories(territories: DataFrame, path: str) -> None:
    observed_df, get_metrics = observe_metrics(
        territories, F.count("*"), F.min("territory")
    )
    write_table(observed_df, path)
    count, example = get_metrics()
    if count:
        message = "%d territories, such as %r, are paid by the fallback rule; all are listed in %s"
        log.warning(message, count, example, path)
