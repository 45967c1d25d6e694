"""DuckDB reference SQL for ``queries.operations``."""

from dialwright.queries.accounts_sql import ACCOUNT_MASTER
from dialwright.queries.call_sheets_sql import CALL_SHEET
from dialwright.queries.common_sql import sum_money
from dialwright.queries.compensation_sql import MONTH_STATEMENT
from dialwright.queries.leads_sql import RANKED_ACCOUNTS
from dialwright.queries.quality_sql import QUALITY_FINDINGS
from dialwright.queries.reports_sql import DAILY_REPORT


def daily_control_totals(call_sheet_sql: str) -> str:
    """Build SQL for each daily job's row count and control total, given the call sheet query."""
    return " UNION ALL ".join(
        f"""
        SELECT '{job_name}' AS job_name, count(*) AS row_count, {sum_money(column)} AS control_total
        FROM ({query})
        """
        for job_name, column, query in [
            ("account_master", "total_interactions", ACCOUNT_MASTER),
            ("quality_report", "affected_rows", QUALITY_FINDINGS),
            ("ranked_accounts", "priority_score", RANKED_ACCOUNTS),
            ("call_sheet", "combined_score", call_sheet_sql),
            ("compensation_statement", "total_commission", MONTH_STATEMENT),
            ("daily_report", "revenue", DAILY_REPORT),
        ]
    )


DAILY_CONTROL_TOTALS = daily_control_totals(CALL_SHEET)
