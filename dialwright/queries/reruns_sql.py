"""DuckDB reference SQL for ``queries.reruns``."""

from dialwright.queries.accounts_sql import ACCOUNT_MASTER
from dialwright.queries.common_sql import normalize_date_text
from dialwright.queries.compensation_sql import (
    STATEMENT_WEEK_AFTER_PAYDAY,
    STATEMENT_ON_PAYDAY,
    MONTH_STATEMENT,
)


def _normalize_dates_cte(table: str, *date_columns: str) -> str:
    exprs = ", ".join(
        f"{normalize_date_text(column)} AS {column}" for column in date_columns
    )
    return f"{table} AS (SELECT * REPLACE ({exprs}) FROM main.{table})"


def _unpivot_master(master_sql: str) -> str:
    cast_sql = (
        f"SELECT account_id, COLUMNS(* EXCLUDE account_id)::VARCHAR FROM ({master_sql})"
    )
    return f"UNPIVOT ({cast_sql}) ON COLUMNS(* EXCLUDE account_id) INTO NAME column_name VALUE cell"


_MASTER_WITH_DECLARED_DATES = f"""
WITH {_normalize_dates_cte("accounts", "created_date", "last_activity_date")},
    {_normalize_dates_cte("activities", "activity_date")}
SELECT * FROM ({ACCOUNT_MASTER})
"""

MASTER_RERUN_CHANGES = f"""
SELECT coalesce(a.account_id, b.account_id) AS account_id, 'changed' AS change,
    coalesce(a.column_name, b.column_name) AS column_name, a.cell AS old_value, b.cell AS new_value,
    1::BIGINT AS rows_removed, 1::BIGINT AS rows_added
FROM ({_unpivot_master(ACCOUNT_MASTER)}) a FULL JOIN ({_unpivot_master(_MASTER_WITH_DECLARED_DATES)}) b
    ON a.account_id IS NOT DISTINCT FROM b.account_id AND a.column_name = b.column_name
WHERE a.cell IS DISTINCT FROM b.cell
"""

COMMISSION_ADJUSTMENTS = f"""
WITH runs AS (
    SELECT 1 AS run, * FROM ({STATEMENT_ON_PAYDAY})
    UNION ALL SELECT 2, * FROM ({STATEMENT_WEEK_AFTER_PAYDAY})
    UNION ALL SELECT 3, * FROM ({MONTH_STATEMENT})
), versions AS (
    SELECT rep_name, territory, period, (dense_rank() OVER (ORDER BY run))::INT AS version,
        (lag(total_commission, 1, 0) OVER own)::DECIMAL(18, 2) AS previous_commission,
        total_commission::DECIMAL(18, 2) AS commission
    FROM runs WINDOW own AS (PARTITION BY rep_name, territory ORDER BY run)
)
SELECT *, (commission - previous_commission)::DECIMAL(18, 2) AS adjustment
FROM versions WHERE commission <> previous_commission
"""
