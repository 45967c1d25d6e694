"""DuckDB SQL for the actual outcomes that ``queries.models`` predicts."""

from dialwright.queries.accounts_sql import SCORE_HISTORY
from dialwright.queries.common_sql import (
    CONVERSIONS,
    VALID_CALLS,
    UNIQUE_ACCOUNTS,
    REVENUE,
)

_FEBRUARY = f"SELECT * FROM ({VALID_CALLS}) WHERE period = '2026-02'"

ACCOUNT_OUTCOMES = f"""
SELECT account_id, {CONVERSIONS} > 0 AS converted, {REVENUE} AS actual_revenue
FROM ({UNIQUE_ACCOUNTS}) LEFT JOIN ({_FEBRUARY}) USING (account_id) GROUP BY account_id
"""

SCORES_AND_OUTCOMES = f"""
SELECT engagement_score, ltv_score, fit_score, converted
FROM ({SCORE_HISTORY}) JOIN ({ACCOUNT_OUTCOMES}) USING (account_id)
WHERE score_date = '2026-02-01'
"""

TERRITORY_OUTCOMES = f"""
SELECT territory, report_date AS forecast_date, {REVENUE} AS actual_revenue
FROM (
    SELECT DISTINCT territory, DATE '2026-02-01' + unnest(range(28))::INTEGER AS report_date
    FROM ({VALID_CALLS}) WHERE period < '2026-02' AND territory IS NOT NULL)
LEFT JOIN ({_FEBRUARY}) USING (territory, report_date) GROUP BY territory, report_date
"""

JANUARY_DAILY_MEANS = f"""
SELECT territory, {REVENUE} / 31 AS daily_mean FROM ({VALID_CALLS})
WHERE period = '2026-01' GROUP BY territory
"""

DEAL_OUTCOMES = """
SELECT opportunity_id, stage, amount,
    CASE final WHEN 'Closed Won' THEN true WHEN 'Closed Lost' THEN false END AS won
FROM (
    SELECT *, first_value(stage) OVER w AS final, lag(modified_at) OVER w AS replaced_at
    FROM opportunities
    WINDOW w AS (PARTITION BY opportunity_id ORDER BY modified_at DESC, src_order DESC))
WHERE modified_at < '2026-01-01' AND coalesce(replaced_at >= '2026-01-01', true)
    AND coalesce(stage, '') NOT IN ('Closed Won', 'Closed Lost')
"""
