"""DuckDB reference SQL for the queries in ``queries.streams`` with no batch equivalent."""

from dialwright.queries.accounts_sql import ACCOUNT_MASTER, LATEST_UPDATES
from dialwright.queries.common_sql import (
    AS_OF,
    CONVERSIONS,
    VALID_CALLS,
    REVENUE,
    TOUCHPOINTS,
    count_if,
    score_leads,
    timestamp,
)
from dialwright.queries.compensation_sql import with_rule
from dialwright.queries.leads_sql import CHANNELS_USED

INGESTED_CALLS = f"""
SELECT src_order,
    CASE WHEN call_time IS NOT NULL THEN 'accepted' WHEN call_date IS NULL THEN 'missing_date'
        ELSE 'invalid_date' END AS status,
    call_date, call_time, call_time::DATE AS call_day, rep_name, outcome, revenue
FROM (SELECT *, {timestamp("call_date")} AS call_time FROM sales_log)
"""

UNIQUE_ACTIVITIES = """
SELECT DISTINCT * EXCLUDE (loaded_at) FROM activities WHERE activity_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (loaded_at) FROM activities WHERE activity_id IS NULL
"""

TERRITORY_WINDOWS = f"""
SELECT territory, window_start, count(*) AS total_calls,
    {count_if("outcome = 'Connected'")} AS connects, {CONVERSIONS} AS converted,
    {REVENUE} AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, call_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM ({VALID_CALLS})
    WHERE territory IS NOT NULL AND length(call_date) > 10
        AND loaded_at <= call_time + INTERVAL 24 HOUR)
GROUP BY territory, window_start
"""

GOALS_REACHED = f"""
SELECT * FROM (
    SELECT period, rep_name, territory, revenue_type,
        CASE revenue_type WHEN 'Retention' THEN retention_goal
            WHEN 'Acquisition' THEN acquisition_goal END AS goal,
        src_order, loaded_at,
        (sum(revenue) OVER (
            PARTITION BY period, rep_name, territory, revenue_type ORDER BY loaded_at, src_order
        ))::DECIMAL(18,2) AS revenue_so_far
    FROM ({with_rule(VALID_CALLS)})
    WHERE rep_name IS NOT NULL AND territory IS NOT NULL AND revenue IS NOT NULL)
WHERE goal <> 0 AND revenue_so_far >= goal
QUALIFY row_number() OVER (
    PARTITION BY period, rep_name, territory, revenue_type ORDER BY loaded_at, src_order) = 1
"""

ACTIVE_ACCOUNT_SCORES = f"""
SELECT account_id, total_interactions, last_contact, engagement_score, priority_score, next_action
FROM ({score_leads(ACCOUNT_MASTER, CHANNELS_USED)}) SEMI JOIN activities USING (account_id)
"""

_VALUES_UNLESS_DELETED = ", ".join(
    f"CASE WHEN NOT is_deleted THEN {column} END AS {column}"
    for column in [
        "account_name",
        "territory",
        "rep_name",
        "company_size",
        "revenue_potential",
    ]
)

MIRRORED_ACCOUNTS = f"""
SELECT account_id, update_id, changed_at, is_deleted, {_VALUES_UNLESS_DELETED}
FROM ({LATEST_UPDATES})
"""

DIALING_SESSIONS = f"""
WITH marked AS (
    SELECT *, call_time > lag(call_time) OVER (PARTITION BY rep_name ORDER BY call_time)
        + INTERVAL 30 MINUTE AS after_gap
    FROM ({VALID_CALLS}) WHERE rep_name IS NOT NULL AND length(call_date) > 10
), numbered AS (
    SELECT *, {count_if("after_gap")} OVER (PARTITION BY rep_name ORDER BY call_time) AS session
    FROM marked
)
SELECT rep_name, min(call_time) AS session_start, max(call_time) AS session_end,
    count(*) AS total_calls, {CONVERSIONS} AS converted, {REVENUE} AS revenue
FROM numbered GROUP BY rep_name, session
"""

MISSED_FOLLOW_UPS = f"""
WITH qualified AS (
    SELECT src_order, account_id, rep_name, call_time, call_time + INTERVAL 72 HOUR AS due_time
    FROM ({VALID_CALLS}) WHERE outcome = 'Qualified' AND account_id IS NOT NULL
)
SELECT * FROM qualified q ANTI JOIN ({TOUCHPOINTS}) t
    ON t.account_id = q.account_id AND activity_time > call_time AND activity_time <= due_time
WHERE due_time <= {AS_OF}
"""
