"""DuckDB SQL equivalents of ``queries.leads``."""

from dialwright.queries.accounts_sql import ACCOUNT_MASTER
from dialwright.queries.common_sql import (
    VALID_ACTIVITIES,
    UNIQUE_ACCOUNTS,
    TYPED_PROSPECTS,
    score_leads,
    round_exact,
    score_prospects,
    truncate_to_bigint,
)

CHANNELS_USED = " + ".join(
    f"CASE WHEN {channel} > 0 THEN 1 ELSE 0 END"
    for channel in ("calls", "emails", "meetings")
)
RANKING_COLUMNS = (
    "engagement_score, ltv_score, fit_score, priority_score, priority_rank, next_action"
)

_SCORED = score_leads(TYPED_PROSPECTS)

RANKED_LEADS = (
    f"SELECT src_order, prospect_name, rep_name, {RANKING_COLUMNS} FROM ({_SCORED})"
)

RANKED_ACCOUNTS = f"""
SELECT src_order, account_id, account_name, full_name, last_contact, {RANKING_COLUMNS}
FROM ({score_leads(ACCOUNT_MASTER, CHANNELS_USED)})
"""

LEAD_SUMMARY = f"""
SELECT count(*) AS leads,
    {round_exact("sum(priority_score::DECIMAL(38,2))::DOUBLE / count(*)", 2)} AS avg_priority_score
FROM ({_SCORED})
"""

TOP_LEADS = f"""
SELECT (row_number() OVER (ORDER BY priority_score DESC, src_order))::INTEGER AS list_position,
    src_order, priority_rank, prospect_name AS lead_name, priority_score, next_action
FROM ({_SCORED}) QUALIFY list_position <= 10
"""

MODEL_COMPARISON = f"""
SELECT tier, next_action,
    l.total_interactions IS NULL OR l.company_size IS NULL OR l.revenue_potential IS NULL
        OR l.historical_conversion_rate IS NULL AS has_gaps,
    count(*) AS prospects, avg(combined_score) AS avg_combined_score,
    avg(priority_score) AS avg_priority_score
FROM ({_SCORED}) l JOIN ({score_prospects(TYPED_PROSPECTS)}) USING (src_order)
GROUP BY ALL
"""

ENGAGEMENT_SCORES = f"SELECT src_order, engagement_score FROM ({_SCORED})"
FIT_SCORES = f"SELECT src_order, campaign_type, fit_score FROM ({_SCORED})"
NEXT_ACTIONS = (
    f"SELECT src_order, engagement_score, ltv_score, next_action FROM ({_SCORED})"
)
PRIORITY_RANKS = f"SELECT src_order, priority_score, priority_rank FROM ({_SCORED})"

_TRIALS_AS_LEADS = f"""
SELECT trial_id, assigned_at, step, converted, campaign_type, historical_conversion_rate,
    {truncate_to_bigint("company_size")} AS company_size, {truncate_to_bigint("revenue_potential")} AS revenue_potential,
    count(activity_id) AS total_interactions, max(activity_time) AS last_contact,
    count(*) FILTER (activity_type = 'Call') AS calls,
    count(*) FILTER (activity_type = 'Email') AS emails,
    count(*) FILTER (activity_type = 'Meeting') AS meetings
FROM (SELECT DISTINCT * FROM outreach_trials) t JOIN ({UNIQUE_ACCOUNTS}) USING (account_id)
LEFT JOIN ({VALID_ACTIVITIES}) a ON a.account_id = t.account_id AND activity_time < assigned_at
WHERE converted IS NOT NULL AND step IN ('Wait', 'Call', 'Email', 'Meeting')
GROUP BY ALL
"""

TRIAL_RESULTS = f"""
SELECT *, converted_share
    - max(converted_share) FILTER (step = 'Wait') OVER (PARTITION BY next_action) AS uplift
FROM (
    SELECT next_action, step, count(*) AS trials, count(*) FILTER (converted) AS conversions,
        conversions / trials AS converted_share
    FROM ({score_leads(_TRIALS_AS_LEADS, CHANNELS_USED, "assigned_at")})
    GROUP BY next_action, step)
"""
