"""DuckDB SQL equivalents of the queries in ``queries.accounts``."""

from dialwright.queries.common_sql import (
    AS_OF,
    CONVERSIONS,
    VALID_ACTIVITIES,
    VALID_CALLS,
    DEDUPLICATED_ACCOUNTS,
    UNIQUE_ACCOUNTS,
    REVENUE,
    count_if,
    finite_or_null,
    sum_money,
    score_prospects,
    timestamp,
    truncate_to_bigint,
)

PRIMARY_CONTACTS = """
SELECT account_id, full_name, phone, email FROM contacts
WHERE src_order IN (SELECT min(src_order) FROM contacts GROUP BY contact_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY contact_id NULLS LAST) = 1
"""

ACTIVITY_SUMMARY = f"""
SELECT account_id, count(activity_id) AS total_interactions,
    max({timestamp("activity_date")}) AS last_contact,
    min({timestamp("activity_date")}) AS first_contact,
    {count_if("activity_type = 'Call'")} AS calls,
    {count_if("activity_type = 'Email'")} AS emails,
    {count_if("activity_type = 'Meeting'")} AS meetings
FROM activities WHERE account_id IS NOT NULL GROUP BY account_id
"""

ACCOUNT_MASTER = f"""
SELECT a.* REPLACE (
        {timestamp("created_date")} AS created_date,
        {timestamp("last_activity_date")} AS last_activity_date,
        {truncate_to_bigint("company_size")} AS company_size,
        {truncate_to_bigint("revenue_potential")} AS revenue_potential),
    full_name, phone, email,
    coalesce(total_interactions, 0) AS total_interactions, last_contact, first_contact,
    coalesce(calls, 0) AS calls, coalesce(emails, 0) AS emails, coalesce(meetings, 0) AS meetings
FROM ({DEDUPLICATED_ACCOUNTS}) a
LEFT JOIN ({PRIMARY_CONTACTS}) c ON a.account_id IS NOT DISTINCT FROM c.account_id
LEFT JOIN ({ACTIVITY_SUMMARY}) s ON a.account_id = s.account_id
"""

ACCOUNTS_WITH_CONTACT = f"""
SELECT * EXCLUDE (total_interactions, last_contact, first_contact, calls, emails, meetings)
FROM ({ACCOUNT_MASTER})
"""

ACCOUNTS_WITH_ACTIVITY = (
    f"SELECT * EXCLUDE (full_name, phone, email) FROM ({ACCOUNT_MASTER})"
)

LATEST_UPDATES = f"""
SELECT * REPLACE (
    {finite_or_null("company_size")} AS company_size, {finite_or_null("revenue_potential")} AS revenue_potential)
FROM account_updates
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

MERGED_ACCOUNTS = f"""
WITH known AS ({UNIQUE_ACCOUNTS}), latest AS ({LATEST_UPDATES})
SELECT account_id, account_name, territory, rep_name, company_size, revenue_potential,
    NULL::TIMESTAMP AS changed_at, 'kept' AS merge_action
FROM known ANTI JOIN latest USING (account_id)
UNION ALL
SELECT account_id, account_name, territory, rep_name, company_size, revenue_potential, changed_at,
    CASE WHEN account_id IN (SELECT account_id FROM known) THEN 'updated' ELSE 'inserted' END
FROM latest WHERE NOT is_deleted
"""

OWNER_HISTORY = f"""
WITH states AS (
    SELECT account_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, rep_name, territory
    FROM ({UNIQUE_ACCOUNTS})
    UNION ALL (
        SELECT account_id, changed_at, is_deleted, rep_name, territory FROM account_updates
        QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1)
), breaks AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted OR coalesce(lag(is_deleted) OVER w, true)
        OR rep_name IS DISTINCT FROM lag(rep_name) OVER w
        OR territory IS DISTINCT FROM lag(territory) OVER w
), runs AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
        AS valid_to
    FROM breaks
)
SELECT account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST))::INTEGER
        AS version_no,
    rep_name, territory, changed_at AS valid_from, valid_to
FROM runs WHERE NOT is_deleted
"""

CREDIT_FINDINGS = f"""
SELECT src_order, c.account_id, call_time, c.rep_name, h.rep_name AS owner_rep, revenue,
    CASE WHEN h.rep_name IS NULL THEN 'no_owner' ELSE 'other_owner' END AS finding
FROM ({VALID_CALLS}) c
LEFT JOIN ({OWNER_HISTORY}) h ON c.account_id = h.account_id
    AND call_time >= coalesce(valid_from, '-infinity')
    AND call_time < coalesce(valid_to, 'infinity')
WHERE outcome = 'Converted' AND c.rep_name IS NOT NULL AND c.account_id IS NOT NULL
    AND c.rep_name IS DISTINCT FROM h.rep_name
"""

CONTACT_HISTORY = f"""
SELECT account_id, count(*) AS touches, count(DISTINCT activity_time::DATE) AS active_days,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days,
    list({{'activity_date': activity_time, 'activity_type': activity_type}}
        ORDER BY activity_time DESC, activity_type NULLS LAST)[1:5] AS recent
FROM (
    SELECT *, activity_time::DATE
        - lag(activity_time::DATE) OVER (PARTITION BY account_id ORDER BY activity_time) AS gap
    FROM ({VALID_ACTIVITIES}) WHERE activity_time <= {AS_OF})
GROUP BY account_id
"""

_ACCOUNTS_BY_MONTH = f"""
WITH months AS (
    SELECT account_id, campaign_type, historical_conversion_rate,
        {truncate_to_bigint("company_size")} AS company_size, {truncate_to_bigint("revenue_potential")} AS revenue_potential,
        unnest(generate_series(DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS as_of
    FROM ({UNIQUE_ACCOUNTS})
)
SELECT m.*, count(activity_id) AS total_interactions, max(activity_time) AS last_contact
FROM months m
LEFT JOIN ({VALID_ACTIVITIES}) a ON a.account_id = m.account_id AND activity_time < as_of
GROUP BY ALL
"""

SCORE_HISTORY = f"""
SELECT account_id, as_of::DATE AS score_date, engagement_score, ltv_score, fit_score,
    combined_score, tier, lag(tier) OVER (PARTITION BY account_id ORDER BY as_of) AS previous_tier
FROM ({score_prospects(_ACCOUNTS_BY_MONTH, "as_of")})
"""

SCORE_BACKTEST = f"""
WITH results AS (
    SELECT account_id, date_trunc('month', call_time)::DATE AS score_date,
        {CONVERSIONS} AS conversions, {REVENUE} AS revenue
    FROM ({VALID_CALLS}) GROUP BY ALL
)
SELECT score_date, tier, count(*) AS accounts, count(conversions) AS called_accounts,
    {count_if("conversions > 0")} AS converted_accounts, {REVENUE} AS revenue,
    converted_accounts / nullif(called_accounts, 0) * 100 AS conversion_rate
FROM ({SCORE_HISTORY}) LEFT JOIN results USING (account_id, score_date)
GROUP BY score_date, tier
"""

DUPLICATE_CLUSTERS = """
WITH RECURSIVE ids AS (
    SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL
), details AS (
    SELECT account_id, lower(trim(email, ' ')) AS detail FROM contacts WHERE contains(email, '@')
    UNION
    SELECT account_id, regexp_replace(phone, '[^0-9]', '', 'g') AS detail FROM contacts
    WHERE length(detail) >= 7
), telling AS (
    SELECT * FROM details SEMI JOIN ids USING (account_id)
    QUALIFY count(*) OVER (PARTITION BY detail) <= 20
), links AS (
    SELECT DISTINCT a.account_id AS source, b.account_id AS target
    FROM telling a JOIN telling b USING (detail)
), reach AS (
    SELECT account_id, account_id AS reached FROM ids
    UNION
    SELECT account_id, target FROM reach JOIN links ON source = reached
)
SELECT account_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY account_id
"""

_FIRST_NON_NULL_VALUES = ", ".join(
    f"arg_min({name}, account_id) AS {name}"
    for name in (
        "account_name",
        "territory",
        "rep_name",
        "company_size",
        "revenue_potential",
    )
)

SURVIVING_ACCOUNTS = f"""
SELECT cluster_id AS account_id, count(*) AS merged_accounts, {_FIRST_NON_NULL_VALUES},
    coalesce(sum(c.n), 0)::BIGINT AS contact_rows, coalesce(sum(a.n), 0)::BIGINT AS activity_rows,
    coalesce(sum(s.n), 0)::BIGINT AS call_rows, coalesce(sum(o.n), 0)::BIGINT AS opportunity_rows,
    max(latest) AS last_contact, {sum_money("booked")} AS revenue
FROM ({DUPLICATE_CLUSTERS}) JOIN ({UNIQUE_ACCOUNTS}) USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS n FROM contacts GROUP BY 1) c USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS n, max({timestamp("activity_date")}) AS latest
    FROM activities GROUP BY 1
) a USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS n, sum(revenue) AS booked FROM sales_log GROUP BY 1
) s USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS n FROM opportunities GROUP BY 1) o USING (account_id)
GROUP BY cluster_id
"""

FAMILY_ROLLUP = f"""
WITH RECURSIVE nodes AS (
    SELECT account_id, parent_account_id, {REVENUE} AS own_revenue
    FROM ({UNIQUE_ACCOUNTS}) LEFT JOIN sales_log USING (account_id) GROUP BY ALL
), placed AS (
    SELECT account_id, account_id AS root_account_id, 0 AS depth FROM nodes
    WHERE parent_account_id IS NULL OR parent_account_id NOT IN (SELECT account_id FROM nodes)
    UNION ALL
    SELECT n.account_id, root_account_id, depth + 1
    FROM placed p JOIN nodes n ON n.parent_account_id = p.account_id
), families AS (
    SELECT root_account_id, count(*) AS family_accounts, {sum_money("own_revenue")} AS family_revenue
    FROM placed JOIN nodes USING (account_id) GROUP BY root_account_id
)
SELECT account_id, root_account_id, depth, own_revenue, family_accounts, family_revenue
FROM nodes LEFT JOIN placed USING (account_id) LEFT JOIN families USING (root_account_id)
"""
