"""DuckDB reference SQL for ``queries.reports``."""

from dialwright.queries.common_sql import (
    CONVERSIONS,
    VALID_CALLS,
    UNIQUE_ACCOUNTS,
    REVENUE,
    TOUCHPOINTS,
    count_if,
    round_exact,
    round_scaled,
    with_declared_formats,
)


def _rate(numerator: str, denominator: str) -> str:
    return f"coalesce({round_exact(f'{numerator} / nullif({denominator}, 0) * 100', 1)}, 0)"


def _calls_between(start_date: str, end_date: str) -> str:
    return f"""
    SELECT src_order, call_time, rep_name, territory, outcome, revenue FROM ({VALID_CALLS})
    WHERE report_date BETWEEN '{start_date}' AND '{end_date}'
    """


CALLS_TODAY = _calls_between("2026-03-18", "2026-03-18")
CALLS_THIS_WEEK = _calls_between("2026-03-12", "2026-03-18")
CALLS_IN_PAY_PERIOD = _calls_between("2026-02-01", "2026-02-28")

_OUTCOMES = f"""count(src_order) AS total_calls, {count_if("outcome = 'Connected'")} AS connects,
    {count_if("outcome = 'Qualified'")} AS qualified, {CONVERSIONS} AS converted,
    {REVENUE} AS revenue"""
_CALL_METRICS = (
    f"count(outcome) AS calls, {CONVERSIONS} AS conversions, {REVENUE} AS revenue"
)
_CONVERSION_RATE = "conversions / nullif(calls, 0) * 100 AS conversion_rate"


def _metrics_for_days(dates_sql: str) -> str:
    return f"""
    SELECT report_date, {_OUTCOMES}, {_rate("converted", "total_calls")} AS conversion_rate,
        {_rate("connects", "total_calls")} AS connect_rate
    FROM ({dates_sql}) LEFT JOIN ({VALID_CALLS}) USING (report_date) GROUP BY report_date
    """


DAILY_METRICS = _metrics_for_days(f"SELECT DISTINCT report_date FROM ({VALID_CALLS})")
DAILY_RATES = (
    f"SELECT report_date, conversion_rate, connect_rate FROM ({DAILY_METRICS})"
)
BACKFILLED_DAYS = _metrics_for_days(
    "SELECT DATE '2025-07-01' + unnest(range(261))::INTEGER AS report_date"
)

REP_BREAKDOWN = f"""
SELECT report_date, rep_name, {_CALL_METRICS} FROM ({VALID_CALLS})
WHERE rep_name IS NOT NULL GROUP BY report_date, rep_name
"""

CAMPAIGN_BREAKDOWN = f"""
SELECT report_date, campaign_type, count(outcome) AS calls, {CONVERSIONS} AS conversions,
    {_rate("conversions", "calls")} AS conversion_rate
FROM ({VALID_CALLS}) WHERE campaign_type IS NOT NULL GROUP BY report_date, campaign_type
"""

DAILY_REPORT = f"""
SELECT *,
    (SELECT coalesce(list(struct_pack(rep_name, calls, conversions, revenue)
        ORDER BY conversions DESC, rep_name), [])
     FROM ({REP_BREAKDOWN}) WHERE report_date = '2026-03-18') AS rep_breakdown,
    (SELECT coalesce(list(struct_pack(campaign_type, calls, conversions)
        ORDER BY campaign_type), [])
     FROM ({CAMPAIGN_BREAKDOWN}) WHERE report_date = '2026-03-18') AS campaign_breakdown
FROM ({_metrics_for_days("SELECT DATE '2026-03-18' AS report_date")})
"""

_DOLLARS = "format('{:,.2f}', revenue::DOUBLE)"

REPORT_TEXTS = f"""
WITH reps AS (
    SELECT report_date, list_concat(
        ['  REP BREAKDOWN:', printf('  %-18s %6s %6s %10s', 'Rep', 'Calls', 'Conv', 'Rev'),
            '  ' || repeat('─', 42)],
        list(printf('  %s %6d %6d $%9s', rep_name || repeat(' ', 18 - length(rep_name)),
            calls, conversions, {_DOLLARS}) ORDER BY conversions DESC, rep_name),
        ['']) AS rep_lines
    FROM ({REP_BREAKDOWN}) GROUP BY report_date
), campaigns AS (
    SELECT report_date, list_concat(
        ['  CAMPAIGN BREAKDOWN:'],
        list(printf('    %s %d calls, %d conv (%s%%)',
            campaign_type || repeat(' ', 25 - length(campaign_type)), calls, conversions,
            CASE WHEN calls = 0 THEN '0' ELSE printf('%.1f', conversion_rate) END)
            ORDER BY campaign_type),
        ['']) AS campaign_lines
    FROM ({CAMPAIGN_BREAKDOWN}) GROUP BY report_date
)
SELECT report_date, array_to_string(list_concat(
    [repeat('=', 55), '  DAILY SALES REPORT — ' || report_date, repeat('=', 55), '',
        printf('  %-17s: %d', 'Total Calls', total_calls),
        printf('  %-17s: %d  (%.1f%%)', 'Connects', connects, connect_rate),
        printf('  %-17s: %d', 'Qualified', qualified),
        printf('  %-17s: %d  (%.1f%%)', 'Converted', converted, conversion_rate),
        printf('  %-17s: $%s', 'Revenue', {_DOLLARS}), ''],
    coalesce(rep_lines, []), coalesce(campaign_lines, []), [repeat('=', 55)]
), chr(10)) AS report_text
FROM ({DAILY_METRICS}) LEFT JOIN reps USING (report_date) LEFT JOIN campaigns USING (report_date)
"""

WEEKLY_TREND = f"""
SELECT call_time::DATE AS report_date, count(outcome) AS calls, {CONVERSIONS} AS conversions,
    {round_scaled("conversions / nullif(calls, 0) * 100", 1)} AS conversion_rate
FROM ({CALLS_THIS_WEEK}) GROUP BY report_date
"""

TERRITORY_COMPARISON = f"""
SELECT *, converted / total_calls * 100 AS conversion_rate,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY report_date), 0) AS revenue_share,
    (rank() OVER (PARTITION BY report_date ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM (
    SELECT report_date, territory, count(*) AS total_calls, {CONVERSIONS} AS converted,
        {REVENUE} AS revenue
    FROM ({VALID_CALLS}) WHERE territory IS NOT NULL GROUP BY report_date, territory)
"""

TOP_AND_STRUGGLING_REPS = " UNION ALL ".join(
    f"""(
    SELECT report_date, '{list_name}' AS list_name,
        (row_number() OVER (PARTITION BY report_date ORDER BY {order_by}, rep_name))::INTEGER
            AS list_position,
        rep_name, calls, conversions, revenue
    FROM ({REP_BREAKDOWN}) WHERE {condition} QUALIFY list_position <= 3
    )"""
    for list_name, condition, order_by in [
        ("top", "conversions > 0", "conversions DESC, revenue DESC"),
        ("struggling", "conversions = 0 AND calls > 0", "calls DESC"),
    ]
)

CAMPAIGN_TRENDS = " UNION ALL ".join(f"""(
    WITH periods AS (
        SELECT '{grain}' AS grain, date_trunc('{grain}', call_time)::DATE AS period_start,
            campaign_type, {_CALL_METRICS}, {_CONVERSION_RATE}
        FROM ({VALID_CALLS}) WHERE campaign_type IS NOT NULL GROUP BY period_start, campaign_type
    )
    SELECT p.*, p.calls - b.calls AS calls_change,
        (p.revenue - b.revenue)::DECIMAL(18,2) AS revenue_change
    FROM periods p LEFT JOIN periods b ON b.campaign_type = p.campaign_type
        AND b.period_start + INTERVAL 1 {grain} = p.period_start
    )""" for grain in ["week", "month"])

KPI_CUBE = f"""
SELECT grouping(p, t, c)::INTEGER AS total_level, coalesce(p, '(all)') AS period,
    coalesce(t, '(all)') AS territory, coalesce(c, '(all)') AS campaign_type, {_OUTCOMES},
    count(DISTINCT rep_name) AS active_reps
FROM (
    SELECT period AS p, coalesce(territory, '(none)') AS t, coalesce(campaign_type, '(none)') AS c,
        src_order, outcome, revenue, rep_name
    FROM ({VALID_CALLS}))
GROUP BY CUBE (p, t, c) HAVING count(*) > 0
"""

REP_TRAILING_WEEK = f"""
SELECT d.rep_name, d.report_date, {_CALL_METRICS}, {_CONVERSION_RATE}
FROM (SELECT DISTINCT rep_name, report_date FROM ({VALID_CALLS})) d
JOIN ({VALID_CALLS}) c
    ON c.rep_name = d.rep_name AND c.report_date BETWEEN d.report_date - 6 AND d.report_date
GROUP BY d.rep_name, d.report_date
"""

SCRIPT_TEST = f"""
WITH trials AS (
    SELECT campaign_type, call_script, count(*) AS calls, {CONVERSIONS} AS conversions
    FROM sales_log WHERE outcome IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT s.*, c.calls AS control_calls, c.conversions AS control_conversions,
        s.conversions / s.calls - c.conversions / c.calls AS rate_difference,
        (s.conversions + c.conversions) / (s.calls + c.calls) AS p
    FROM trials s JOIN trials c USING (campaign_type)
    WHERE s.call_script <> 'control' AND c.call_script = 'control'
)
SELECT * EXCLUDE (p),
    rate_difference / nullif(sqrt(p * (1 - p) * (1 / calls + 1 / control_calls)), 0) AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS significant
FROM paired
"""

COACHING_FLAGS = f"""
SELECT rep_name, count(*) AS calls, {CONVERSIONS} AS conversions, fsum(p) AS expected_conversions,
    (conversions - expected_conversions) / nullif(sqrt(fsum(p * (1 - p))), 0) AS z_score,
    coalesce(z_score < -1.96, false) AS needs_coaching
FROM (
    SELECT *,
        avg((outcome = 'Converted')::INTEGER) OVER (PARTITION BY territory, campaign_type) AS p
    FROM sales_log WHERE rep_name IS NOT NULL AND territory IS NOT NULL
        AND campaign_type IS NOT NULL AND outcome IS NOT NULL)
GROUP BY rep_name
"""

INDUSTRY_FIT = f"""
SELECT *, conversion_rate / nullif(sum(conversions) OVER () / sum(calls) OVER () * 100, 0) AS lift
FROM (
    SELECT industry,
        CASE WHEN company_size IS NULL OR company_size < 0 THEN 'unknown'
            WHEN company_size < 100 THEN 'small' WHEN company_size < 1000 THEN 'medium'
            ELSE 'large' END AS size_band,
        count(DISTINCT account_id) AS accounts, count(*) AS calls, {CONVERSIONS} AS conversions,
        {_CONVERSION_RATE}
    FROM sales_log JOIN ({UNIQUE_ACCOUNTS}) USING (account_id)
    WHERE outcome IS NOT NULL AND industry IS NOT NULL GROUP BY industry, size_band)
"""

CONVERSION_ATTRIBUTION = f"""
SELECT src_order, c.account_id, call_time, revenue, activity_time AS touch_time,
    activity_type AS touch_type
FROM (SELECT * FROM ({VALID_CALLS}) WHERE outcome = 'Converted') c
LEFT JOIN ({TOUCHPOINTS}) t ON t.account_id = c.account_id
    AND activity_time < call_time AND activity_time >= call_time - INTERVAL 720 HOUR
QUALIFY row_number() OVER (
    PARTITION BY src_order
    ORDER BY activity_time DESC, list_position(['Meeting', 'Email', 'Call'], activity_type)) = 1
"""

RETENTION_COHORTS = f"""
WITH calls AS (
    SELECT *, date_trunc('month', call_time) AS month FROM ({VALID_CALLS})
), members AS (
    SELECT account_id, min(month) AS joined FROM calls
    WHERE account_id IS NOT NULL AND revenue_type = 'Acquisition' AND revenue > 0 GROUP BY ALL
), grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', joined, DATE '2026-03-01')))::INTEGER
        AS months_after
    FROM (SELECT joined, count(*) AS cohort_accounts FROM members GROUP BY joined)
), renewals AS (
    SELECT joined, date_diff('month', joined, month) AS months_after, account_id, revenue
    FROM calls JOIN members USING (account_id) WHERE revenue_type = 'Retention'
)
SELECT strftime(joined, '%Y-%m') AS cohort, months_after, cohort_accounts,
    count(DISTINCT account_id) FILTER (revenue > 0) AS retained_accounts,
    {REVENUE} AS retention_revenue
FROM grid LEFT JOIN renewals USING (joined, months_after) GROUP BY ALL
"""

# Exact baselines for the approximate queries.

EXACT_ACCOUNTS_REACHED = f"""
SELECT territory, coalesce(period, 'all') AS period, count(*) AS calls,
    count(DISTINCT account_id) AS accounts_reached
FROM ({VALID_CALLS})
WHERE territory IS NOT NULL AND account_id IS NOT NULL
    AND outcome IN ('Connected', 'Qualified', 'Converted')
GROUP BY territory, ROLLUP (period)
"""

SALE_SIZES = """
SELECT territory, revenue_type, list(revenue) AS sizes FROM sales_log
WHERE outcome = 'Converted' AND revenue > 0 AND territory IS NOT NULL AND revenue_type IS NOT NULL
GROUP BY territory, revenue_type
"""

ACTIVITIES_PER_ACCOUNT = """
SELECT account_id, count(*) AS activities FROM activities
WHERE account_id IS NOT NULL GROUP BY account_id
"""

REPORT_FROM_STORED_LOG = with_declared_formats(DAILY_REPORT)
