"""DuckDB SQL equivalents of ``queries.deals``."""

from dialwright.queries.common_sql import UNIQUE_ACCOUNTS, count_if, sum_money

_OPEN = "coalesce(stage, '') NOT IN ('Closed Won', 'Closed Lost')"
_WON = "stage = 'Closed Won'"
_NEWEST_FIRST = "ORDER BY modified_at DESC, src_order DESC"

_CURRENT_STATES = f"""
SELECT *, {_OPEN} AS is_open, min(modified_at) OVER (PARTITION BY opportunity_id) AS opened_at
FROM opportunities QUALIFY row_number() OVER (PARTITION BY opportunity_id {_NEWEST_FIRST}) = 1
"""

ACCOUNT_DEALS = f"""
WITH deals AS ({_CURRENT_STATES}), largest AS (
    SELECT account_id, stage AS top_stage, probability AS top_probability FROM deals WHERE is_open
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY amount DESC NULLS LAST, opportunity_id) = 1
)
SELECT account_id, account_name, {count_if("is_open")} AS open_deals, {count_if(_WON)} AS won_deals,
    {sum_money("amount", "is_open")} AS open_amount, {sum_money("amount", _WON)} AS won_amount,
    coalesce(sum(amount * probability) FILTER (is_open), 0)::DOUBLE / 100 AS weighted_open_amount,
    top_stage, top_probability
FROM ({UNIQUE_ACCOUNTS}) LEFT JOIN deals USING (account_id) LEFT JOIN largest USING (account_id)
GROUP BY ALL
"""

DEAL_VELOCITY = f"""
SELECT territory, {count_if("is_open")} AS open_deals, {count_if(_WON)} AS won_deals,
    {count_if("stage = 'Closed Lost'")} AS lost_deals,
    won_deals / nullif(won_deals + lost_deals, 0) AS win_rate,
    avg(amount) FILTER ({_WON}) AS avg_won_amount,
    avg((epoch_us(modified_at) - epoch_us(opened_at)) / 86400e6) FILTER ({_WON}) AS avg_cycle_days,
    open_deals * win_rate * avg_won_amount / nullif(avg_cycle_days, 0) AS revenue_per_day
FROM ({_CURRENT_STATES}) WHERE territory IS NOT NULL GROUP BY territory
"""

STAGE_FUNNEL = """
WITH stays AS (
    SELECT * FROM opportunities WHERE stage IS NOT NULL
    QUALIFY stage IS DISTINCT FROM
        lag(stage) OVER (PARTITION BY opportunity_id ORDER BY modified_at, src_order)
), moves AS (
    SELECT opportunity_id, stage AS from_stage, lead(stage) OVER w AS to_stage,
        (epoch_us(lead(modified_at) OVER w) - epoch_us(modified_at)) / 86400e6 AS days
    FROM stays WINDOW w AS (PARTITION BY opportunity_id ORDER BY modified_at, src_order)
)
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT opportunity_id) AS deals,
    avg(days) AS avg_days, median(days) AS median_days
FROM moves WHERE to_stage IS NOT NULL GROUP BY ALL
"""

FORECAST_VS_ACTUAL = f"""
WITH by_month AS (
    SELECT *,
        unnest(generate_series(DATE '2025-08-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS month
    FROM opportunities
), at_start AS (
    SELECT * FROM by_month WHERE modified_at < month
    QUALIFY row_number() OVER (PARTITION BY opportunity_id, month {_NEWEST_FIRST}) = 1
), at_end AS (
    SELECT * FROM by_month
    QUALIFY row_number() OVER (PARTITION BY opportunity_id, month {_NEWEST_FIRST}) = 1
), counted AS (
    SELECT *, false AS won FROM at_start WHERE {_OPEN}
    UNION ALL
    SELECT *, true FROM at_end WHERE {_WON}
)
SELECT strftime(month, '%Y-%m') AS period, territory, {count_if("NOT won")} AS forecast_deals,
    coalesce(sum(amount * probability) FILTER (NOT won), 0)::DOUBLE / 100 AS forecast_amount,
    {count_if("won")} AS won_deals, {sum_money("amount", "won")} AS actual_amount,
    actual_amount / nullif(forecast_amount, 0) * 100 AS attainment_pct
FROM counted WHERE territory IS NOT NULL AND date_trunc('month', close_date) = month
GROUP BY month, territory
"""
