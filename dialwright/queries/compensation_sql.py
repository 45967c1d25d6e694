"""DuckDB SQL equivalents of ``queries.compensation``."""

from dialwright.queries.common_sql import (
    VALID_CALLS,
    normalize_date_text,
    sum_money,
    round_scaled,
    timestamp,
    with_declared_formats,
)

# Default rule for territories that are missing from a plan.
_DEFAULT_RULE = {
    "retention_weight": "0.6e0",
    "acquisition_weight": "0.4e0",
    "retention_goal": "50000",
    "acquisition_goal": "30000",
    "base_rate": "0.08e0",
}
_KEY_COLUMNS = "rep_name, territory, period"

_RULE_PARAMETERS = ", ".join(
    f"""CASE WHEN json_type(entry, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '{name}')::DOUBLE END AS {name}""" for name in _DEFAULT_RULE
)

PLAN_RULES = f"""
WITH plans AS (
    SELECT plan_name, CASE WHEN json_valid(plan_json) THEN plan_json END AS plan FROM comp_plans
), entries AS (
    SELECT plan_name, unnest(json_keys(plan, '$.territories')) AS territory,
        generate_subscripts(json_keys(plan, '$.territories'), 1) AS place,
        unnest(json_extract(plan, '$.territories.*')) AS entry
    FROM plans
)
SELECT plan_name, territory, {_RULE_PARAMETERS},
    base_rate + retention_weight + acquisition_weight IS NOT NULL AS usable
FROM (SELECT * FROM entries QUALIFY place = max(place) OVER (PARTITION BY plan_name, territory))
WHERE json_type(entry) <> 'NULL'
"""


def with_rule(source: str, plan: str = "current") -> str:
    """Join each row to its territory's rate, weights and goals, falling back to the default rule."""
    rule_columns = ", ".join(
        f"CASE WHEN plan_name IS NULL THEN {default} ELSE {name} END AS {name}"
        for name, default in _DEFAULT_RULE.items()
    )
    return f"""
    SELECT s.*, {rule_columns} FROM ({source}) s
    LEFT JOIN ({PLAN_RULES}) r ON r.territory = s.territory AND plan_name = '{plan}'
    """


def _aggregate_revenue(condition: str = "true") -> str:
    return f"""
    SELECT {_KEY_COLUMNS},
        {sum_money("revenue", "revenue_type = 'Retention'")} AS retention_revenue,
        {sum_money("revenue", "revenue_type = 'Acquisition'")} AS acquisition_revenue
    FROM ({VALID_CALLS})
    WHERE rep_name IS NOT NULL AND territory IS NOT NULL AND ({condition}) GROUP BY {_KEY_COLUMNS}
    """


def _commission(revenue_type: str) -> str:
    return f"{revenue_type}_revenue::DOUBLE * base_rate * {revenue_type}_weight"


def _goal_attainment(revenue_type: str) -> str:
    attainment_pct = (
        f"{revenue_type}_revenue::DOUBLE / nullif({revenue_type}_goal, 0) * 100"
    )
    return f"coalesce({round_scaled(attainment_pct, 1)}, 0)"


def _build_statements(condition: str = "true", plan: str = "current") -> str:
    retention = _commission("retention")
    acquisition = _commission("acquisition")
    return f"""
    SELECT {_KEY_COLUMNS}, retention_revenue, acquisition_revenue,
        {round_scaled(retention, 2)} AS retention_commission,
        {round_scaled(acquisition, 2)} AS acquisition_commission,
        {round_scaled(f"{retention} + {acquisition}", 2)} AS total_commission,
        {_goal_attainment("retention")} AS retention_goal_pct,
        {_goal_attainment("acquisition")} AS acquisition_goal_pct
    FROM ({with_rule(_aggregate_revenue(condition), plan)})
    """


REVENUE_BY_TYPE = _aggregate_revenue()
RULES_APPLIED = f"SELECT {_KEY_COLUMNS}, {', '.join(_DEFAULT_RULE)} FROM ({with_rule(REVENUE_BY_TYPE)})"
ALL_STATEMENTS = _build_statements()
MONTH_STATEMENT = _build_statements("period = '2026-02'")
STATEMENT_ON_PAYDAY = _build_statements(
    "period = '2026-02' AND loaded_at < '2026-03-01'"
)
STATEMENT_WEEK_AFTER_PAYDAY = _build_statements(
    "period = '2026-02' AND loaded_at < '2026-03-08'"
)
STATEMENT_WITH_DECLARED_DATES = with_declared_formats(MONTH_STATEMENT)
RESTATED_STATEMENTS = _build_statements(
    "period = '2026-02' OR loaded_at < '2026-03-01'"
)

COMMISSIONS = f"""
SELECT {_KEY_COLUMNS}, retention_commission, acquisition_commission, total_commission
FROM ({ALL_STATEMENTS})
"""

GOAL_ATTAINMENT = f"SELECT {_KEY_COLUMNS}, retention_goal_pct, acquisition_goal_pct FROM ({ALL_STATEMENTS})"

COMMISSION_TOTALS = f"""
SELECT period, count(*) AS statements, count(DISTINCT rep_name) AS reps,
    {sum_money("total_commission")} AS total_commission
FROM ({ALL_STATEMENTS}) GROUP BY period
"""

YEAR_TO_DATE = f"""
SELECT {_KEY_COLUMNS}, retention_revenue, acquisition_revenue, total_commission,
    (sum(total_commission::DECIMAL(18,2)) OVER (
        PARTITION BY rep_name, territory, left(period, 4) ORDER BY period
    ))::DECIMAL(18,2) AS ytd_total
FROM ({ALL_STATEMENTS})
"""

PROJECTED_EARNINGS = f"""
SELECT rep_name, {sum_money("total_commission", "period = '2026-03'")} AS month_to_date,
    {sum_money("total_commission")} AS year_to_date,
    month_to_date::DOUBLE * 31 / 18 AS projected_month,
    year_to_date::DOUBLE * 365 / 77 AS projected_year
FROM ({_build_statements("report_date BETWEEN '2026-01-01' AND '2026-03-18'")}) GROUP BY rep_name
"""

PLAN_COMPARISON = f"""
SELECT rep_name, territory, count(*) AS months,
    {sum_money("c.total_commission")} AS current_commission,
    {sum_money("p.total_commission")} AS proposed_commission,
    (proposed_commission - current_commission)::DECIMAL(18,2) AS difference
FROM ({ALL_STATEMENTS}) c JOIN ({_build_statements(plan="proposed")}) p USING ({_KEY_COLUMNS})
GROUP BY rep_name, territory
"""

_ON_TIME = "loaded_at < date_trunc('month', call_time) + INTERVAL 1 MONTH"

TRUE_UPS = f"""
SELECT period, rep_name, territory,
    coalesce(paid.total_commission, 0)::DECIMAL(18,2) AS paid_commission,
    owed.total_commission::DECIMAL(18,2) AS owed_commission,
    (owed_commission - paid_commission)::DECIMAL(18,2) AS true_up, late_rows
FROM ({ALL_STATEMENTS}) owed
LEFT JOIN ({_build_statements(_ON_TIME)}) paid USING ({_KEY_COLUMNS})
LEFT JOIN (
    SELECT {_KEY_COLUMNS}, count(*) AS late_rows FROM ({VALID_CALLS}) WHERE NOT {_ON_TIME} GROUP BY ALL
) USING ({_KEY_COLUMNS})
WHERE paid_commission <> owed_commission
"""

SALES_WITH_STATUS = f"""
SELECT *, CASE WHEN {timestamp("call_date")} IS NULL THEN 'bad_date'
    WHEN rep_name IS NULL THEN 'no_rep'
    WHEN territory IS NULL THEN 'no_territory'
    WHEN coalesce(revenue_type, '') NOT IN ('Retention', 'Acquisition') THEN 'other_type'
    WHEN src_order > min(src_order) OVER (
        PARTITION BY call_date, rep_name, territory, campaign_type, outcome, revenue_type, revenue,
            account_id, call_script) THEN 'paid_again'
    ELSE 'paid' END AS status
FROM sales_log
"""

PAYROLL_EXCEPTIONS = (
    f"SELECT * FROM ({SALES_WITH_STATUS}) WHERE revenue <> 0 AND status <> 'paid'"
)

_REVENUE_BY_STATUS = f"""
SELECT coalesce(strftime({timestamp("meant")}, '%Y-%m'), 'unknown') AS period,
    coalesce(territory, '(none)') AS territory, status, count(*) AS log_rows,
    {sum_money("revenue")} AS all_revenue,
    {sum_money("revenue", "revenue_type = 'Retention'")} AS retention_revenue,
    {sum_money("revenue", "revenue_type = 'Acquisition'")} AS acquisition_revenue
FROM (SELECT *, {normalize_date_text("call_date")} AS meant FROM ({SALES_WITH_STATUS})) GROUP BY 1, 2, 3
"""

PAYROLL_RECONCILIATION = f"""
SELECT period, territory, status, log_rows, all_revenue AS revenue,
    {round_scaled(f"{_commission('retention')} + {_commission('acquisition')}", 2)}::DECIMAL(18,2)
        AS commission
FROM ({with_rule(_REVENUE_BY_STATUS)})
"""
