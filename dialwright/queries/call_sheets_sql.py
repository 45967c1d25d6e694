"""DuckDB SQL equivalents of ``queries.call_sheets``."""

from dialwright.queries.accounts_sql import ACCOUNT_MASTER
from dialwright.queries.common_sql import (
    TYPED_PROSPECTS,
    count_if,
    round_scaled,
    score_prospects,
)

_SCORED = score_prospects(TYPED_PROSPECTS)
_DETAIL_COLUMNS = """territory, prospect_name, campaign_type, tier, combined_score, engagement_score,
    ltv_score, fit_score, last_contact, phone, email"""


def _row_number(partition_by: str, tiebreaker: str = "src_order") -> str:
    window = f"PARTITION BY {partition_by} ORDER BY combined_score DESC, {tiebreaker}"
    return f"(row_number() OVER ({window}))::INTEGER"


def call_sheet(source: str, tiebreaker: str = "src_order") -> str:
    """Build the default call sheet query from a query of typed prospects."""
    return f"""
    SELECT {tiebreaker}, rep_name, {_row_number("rep_name", tiebreaker)} AS call_position, {_DETAIL_COLUMNS}
    FROM ({score_prospects(source)}) WHERE rep_name IS NOT NULL QUALIFY call_position <= 25
    """


CALL_SHEET = call_sheet(TYPED_PROSPECTS)

SHEET_FROM_MASTER = call_sheet(
    f"SELECT *, account_name AS prospect_name FROM ({ACCOUNT_MASTER})",
    "src_order, account_id",
)


def _setting(name: str, default: float) -> str:
    return f"coalesce((config_json ->> '{name}')::DOUBLE, {default}e0)"


_CONFIGURED_SCORE = f"""engagement_score * {_setting("weight_engagement", 0.4)}
    + ltv_score * {_setting("weight_ltv", 0.35)} + fit_score * {_setting("weight_fit", 0.25)}"""

CONFIGURED_SHEETS = f"""
WITH paired AS (
    SELECT src_order, rep_name, prospect_name, engagement_score, ltv_score, fit_score,
        unnest((SELECT list(c) FROM sheet_configs c), recursive := true)
    FROM ({_SCORED})
), scored AS (
    SELECT *, {round_scaled(_CONFIGURED_SCORE, 2)} AS combined_score,
        CASE WHEN json_exists(config_json, '$.default_capacity')
            THEN nullif((config_json ->> 'default_capacity')::BIGINT, 0) ELSE 25 END AS capacity
    FROM paired
)
SELECT config_name, src_order, rep_name,
    CASE WHEN rep_name IS NOT NULL THEN {_row_number("config_name, rep_name")} END AS call_position,
    prospect_name,
    CASE WHEN combined_score >= {_setting("tier_1_threshold", 7.0)} THEN 1
        WHEN combined_score >= {_setting("tier_2_threshold", 4.5)} THEN 2 ELSE 3 END AS tier,
    combined_score
FROM scored QUALIFY capacity IS NULL OR call_position <= capacity
"""

_PROSPECTS_BY_RUN = f"""
SELECT *,
    unnest(['2026-03-12', '2026-03-13', '2026-03-16', '2026-03-17', '2026-03-18'])::DATE AS run_date
FROM ({TYPED_PROSPECTS})
"""

SHEET_ARCHIVE = f"""
SELECT run_date, src_order, rep_name, {_row_number("run_date, rep_name")} AS call_position,
    prospect_name, tier, combined_score
FROM ({score_prospects(_PROSPECTS_BY_RUN, "run_date + INTERVAL 6 HOUR")})
WHERE rep_name IS NOT NULL
QUALIFY call_position <= CASE WHEN run_date = '2026-03-16' THEN 10 ELSE 25 END
"""

TIER_SUMMARY = f"""
SELECT tier, ['High', 'Medium', 'Standard'][tier] AS tier_label, count(*) AS prospects,
    (sum(count(*)) OVER ())::BIGINT AS total_prospects
FROM ({CALL_SHEET}) GROUP BY tier
"""

REP_LOAD = f"""
SELECT p.rep_name, count(tier) AS calls, {count_if("tier = 1")} AS tier_1_calls,
    count(*) - count(tier) AS held_back
FROM prospects p LEFT JOIN ({CALL_SHEET}) USING (src_order)
WHERE p.rep_name IS NOT NULL GROUP BY p.rep_name
"""

CALLS_PER_REP = (
    f"SELECT rep_name, count(*) AS calls FROM ({CALL_SHEET}) GROUP BY rep_name"
)

TERRITORY_ASSIGNMENT = f"""
WITH capacities AS (
    SELECT key AS territory, (value ->> 'capacity')::BIGINT AS capacity
    FROM json_each(
        (SELECT config_json FROM sheet_configs WHERE config_name = 'standard'), '$.territories')
), turns AS (
    SELECT territory, rep_name, listed_at,
        unnest(generate_series(1, coalesce(capacity, 25)))::INTEGER AS call_position
    FROM (
        SELECT territory, rep_name, min(src_order) AS listed_at FROM rep_roster
        WHERE rep_name IS NOT NULL GROUP BY ALL)
    LEFT JOIN capacities USING (territory)
), slots AS (
    SELECT *, row_number() OVER (PARTITION BY territory ORDER BY call_position, listed_at) AS place
    FROM turns
), queue AS (
    SELECT src_order, territory, combined_score, {_row_number("territory")} AS place FROM ({_SCORED})
)
SELECT src_order, territory, combined_score, rep_name AS assigned_rep, call_position
FROM queue LEFT JOIN slots USING (territory, place)
"""

DAYS_SINCE_CONTACT = f"SELECT src_order, last_contact, days_since FROM ({_SCORED})"
ENGAGEMENT_SCORES = f"SELECT src_order, engagement_score FROM ({_SCORED})"
LIFETIME_VALUES = f"SELECT src_order, ltv_score FROM ({_SCORED})"
FIT_SCORES = f"SELECT src_order, campaign_type, fit_score FROM ({_SCORED})"
COMBINED_SCORES = f"""
SELECT src_order, engagement_score, ltv_score, fit_score, combined_score FROM ({_SCORED})
"""
TIERS = f"SELECT src_order, combined_score, tier FROM ({_SCORED})"
CALL_POSITIONS = f"""
SELECT src_order, rep_name, call_position, prospect_name, tier, combined_score FROM ({CALL_SHEET})
"""
ALL_PROSPECTS_AS_SHEET = (
    f"SELECT src_order, rep_name, {_DETAIL_COLUMNS} FROM ({_SCORED})"
)

SCORES_BY_TERRITORY = f"""
SELECT territory, list(combined_score) AS scores FROM ({_SCORED})
WHERE territory IS NOT NULL GROUP BY territory
"""
