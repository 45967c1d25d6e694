"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is a view of the same name."""

AS_OF = "TIMESTAMP '2026-03-18 18:00:00'"


def timestamp(expr: str) -> str:
    """Parse a date string as a timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    is_valid = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')"
    )
    return f"CASE WHEN {is_valid} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def normalize_date_text(expr: str) -> str:
    """Normalize MM/DD/YYYY and DD.MM.YYYY dates to YYYY-MM-DD, leaving other strings unchanged."""
    slash_normalized = (
        rf"regexp_replace({expr}, '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\1-\2')"
    )
    return rf"regexp_replace({slash_normalized}, '^(\d\d)\.(\d\d)\.(\d{{4}})$', '\3-\2-\1')"


def with_declared_formats(query: str) -> str:
    """Wrap a sales log query so that dates in the two declared formats are normalized first."""
    normalized_log = f"SELECT * REPLACE ({normalize_date_text('call_date')} AS call_date) FROM main.sales_log"
    return f"WITH sales_log AS ({normalized_log}) SELECT * FROM ({query})"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    """Parse a numeric string as a double, or null if it is invalid or non-finite."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    parsed = finite_or_null(f"TRY_CAST({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def truncate_to_bigint(expr: str) -> str:
    """Truncate a double to a bigint, using 0 for null and non-finite values."""
    return f"trunc(coalesce({finite_or_null(expr)}, 0))::BIGINT"


def round_exact(expr: str, scale: int) -> str:
    """Round a double to ``scale`` decimal places using its exact binary value."""
    return f"printf('%.{scale}f', {expr})::DOUBLE"


def round_scaled(expr: str, scale: int) -> str:
    """Round to ``scale`` decimal places by scaling up, rounding half to even, and scaling back."""
    return f"(round_even(({expr}) * 1e{scale}, 0) / 1e{scale})"


def count_if(condition: str) -> str:
    """Count the rows that match a condition."""
    return f"count(*) FILTER ({condition})"


def sum_money(amount: str, condition: str = "true") -> str:
    """Sum an amount as an exact decimal over the rows that match a condition, defaulting to 0."""
    total = f"sum(({amount})::DECIMAL(18,2)) FILTER ({condition})"
    return f"coalesce({total}, 0)::DECIMAL(18,2)"


def days_since(start_time: str, as_of: str = AS_OF) -> str:
    """Count the 24-hour periods from ``start_time`` to ``as_of``, rounded down."""
    return f"floor((epoch_us({as_of}) - epoch_us({start_time})) / 86400e6)::INTEGER"


CONVERSIONS = count_if("outcome = 'Converted'")
REVENUE = sum_money("revenue")

VALID_CALLS = f"""
SELECT *, call_time::DATE AS report_date, left(call_date, 7) AS period
FROM (SELECT *, {timestamp("call_date")} AS call_time FROM sales_log)
WHERE call_time IS NOT NULL
"""

VALID_ACTIVITIES = f"""
SELECT * FROM (SELECT *, {timestamp("activity_date")} AS activity_time FROM activities)
WHERE activity_time IS NOT NULL AND account_id IS NOT NULL
"""

TOUCHPOINTS = f"SELECT * FROM ({VALID_ACTIVITIES}) WHERE activity_type IN ('Call', 'Email', 'Meeting')"

ACCOUNT_ROWS = f"""
SELECT * REPLACE (
    {finite_or_null("company_size")} AS company_size,
    {finite_or_null("revenue_potential")} AS revenue_potential,
    {finite_or_null("historical_conversion_rate")} AS historical_conversion_rate)
FROM accounts
"""

DEDUPLICATED_ACCOUNTS = f"""
SELECT * FROM ({ACCOUNT_ROWS})
WHERE src_order IN (SELECT min(src_order) FROM accounts GROUP BY account_id)
"""

UNIQUE_ACCOUNTS = (
    f"SELECT * FROM ({DEDUPLICATED_ACCOUNTS}) WHERE account_id IS NOT NULL"
)

TYPED_PROSPECTS = f"""
SELECT * REPLACE (
    {timestamp("last_contact")} AS last_contact,
    {parse_double("total_interactions")} AS total_interactions,
    {parse_double("company_size")} AS company_size,
    {parse_double("revenue_potential")} AS revenue_potential,
    {parse_double("historical_conversion_rate")} AS historical_conversion_rate)
FROM prospects
"""

_RECENCY = "greatest(0e0, 10 - days_since / 5e0)"
_FREQUENCY = "least(10e0, total_interactions / 2e0)"
_LIFETIME_VALUE = round_exact(
    """least(10e0, company_size / 100e0) * 0.4e0
    + least(10e0, revenue_potential / 10000e0) * 0.35e0
    + least(10e0, historical_conversion_rate * 10e0) * 0.25e0""",
    2,
)
_CAMPAIGN_VALUE = """CASE campaign_type WHEN 'Subscription Winback' THEN 8e0
    WHEN 'Expired with Payment' THEN 7e0 WHEN 'Acquisition Winback' THEN 6e0 ELSE 5e0 END"""
_COMBINED_SCORE = round_scaled(
    "engagement_score * 0.4e0 + ltv_score * 0.35e0 + fit_score * 0.25e0", 2
)


def fill_missing_numbers(source: str) -> str:
    """Fill nulls with 0 in the numeric columns of typed prospects."""
    return f"""
    SELECT * REPLACE (
        coalesce(total_interactions, 0) AS total_interactions,
        coalesce(company_size, 0) AS company_size,
        coalesce(revenue_potential, 0) AS revenue_potential,
        coalesce(historical_conversion_rate, 0) AS historical_conversion_rate)
    FROM ({source})
    """


def score_prospects(source: str, as_of: str = AS_OF) -> str:
    """Add the call sheet model's scores and tier to typed prospects."""
    engagement = round_exact(f"{_RECENCY} * 0.6e0 + {_FREQUENCY} * 0.4e0", 2)
    return f"""
    SELECT *, {_COMBINED_SCORE} AS combined_score,
        CASE WHEN combined_score >= 7 THEN 1 WHEN combined_score >= 4.5 THEN 2 ELSE 3 END AS tier
    FROM (
        SELECT *, CASE WHEN last_contact IS NULL THEN 0 ELSE {engagement} END AS engagement_score,
            {_LIFETIME_VALUE} AS ltv_score, {_CAMPAIGN_VALUE} AS fit_score
        FROM (
            SELECT *, {days_since("last_contact", as_of)} AS days_since
            FROM ({fill_missing_numbers(source)})))
    """


def score_leads(source: str, channels_used: str = "0", as_of: str = AS_OF) -> str:
    """Add the lead model's scores, rank and next action to typed leads."""
    weighted_sum = (
        f"{_RECENCY} * 0.5e0 + {_FREQUENCY} * 0.3e0 + ({channels_used}) * 0.5e0"
    )
    engagement = round_exact(f"least(10e0, {weighted_sum})", 2)
    return f"""
    SELECT *, {_COMBINED_SCORE} AS priority_score,
        (dense_rank() OVER (ORDER BY {_COMBINED_SCORE} DESC))::INTEGER AS priority_rank,
        CASE WHEN engagement_score >= 7 AND ltv_score >= 7 THEN 'Schedule demo / close call'
            WHEN engagement_score >= 5 AND days_since <= 14 THEN 'Follow-up call — warm lead'
            WHEN ltv_score >= 7 AND engagement_score < 5
                THEN 'Re-engage: personalized email + value prop'
            WHEN days_since > 30 THEN 'Winback sequence — email drip'
            ELSE 'Standard outreach call' END AS next_action
    FROM (
        SELECT *, CASE WHEN last_contact IS NULL THEN 0 ELSE {engagement} END AS engagement_score,
            {_LIFETIME_VALUE} AS ltv_score,
            {_CAMPAIGN_VALUE} + CASE WHEN revenue_potential > 5000 THEN 1 ELSE 0 END AS fit_score
        FROM (
            SELECT *, coalesce({days_since("last_contact", as_of)}, 999) AS days_since
            FROM ({source})))
    """
