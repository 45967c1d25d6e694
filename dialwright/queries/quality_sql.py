"""DuckDB reference SQL for ``queries.quality``."""

from dialwright.queries.common_sql import (
    ACCOUNT_ROWS,
    DEDUPLICATED_ACCOUNTS,
    TYPED_PROSPECTS,
    timestamp,
    truncate_to_bigint,
    fill_missing_numbers,
)
from dialwright.sources.schemas import ACCOUNTS, CONTACTS, ExportSchema

VALIDATED_PROSPECTS = fill_missing_numbers(TYPED_PROSPECTS)

ACTIVITIES_WITH_DATES = f"""
SELECT * REPLACE ({timestamp("activity_date")} AS activity_date) FROM activities
"""

PROSPECT_NUMERIC_VALUES = f"""
SELECT src_order, total_interactions, company_size, revenue_potential, historical_conversion_rate
FROM ({VALIDATED_PROSPECTS})
"""

ACCOUNT_INTEGER_VALUES = f"""
SELECT src_order, {truncate_to_bigint("company_size")} AS company_size,
    {truncate_to_bigint("revenue_potential")} AS revenue_potential
FROM accounts
"""

UNIQUE_CONTACTS = """
SELECT * FROM contacts WHERE src_order IN (SELECT min(src_order) FROM contacts GROUP BY contact_id)
"""

DUPLICATE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, 'duplicate' AS issue, '{key}' AS column_name,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS affected_rows
    FROM {table}
    """ for table, key in [("accounts", "account_id"), ("contacts", "contact_id")])

INVALID_DATE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, 'invalid_date' AS issue, '{column}' AS column_name,
        count({column}) - count({timestamp(column)}) AS affected_rows
    FROM {source}
    """
    for table, source, column in [
        ("accounts", f"({DEDUPLICATED_ACCOUNTS})", "created_date"),
        ("accounts", f"({DEDUPLICATED_ACCOUNTS})", "last_activity_date"),
        ("activities", "activities", "activity_date"),
    ]
)

QUALITY_FINDINGS = f"""
SELECT * FROM ({DUPLICATE_COUNTS} UNION ALL {INVALID_DATE_COUNTS}) WHERE affected_rows > 0
"""


def _select_removed_duplicates(export: ExportSchema, source: str, key: str) -> str:
    diff_exprs = ", ".join(
        f"CASE WHEN r.{column} IS DISTINCT FROM k.{column} THEN '{column}' END"
        for column in export.columns
        if column != "src_order"
    )
    return f"""
    SELECT '{export.name}' AS dataset, r.src_order, r.{key} AS record_id,
        k.src_order AS kept_src_order, concat_ws(',', {diff_exprs}) AS differing_columns
    FROM {source} r JOIN (
        SELECT * FROM {source} QUALIFY src_order = min(src_order) OVER (PARTITION BY {key})
    ) k ON r.{key} IS NOT DISTINCT FROM k.{key} AND r.src_order > k.src_order
    """


REMOVED_DUPLICATES = f"""
{_select_removed_duplicates(ACCOUNTS, f"({ACCOUNT_ROWS})", "account_id")}
UNION ALL
{_select_removed_duplicates(CONTACTS, "contacts", "contact_id")}
"""

RECOVERED_DATES = rf"""
SELECT src_order, call_date,
    CASE WHEN slashed IS NOT NULL THEN 'MM/DD/YYYY' WHEN dotted IS NOT NULL THEN 'DD.MM.YYYY' END
        AS matched_format,
    coalesce(slashed, dotted)::DATE AS recovered_date, revenue
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(call_date, '\d\d/\d\d/\d\d\d\d') AND call_date NOT LIKE '%0000'
            THEN try_strptime(call_date, '%m/%d/%Y') END AS slashed,
        CASE WHEN regexp_full_match(call_date, '\d\d\.\d\d\.\d{{4}}') AND call_date NOT LIKE '%0000'
            THEN try_strptime(call_date, '%d.%m.%Y') END AS dotted
    FROM sales_log WHERE call_date IS NOT NULL AND {timestamp("call_date")} IS NULL)
"""

_RULES = {
    ("accounts", f"({ACCOUNT_ROWS})"): {
        "negative_size": "company_size < 0",
        "negative_potential": "revenue_potential < 0",
        "rate_out_of_range": "historical_conversion_rate < 0 OR historical_conversion_rate > 1",
        "activity_before_creation": (
            f"({timestamp('last_activity_date')})::DATE < ({timestamp('created_date')})::DATE"
        ),
    },
    ("sales_log", "sales_log"): {
        "conversion_without_revenue": "outcome = 'Converted' AND (revenue IS NULL OR revenue <= 0)",
        "revenue_without_rep": "revenue <> 0 AND rep_name IS NULL",
        "revenue_without_type": "revenue <> 0 AND revenue_type IS NULL",
    },
    ("opportunities", "opportunities"): {
        "negative_amount": "amount < 0",
        "probability_out_of_range": "probability < 0 OR probability > 100",
    },
}

SUSPICIOUS_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS dataset, src_order, '{issue}' AS issue FROM {source} WHERE {condition}"
    for (table, source), rules in _RULES.items()
    for issue, condition in rules.items()
)

ORPHAN_RECORDS = " UNION ALL ".join(f"""
    SELECT '{table}' AS dataset, account_id, count(*) AS orphan_rows
    FROM {table} ANTI JOIN accounts USING (account_id)
    WHERE account_id IS NOT NULL GROUP BY account_id
    """ for table in ["contacts", "activities", "sales_log", "opportunities"])

SUGGESTED_DATE_FORMATS = rf"""
WITH texts(dataset, column_name, text) AS (
    SELECT 'accounts', 'created_date', created_date FROM accounts
    UNION ALL SELECT 'accounts', 'last_activity_date', last_activity_date FROM accounts
    UNION ALL SELECT 'activities', 'activity_date', activity_date FROM activities
    UNION ALL SELECT 'prospects', 'last_contact', last_contact FROM prospects
    UNION ALL SELECT 'sales_log', 'call_date', call_date FROM sales_log
),
invalid AS (
    SELECT *, row_number() OVER () AS cell,
        count(*) OVER (PARTITION BY dataset, column_name) AS invalid_dates
    FROM texts WHERE text IS NOT NULL AND {timestamp("text")} IS NULL
),
days(name, shape, reordered) AS (
    VALUES ('YYYY-MM-DD', '(\d{{4}})-(\d\d)-(\d\d)', '\1-\2-\3'),
        ('M/D/YYYY', '(\d\d?)/(\d\d?)/(\d{{4}})', '\3-\1-\2'),
        ('D/M/YYYY', '(\d\d?)/(\d\d?)/(\d{{4}})', '\3-\2-\1'),
        ('D.M.YYYY', '(\d\d?)\.(\d\d?)\.(\d{{4}})', '\3-\2-\1')
),
times(name, shape) AS (
    VALUES ('', ''), (' H:mm', ' ([01]?\d|2[0-3]):[0-5]\d'),
        (' H:mm:ss', ' ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d'),
        (' h:mm A', ' (0?[1-9]|1[0-2]):[0-5]\d [AP]M')
),
readings AS (
    SELECT invalid.*, days.name || times.name AS date_format,
        regexp_replace(text, '^' || days.shape || '.*', reordered) AS meant
    FROM invalid, days, times WHERE regexp_full_match(text, days.shape || times.shape)
)
SELECT dataset, column_name, invalid_dates, date_format, count(*) AS recoverable,
    count(*) FILTER (formats = 1) AS unambiguous
FROM (
    SELECT *, count(*) OVER (PARTITION BY cell) AS formats
    FROM readings WHERE TRY_CAST(meant AS DATE) IS NOT NULL AND NOT starts_with(meant, '0000'))
GROUP BY ALL
"""

DATE_FORMAT_PROFILE = r"""
WITH texts(dataset, column_name, text) AS (
    SELECT 'accounts', 'created_date', created_date FROM accounts
    UNION ALL SELECT 'accounts', 'last_activity_date', last_activity_date FROM accounts
    UNION ALL SELECT 'activities', 'activity_date', activity_date FROM activities
    UNION ALL SELECT 'prospects', 'last_contact', last_contact FROM prospects
    UNION ALL SELECT 'sales_log', 'call_date', call_date FROM sales_log
),
unusual AS (
    SELECT dataset, column_name,
        regexp_replace(regexp_replace(text,
            '\b(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\b', 'Jan'),
            'February|March|April|June|July|August|September|October|November|December', 'January'
        ) AS text,
        try_cast(regexp_extract(text, '^(\d\d?)[-/.](\d\d?)[-/.]', 1) AS INT) AS a,
        try_cast(regexp_extract(text, '^(\d\d?)[-/.](\d\d?)[-/.]', 2) AS INT) AS b
    FROM texts WHERE NOT regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
),
days(usual, other, shape) AS (
    VALUES ('M/D/YYYY', 'D/M/YYYY', '\d\d?/\d\d?/\d{4}'), ('M/D/YY', 'D/M/YY', '\d\d?/\d\d?/\d\d'),
        ('M-D-YYYY', 'D-M-YYYY', '\d\d?-\d\d?-\d{4}'),
        ('D.M.YYYY', 'M.D.YYYY', '\d\d?\.\d\d?\.\d{4}'), ('D.M.YY', 'M.D.YY', '\d\d?\.\d\d?\.\d\d'),
        ('YYYY-M-D', NULL, '\d{4}-\d\d?-\d\d?'), ('YYYY/M/D', NULL, '\d{4}/\d\d?/\d\d?'),
        ('YYYY.M.D', NULL, '\d{4}\.\d\d?\.\d\d?'), ('YYYYMMDD', NULL, '\d{8}'),
        ('D-MMM-YYYY', NULL, '\d\d?-Jan-\d{4}'), ('D-MMM-YY', NULL, '\d\d?-Jan-\d\d'),
        ('D MMM YYYY', NULL, '\d\d? Jan \d{4}'), ('D MMMM YYYY', NULL, '\d\d? January \d{4}'),
        ('MMM D, YYYY', NULL, 'Jan \d\d?, \d{4}'), ('MMMM D, YYYY', NULL, 'January \d\d?, \d{4}')
),
times(clock, shape) AS (
    VALUES ('', ''), (' H:mm', ' \d\d?:\d\d'), (' H:mm:ss', ' \d\d?:\d\d:\d\d'),
        (' H:mm:ss.S', ' \d\d?:\d\d:\d\d\.\d{1,9}'), (' h:mm A', ' \d\d?:\d\d [AP]M'),
        (' h:mm:ss A', ' \d\d?:\d\d:\d\d [AP]M'), (', h:mm A', ', \d\d?:\d\d [AP]M'),
        ('THH:mm', 'T\d\d:\d\d'), ('THH:mm:ss', 'T\d\d:\d\d:\d\d'),
        ('THH:mm:ss.S', 'T\d\d:\d\d:\d\d\.\d{1,9}')
),
tallies AS (
    SELECT dataset, column_name, usual, other, clock, count(*) AS dates,
        sum(count(*) FILTER (a BETWEEN 13 AND 31 AND b BETWEEN 1 AND 12)) OVER alike AS day_first,
        sum(count(*) FILTER (b BETWEEN 13 AND 31 AND a BETWEEN 1 AND 12)) OVER alike AS month_first
    FROM unusual
    JOIN days ON regexp_matches(text, '^' || days.shape || '([ ,T]|$)')
    JOIN times ON regexp_full_match(text, days.shape || times.shape)
    GROUP BY dataset, column_name, usual, other, clock
    WINDOW alike AS (PARTITION BY dataset, column_name, usual)
)
SELECT dataset, column_name,
    if(if(usual ^@ 'D', month_first > day_first, day_first > month_first), other, usual) || clock
        AS date_format,
    dates, day_first::BIGINT AS day_first, month_first::BIGINT AS month_first,
    other IS NOT NULL AND day_first = month_first AS is_guess
FROM tallies
"""
