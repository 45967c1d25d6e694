"""CRM date parsing and ``timestamp_ntz`` arithmetic.

Nothing here depends on the session time zone or the system clock.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    length,
    lit,
    make_dt_interval,
    substring,
    trunc,
    when,
)

SECONDS_PER_DAY = 86_400

# Spark's casts validate calendar dates, but accept many more formats than this pattern.
_DATE_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def is_date_text(text: Column) -> Column:
    """Return whether text is a valid ``YYYY-MM-DD``, optionally with a space or T and ``HH:MM:SS``.

    Returns false for null.
    """
    return text.rlike(_DATE_PATTERN) & text.try_cast("date").isNotNull()


def has_time_of_day(text: Column) -> Column:
    """Return whether a valid date string includes a time component."""
    return length(text) > len("YYYY-MM-DD")


def parse_date_text(text: Column) -> Column:
    """Parse a date string as ``timestamp_ntz``, returning null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal (midnight for dates); ``lit`` would use the local zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days_since(earlier: Column, as_of: Column) -> Column:
    """Count elapsed 24-hour periods, floored so any time after ``as_of`` gives a negative count."""
    elapsed = as_of - earlier
    whole_days = extract(lit("DAY"), elapsed)
    return whole_days - (elapsed < make_dt_interval(whole_days)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def year_month(date_col: Column) -> Column:
    """Format a date, timestamp or valid date string as ``YYYY-MM``."""
    return substring(date_col.cast("string"), 1, len("YYYY-MM"))


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")
