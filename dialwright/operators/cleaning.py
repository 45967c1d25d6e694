"""Parse dates and numbers from columns that may be strings, already typed, or missing."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit
from pyspark.sql.types import StringType

from dialwright.functions.date_formats import normalize_date_text, parse_declared_format
from dialwright.functions.dates import is_date_text, parse_date_text
from dialwright.functions.numbers import finite, parse_number_text, whole_number
from dialwright.operators.date_discovery import discover_formats
from dialwright.periods import ONE_DAY

log = logging.getLogger(__name__)


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def column_as_timestamp(
    df: DataFrame, name: str, formats: Sequence[str] = ()
) -> Column:
    """Convert a column to ``timestamp_ntz``, with null for invalid values or a missing column."""
    if name not in df.columns:
        return lit(None).cast("timestamp_ntz")
    if _is_string_column(df, name):
        return parse_date_text(normalize_date_text(col(name), formats))
    return col(name).cast("timestamp_ntz")


def is_invalid_date(df: DataFrame, name: str) -> Column:
    """Return a predicate that is true for non-null values that are not valid dates."""
    if not _is_string_column(df, name):
        return lit(False)
    return col(name).isNotNull() & ~is_date_text(col(name))


def column_as_double(df: DataFrame, name: str) -> Column:
    """Convert a column to double, with null for non-numeric values and 0 for a missing column."""
    if name not in df.columns:
        return lit(0.0)
    value = col(name)
    return (
        parse_number_text(value)
        if _is_string_column(df, name)
        else finite(value.cast("double"))
    )


class InferredDateFormat(NamedTuple):
    """The result of date format inference for one column.

    Attributes:
        winner: The candidate format that parses the most values.
        is_tied: Whether a later candidate parses as many, e.g. when no day is greater than 12.
        rows: The total row count.
        misfits: The number of non-null values that ``winner`` cannot parse.
    """

    winner: str
    is_tied: bool
    rows: int
    misfits: int


def infer_date_formats(
    df: DataFrame, columns: Sequence[str], candidates: Sequence[str]
) -> list[InferredDateFormat]:
    """Infer the date format of each given string column, in one pass without shuffling rows.

    All values are counted, so the result does not depend on row order or on a typo in the first
    row. Ties go to the earlier candidate and log a warning if any value was parsed.
    """

    def count_matches(name: str) -> Column:
        text = col(name).cast("string")
        counts = (count(parse_declared_format(text, fmt)) for fmt in candidates)
        return array(count(text), *counts)

    n_rows, *column_counts = df.agg(count("*"), *map(count_matches, columns)).first()
    results = []
    for name, (n_non_null, *counts) in zip(columns, column_counts, strict=True):
        max_count = max(counts)
        best, *ties = (
            fmt for fmt, n in zip(candidates, counts, strict=True) if n == max_count
        )
        if max_count and ties:
            log.warning("%s is read as %s, but %s fits as well", name, best, ties[0])
        results.append(
            InferredDateFormat(best, bool(ties), n_rows, n_non_null - max_count)
        )
    return results


def resolve_date_formats(
    df: DataFrame,
    columns: Sequence[str],
    declared: Sequence[str],
    candidates: Sequence[str],
    *,
    discover: bool = False,
) -> dict[str, Sequence[str]]:
    """Return the declared, inferred and discovered date formats for each string column."""
    str_cols = [
        name for name in columns if name in df.columns and _is_string_column(df, name)
    ]
    formats = {name: list(declared) for name in str_cols}
    if str_cols and candidates:
        for name, inferred in zip(
            str_cols, infer_date_formats(df, str_cols, candidates), strict=True
        ):
            formats[name].append(inferred.winner)
    if discover:
        for name, discovered in discover_formats(df, str_cols).items():
            formats[name] += discovered
    return formats


def coerce_dates(
    df: DataFrame,
    columns: Sequence[str],
    formats: Sequence[str] = (),
    candidates: Sequence[str] = (),
    *,
    discover: bool = False,
) -> DataFrame:
    """Parse the given columns as timestamps, skipping missing columns. Invalid dates become null.

    Values in the declared ``formats``, such as ``MM/DD/YYYY HH:mm``, are also accepted. So is each
    column's best-matching format from ``candidates``, which takes a pass over the data to infer.
    With ``discover``, one more pass detects all the formats in use.
    """
    resolved = resolve_date_formats(df, columns, formats, candidates, discover=discover)
    existing_cols = (name for name in columns if name in df.columns)
    parsed = {
        name: column_as_timestamp(df, name, resolved.get(name, ()))
        for name in existing_cols
    }
    return df.withColumns(parsed)


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to double, using 0 for missing columns and null or non-numeric values."""
    return df.withColumns(
        {name: coalesce(column_as_double(df, name), lit(0.0)) for name in columns}
    )


def coerce_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Truncate values toward zero and replace nulls with 0, skipping missing columns."""
    existing_cols = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: whole_number(column_as_double(df, name)) for name in existing_cols}
    )


def with_optional_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as nulls of the given type."""
    missing = {name: dtype for name, dtype in dtypes.items() if name not in df.columns}
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def filter_valid_dates(
    df: DataFrame,
    source_col: str,
    output_col: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Keep rows with a valid ``source_col`` date in the inclusive range, parsed as ``output_col``.

    Valid date strings sort chronologically, so the range filter uses the raw column. This allows
    predicate pushdown to the Parquet scan, which filtering on the parsed value would prevent.
    """
    raw_col = col(source_col)
    raw_type = df.schema[source_col].dataType
    if first_day is not None:
        df = df.filter(raw_col >= lit(first_day.isoformat()).cast(raw_type))
    if last_day is not None:
        df = df.filter(raw_col < lit((last_day + ONE_DAY).isoformat()).cast(raw_type))
    is_valid = (
        is_date_text(raw_col)
        if _is_string_column(df, source_col)
        else raw_col.isNotNull()
    )
    return df.filter(is_valid).withColumn(output_col, raw_col.try_cast("timestamp_ntz"))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows filter pushdown."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df
