"""Parse CSV records and fields from a string column.

Spark's ``from_csv`` parses one record with a fixed schema and silently repairs malformed quoting.
Each file here has its own header and must be rejected if malformed, so parsing uses regexes. All
quantifiers are possessive, which keeps matching linear and stack depth constant on long inputs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

# Strings that spreadsheets and export tools use for missing values.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_RECORD_END = r"(?:(?:\r?\n)++|\z)"


def _field(delimiter: str) -> str:
    return rf'(?:{_QUOTED_FIELD}|(?!")(?:[^{delimiter}\r\n]++|\r(?!\n))*+)'


_FIELD = _field(",")


def strip_preamble(text: Column) -> Column:
    """Strip the byte order mark and any empty lines before the header."""
    preamble = regexp_extract(text, r"\A\uFEFF?(?:\r?\n)*+", 0)
    return substr(text, length(preamble) + 1)


def first_record(text: Column) -> Column:
    """Extract the well-formed prefix of the first record. Expects text with no preamble."""
    return regexp_extract(text, rf"\A{_FIELD}(?:,{_FIELD})*+", 0)


def records(text: Column, max_fields: Column) -> Column:
    """Split text into records, skipping empty lines. Expects text with no preamble.

    Parsing stops at an unclosed quote, text after a closing quote, or more than ``max_fields``
    fields. The result then ends with an empty sentinel record, which valid input never produces.
    """
    pattern = concat(
        lit(rf"\G(?!\z)(?:({_FIELD}(?:,{_FIELD}){{0,"),
        (max_fields - 1).cast("string"),
        lit(rf"}}+){_RECORD_END}|(?s:.++))"),
    )
    return regexp_extract_all(text, pattern, 1)


def is_valid_record(
    text: Column, max_fields: int | None, delimiter: str = ","
) -> Column:
    """Return whether text is one well-formed record, with at most ``max_fields`` fields if set."""
    field = _field(delimiter)
    max_delimiters = "" if max_fields is None else max_fields - 1
    return text.rlike(rf"\A{field}(?:[{delimiter}]{field}){{0,{max_delimiters}}}+\z")


def opens_quote(line: Column, delimiter: str = ",") -> Column:
    """Return whether a line ends inside a quoted field, assuming it starts a record.

    A quote opens a field only as its first character; elsewhere, as in ``5" pipe``, it is literal.
    """
    # Match a field that ends outside quotes, even if text follows its closing quote.
    complete_field = f'(?:{_QUOTED_FIELD}|(?!"))[^{delimiter}]*+[{delimiter}]'
    return line.contains('"') & line.rlike(
        rf'\A(?:{complete_field})*+"{_QUOTED_CONTENT}\z'
    )


def closes_quote(line: Column, delimiter: str = ",") -> Column:
    """Return whether a line ends its record, assuming it starts inside a quoted field."""
    return line.contains('"') & ~opens_quote(concat(lit('"'), line), delimiter)


def split_fields(
    record: Column, delimiter: str = ",", has_quote: Column | None = None
) -> Column:
    """Split a record into fields and remove CSV quoting, leaving values otherwise unchanged.

    Pass ``has_quote`` if it is already known to avoid scanning the record for quotes.
    """
    has_quote = record.contains('"') if has_quote is None else has_quote
    pattern = lit(rf"\G({_field(delimiter)})[{delimiter}]")
    quoted_fields = regexp_extract_all(concat(record, lit(delimiter)), pattern, 1)
    plain_fields = split(record, re.escape(delimiter))
    return when(has_quote, transform(quoted_fields, _unquote)).otherwise(plain_fields)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_null_word(value: Column) -> Column:
    """Replace values listed in ``NULL_VALUES`` with null."""
    return when(~value.isin(*NULL_VALUES), value)


def normalize_decimal_separator(value: Column) -> Column:
    """Convert numbers such as ``-1.234,50`` to ``-1234.50``, leaving other text unchanged."""
    pattern = (
        r"\A *[+-]?(?:[1-9]\d{0,2}(?:\.\d{3})++|\d*+)(?:,\d*+)?(?:[eE][+-]?\d++)? *\z"
    )
    return when(value.rlike(pattern), translate(value, ",.", ".")).otherwise(value)
