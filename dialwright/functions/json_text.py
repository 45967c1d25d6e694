"""Strict, spec-compliant parsing of JSON string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    to_json,
    when,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_value(text: Column) -> Column:
    """Return whether text is exactly one JSON value.

    ``from_json`` stops after the first value, so wrap the text in an array to detect trailing data.
    """
    return json_array_length(concat(lit("["), text, lit("]"))) == 1


def json_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a JSON object, plus ``_corrupt_record`` (null on success).

    Fields use the variant type because only it distinguishes the number 0.5 from the string "0.5".
    """
    schema = ", ".join(
        [*(f"{name} variant" for name in field_names), "_corrupt_record string"]
    )
    return from_json(text, schema, STRICT_JSON)


def json_number(value: Column) -> Column:
    """Convert a variant from ``json_fields`` to a double, returning null if it is not numeric."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, to_json(value).try_cast("double"))
