"""Numeric string parsing, NumPy- and Python-style rounding, and exact monetary sums."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

MONEY = "decimal(18,2)"

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_MAX_LONG = float(2**63)
_MAX_EXACT_DOUBLE = float(2**53)


def finite(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(value) < math.inf, value)


def parse_number_text(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and space padding; null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def whole_number(value: Column) -> Column:
    """Truncate a double toward zero, clamping to the bigint range and treating null as 0."""
    filled = coalesce(value, lit(0.0))
    return greatest(least(filled, lit(_MAX_LONG)), lit(-_MAX_LONG)).cast("bigint")


def round_scaled(value: Column, places: int) -> Column:
    """Round like NumPy: scale, round half to even, then scale back. 2.675 rounds to 2.68."""
    scale = float(10**places)
    return rint(value * scale) / scale


def round_exact(value: Column, places: int) -> Column:
    """Round the exact binary value like Python's ``round``. 2.675 rounds to 2.67.

    This differs from ``round_scaled`` only when floating-point error in the scaling creates a
    tie. The error is recovered by summing over the scale's powers of two, where every step is
    exact (Sterbenz's lemma), and its sign breaks the tie. ``value`` is referenced many times, so
    pass a named column rather than a long expression.
    """
    scale = 10**places
    scaled = value * float(scale)
    error = -scaled
    for bit in reversed(range(scale.bit_length())):
        if scale >> bit & 1:
            error = error + value * float(1 << bit)
    nearest = rint(scaled)
    return (
        when(F.abs(scaled - nearest) == 0.5, rint(scaled + signum(error) * 0.5) / scale)
        .when(F.abs(scaled) < _MAX_EXACT_DOUBLE, nearest / scale)
        .otherwise(value)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, unrounded, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100.0


def sum_money(amount: Column | str) -> Column:
    """Sum two-decimal amounts exactly, regardless of partitioning. Returns 0 for empty input.

    Amounts are summed as integer cents, which Spark adds much faster than high-precision decimals.
    """
    cents = ((col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint")
    return (coalesce(F.sum(cents), lit(0)) * Decimal("0.01")).cast(MONEY)
