"""Generator expressions that avoid extra scans and repeated evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per variant, adding the variant's fields as columns.

    This lets one scan cover multiple run dates or settings. Fields can be literals or columns.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not recompute it."""
    return explode(array(expr))
