"""Look up columns by literal name and values in job parameter mappings."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def column(name: str) -> Column:
    """Reference a column by its literal name, since export headers may have dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Map a key to its value, returning ``default`` for unmatched or null keys."""
    cases = (when(key == map_key, value) for map_key, value in mapping.items())
    return coalesce(*cases, lit(default))
