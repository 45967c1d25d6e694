"""As-of join: match each row to the latest event for its key at the row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from dialwright.operators.sequences import previous_non_null, scan_groups
from dialwright.operators.skew import HotKeys


def to_asof_events(
    df: DataFrame, key: str, event_time: Column, precedence: Column, payload: Column
) -> DataFrame:
    """Project rows to the event schema expected by ``join_as_of``.

    Args:
        df: The source rows.
        key: The join key column.
        event_time: The event timestamp; nulls sort first.
        precedence: An integer tie-breaker for events with the same timestamp; the highest wins.
        payload: The non-null value attached to matching rows.
    """
    return df.filter(col(key).isNotNull()).select(
        key,
        event_time.alias("_time"),
        precedence.cast("bigint").alias("_sequence"),
        payload.alias("_event"),
    )


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    id_col: str,
    *,
    strict: bool,
) -> DataFrame:
    """Add an ``event`` column with the key's latest event as of each row's time, or null if none.

    Rows and events are sorted together and the last event is forward-filled, so the work is
    linear: no candidate pairs are generated.

    Args:
        df: The left side of the join. Each row is returned exactly once.
        events: The output of ``to_asof_events``, or a union of several such outputs.
        hot_keys: The join key and its skew, measured on both sides. Null keys never match.
        time_col: The timestamp column of ``df``.
        id_col: An integer column that uniquely identifies each row.
        strict: Whether to exclude events at exactly the row's time.
    """
    probes = df.withColumns(
        {
            "_time": col(time_col),
            "_sequence": col(id_col),
            "_side": lit(-1 if strict else 1),
        }
    )
    merged = probes.unionByName(
        events.withColumn("_side", lit(0)), allowMissingColumns=True
    )
    order_by = ["_time", "_side", "_sequence"]
    filled = scan_groups(
        merged,
        hot_keys,
        order_by,
        copies_matter=False,
        event=previous_non_null(col("_event")),
    )
    return filled.filter(col("_side") != 0).select(*df.columns, "event")
