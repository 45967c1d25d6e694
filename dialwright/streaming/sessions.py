"""Sessionization of each rep's calls, with a maximum gap of 30 minutes between calls.

Spark's streaming ``session_window`` needs a watermark, which would drop late calls. Instead, each
batch is merged with overlapping or adjacent stored sessions, so a session can always be updated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, window

from dialwright.functions.calls import aggregate_metrics, roll_up_metrics
from dialwright.functions.dates import has_time_of_day
from dialwright.operators.cleaning import filter_not_null
from dialwright.plans.logs import filter_valid_calls
from dialwright.sources.incremental import KeyedTable
from dialwright.sources.schemas import SALES_LOG
from dialwright.sources.workspace import materialize
from dialwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    read_export_stream,
    run_foreach_batch,
)

SESSION_GAP = timedelta(minutes=30)

_METRIC_COLUMNS = ("total_calls", "converted", "revenue")


def track_dialing_sessions(
    spark: SparkSession,
    log_path: str,
    output_folder: str,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of sessions per rep. A late call can extend a session or merge two."""
    stream_df = filter_not_null(
        read_export_stream(spark, log_path, SALES_LOG, pace), "rep_name"
    )
    calls_df = filter_valid_calls(
        stream_df.filter(has_time_of_day(col("call_date")))
    ).select("rep_name", "call_time", "outcome", "revenue")
    key_cols = ["rep_name", "session_start"]
    table = KeyedTable(
        spark, output_folder, aggregate_partial_sessions(calls_df).schema, key_cols
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_df = aggregate_partial_sessions(batch_df)
        mergeable_df = _find_mergeable_sessions(table.read(), partial_df)
        if table.versions:
            mergeable_df = materialize(mergeable_df, "sessions")
        table.upsert(
            batch_id,
            merge_sessions(partial_df.unionByName(mergeable_df)),
            removing=mergeable_df,
        )

    run_foreach_batch(calls_df, upsert_batch, output_folder, pace)
    return table.read()


def aggregate_partial_sessions(calls_df: DataFrame) -> DataFrame:
    """Aggregate calls into partial sessions, one per rep and 30-minute tumbling window.

    A rep's calls in one window always belong to the same session. The number of rows per rep is
    bounded by the time range, even for a hot key such as a dialer with a third of all calls.
    """
    window_start = window("call_time", f"{SESSION_GAP.seconds} seconds")["start"].alias(
        "slot"
    )
    return (
        calls_df.groupBy("rep_name", window_start)
        .agg(
            *_session_bounds("call_time", "call_time"),
            *aggregate_metrics(*_METRIC_COLUMNS),
        )
        .drop("slot")
    )


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge partial and existing sessions, which may overlap in time but must not share calls."""
    rep_window = Window.partitionBy("rep_name").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        rep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_gap", col("session_start") > max_previous_end + lit(SESSION_GAP)
        )
        .withColumn("session", count_if("after_gap").over(rep_window))
        .groupBy("rep_name", "session")
        .agg(
            *_session_bounds("session_start", "session_end"),
            *roll_up_metrics(*_METRIC_COLUMNS),
        )
        .drop("session")
    )


def _session_bounds(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
    ]


def _find_mergeable_sessions(
    existing_df: DataFrame, partial_df: DataFrame
) -> DataFrame:
    """Return existing sessions within ``SESSION_GAP`` of the time range of each rep's new calls."""
    gap = lit(SESSION_GAP)
    time_ranges_df = partial_df.groupBy("rep_name").agg(
        (F.min("session_start") - gap).alias("earliest"),
        (F.max("session_end") + gap).alias("latest"),
    )
    overlaps_range = (col("session_end") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    return (
        existing_df.join(time_ranges_df, "rep_name")
        .filter(overlaps_range)
        .select(existing_df.columns)
    )
