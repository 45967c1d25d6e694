"""Detect qualified leads that missed their follow-up deadline.

A stream-stream outer join requires watermarks, so a late-arriving follow-up could not resolve a
call. It would also pair every call with every touchpoint on its account. Instead, both feeds are
persisted on arrival, and each micro-batch is as-of joined to the stored rows for the relevant days.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from dialwright.functions.calls import QUALIFIED
from dialwright.functions.dates import timestamp_ntz_literal
from dialwright.operators.asof import join_as_of, to_asof_events
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.skew import HotKeys
from dialwright.plans.logs import filter_valid_calls, filter_touchpoints
from dialwright.sources.incremental import AppendTable, KeyedTable
from dialwright.sources.schemas import ACTIVITIES, SALES_LOG
from dialwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    read_export_stream,
    run_foreach_batch,
)

FOLLOW_UP_DEADLINE = timedelta(days=3)


def track_missed_follow_ups(
    spark: SparkSession,
    log_path: str,
    activities_path: str,
    output_folder: str,
    as_of: datetime,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Track qualified calls without a follow-up and return those overdue at ``as_of``.

    A call, email or meeting on the account counts as a follow-up, regardless of arrival order.
    """
    sales_stream = filter_not_null(
        read_export_stream(spark, log_path, SALES_LOG, pace), "account_id"
    )
    calls = (
        filter_valid_calls(sales_stream.filter(col("outcome") == QUALIFIED))
        .select("src_order", "account_id", "rep_name", "call_time")
        .withColumn("due_time", col("call_time") + lit(FOLLOW_UP_DEADLINE))
    )
    touchpoints = filter_touchpoints(
        read_export_stream(spark, activities_path, ACTIVITIES, pace)
    )
    events = calls.unionByName(
        touchpoints.select("account_id", "activity_time"), allowMissingColumns=True
    )
    event_log = AppendTable(
        spark, f"{output_folder}/seen", events.schema, layout="activity_time"
    )
    pending_calls = KeyedTable(
        spark, f"{output_folder}/waiting", calls.schema, ["src_order"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.append(batch_id, batch_df)
        new_events = event_log.read(since=event_log.versions - 1)
        new_calls = filter_not_null(new_events, "call_time").select(calls.columns)
        (min_call_date,) = new_calls.agg(F.min("call_time").cast("date")).first()
        candidate_touchpoints = event_log.read().filter(
            col("activity_time") > timestamp_ntz_literal(min_call_date or date.max)
        )
        unresolved_calls = with_follow_up(new_calls, candidate_touchpoints).filter(
            ~col("followed_up")
        )
        resolved_calls = (
            with_follow_up(pending_calls.read(), new_events).filter("followed_up")
            if batch_id
            else None
        )
        pending_calls.upsert(batch_id, unresolved_calls, removing=resolved_calls)

    run_foreach_batch(events, process_batch, output_folder, pace)
    return pending_calls.read().filter(col("due_time") <= timestamp_ntz_literal(as_of))


def with_follow_up(calls: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Add ``followed_up``: whether the account has a touchpoint in ``(call_time, due_time]``."""
    activity_time = col("activity_time")
    events = to_asof_events(
        filter_not_null(touchpoints, "activity_time"),
        "account_id",
        activity_time,
        lit(0),
        activity_time,
    )
    hot_keys = HotKeys.across([calls, events], ["account_id"])
    followed_up = coalesce(col("event") > col("call_time"), lit(False))
    joined = join_as_of(calls, events, hot_keys, "due_time", "src_order", strict=False)
    return joined.select(*calls.columns, followed_up.alias("followed_up"))
