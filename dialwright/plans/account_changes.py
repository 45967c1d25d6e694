"""CRM change data capture (CDC): current state, ownership history and miscredited conversions.

Change events can be duplicated or out of order. They are always sequenced by ``changed_at``, then
``update_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, max_by, struct, when

from dialwright.functions.calls import is_converted
from dialwright.operators.asof import join_as_of, to_asof_events
from dialwright.operators.cleaning import filter_not_null
from dialwright.operators.ranking import keep_first_per_key
from dialwright.operators.sequences import (
    next_value,
    previous_non_null,
    running_total,
    scan_groups,
)
from dialwright.operators.skew import HotKeys
from dialwright.plans.logs import filter_valid_calls
from dialwright.plans.master import get_unique_accounts

SYNCED_COLUMNS = (
    "account_name",
    "territory",
    "rep_name",
    "company_size",
    "revenue_potential",
)
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change per account from a batch or stream. Deletes have null values."""
    values = (
        when(~col("is_deleted"), col(name)).alias(name) for name in SYNCED_COLUMNS
    )
    change = struct("update_id", "changed_at", "is_deleted", *values)
    latest_change = max_by(change, _message_order()).alias("deciding")
    return (
        updates.groupBy("account_id")
        .agg(latest_change)
        .select("account_id", "deciding.*")
    )


def build_initial_snapshot(accounts: DataFrame) -> DataFrame:
    """Build the initial merge target from the export, with rows that sort before any change."""
    return get_unique_accounts(accounts).select(
        "account_id",
        lit(None).cast("bigint").alias("update_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(False).alias("is_deleted"),
        *SYNCED_COLUMNS,
        lit(KEPT).alias("merge_action"),
    )


def filter_newer_updates(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the changes to upsert into the target table; empty if they were already merged.

    Deleted accounts are kept as tombstones so that an older event cannot reinsert them.
    """
    existing = target.select(
        "account_id", "merge_action", _message_order().alias("stored_order")
    )
    action = when(col("merge_action").isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
    return (
        get_latest_changes(updates)
        .join(existing, "account_id", "left")
        .filter(col("stored_order").isNull() | (_message_order() > col("stored_order")))
        .withColumn("merge_action", action)
        .drop("stored_order")
    )


def drop_deleted_accounts(snapshot: DataFrame) -> DataFrame:
    """Filter soft-deleted accounts out of the snapshot."""
    active = snapshot.filter(~col("is_deleted"))
    return active.select("account_id", *SYNCED_COLUMNS, "changed_at", "merge_action")


def build_owner_history(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's rep and territory.

    ``valid_from`` is null for the exported state. ``valid_to`` is exclusive, and null for the
    current version.
    """
    hot_keys = HotKeys.of(updates, ["account_id"])
    owner, order_by = col("owner"), ["changed_at"]
    states = keep_first_per_key(
        _owner_states(accounts, updates),
        ["account_id", "changed_at"],
        [desc("update_id")],
    )
    changes = (
        scan_groups(states, hot_keys, order_by, before=previous_non_null(struct(owner)))
        .filter(~owner.eqNullSafe(col("before.owner")))
        .drop("before")
    )
    versions = scan_groups(
        changes,
        hot_keys,
        order_by,
        version_no=running_total(owner.isNotNull().cast("int")),
        valid_to=next_value(col("changed_at")),
    )
    return filter_not_null(versions, "owner").select(
        "account_id",
        col("version_no").cast("int"),
        "owner.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def find_miscredited_conversions(
    sales_log: DataFrame, accounts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return conversions credited to a rep who did not own the account at call time."""
    call_columns = ["src_order", "account_id", "call_time", "rep_name"]
    conversions = filter_not_null(
        sales_log.filter(is_converted()), "rep_name", "account_id"
    )
    calls = filter_valid_calls(conversions).select(*call_columns, "revenue")
    owner_events = to_asof_events(
        _owner_states(accounts, updates),
        "account_id",
        col("changed_at"),
        col("update_id"),
        struct(col("owner.rep_name").alias("owner_rep")),
    )
    hot_keys = HotKeys.across([conversions, updates], ["account_id"])
    owner_rep = col("event.owner_rep")
    finding = when(owner_rep.isNull(), "no_owner").otherwise("other_owner")
    return (
        join_as_of(
            calls, owner_events, hot_keys, "call_time", "src_order", strict=False
        )
        .filter(~owner_rep.eqNullSafe(col("rep_name")))
        .select(*call_columns, owner_rep, "revenue", finding.alias("finding"))
    )


def _message_order() -> Column:
    return struct("changed_at", "update_id")


def _owner_states(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial snapshot with all change events; ``owner`` is null for deletes."""
    owner = when(~col("is_deleted"), struct("rep_name", "territory"))
    columns = ["account_id", "changed_at", "update_id", owner.alias("owner")]
    return (
        build_initial_snapshot(accounts)
        .select(columns)
        .unionByName(updates.select(columns))
    )
