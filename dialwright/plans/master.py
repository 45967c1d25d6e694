"""The account master: one clean row per account, with its primary contact and activity summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
)

from dialwright.functions.lookups import column
from dialwright.operators.cleaning import (
    coerce_dates,
    coerce_integers,
    filter_not_null,
    column_as_timestamp,
    with_optional_columns,
)
from dialwright.operators.ranking import keep_first_per_key

ACCOUNT_DATE_COLUMNS = ("created_date", "last_activity_date")
ACCOUNT_INTEGER_COLUMNS = ("company_size", "revenue_potential")
CONTACT_DETAIL_COLUMNS = ("full_name", "phone", "email")

# Customer-facing activity types, keyed by count column, in ascending order of priority.
CHANNELS = {"calls": "Call", "emails": "Email", "meetings": "Meeting"}
ACTIVITY_COUNT_COLUMNS = ("total_interactions", *CHANNELS)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in source order, treating null keys as equal."""
    return keep_first_per_key(df, [key], ["src_order"])


def get_unique_accounts(accounts: DataFrame) -> DataFrame:
    """Return the first row for each non-null account ID, with its raw values unchanged."""
    return deduplicate_by_key(filter_not_null(accounts, "account_id"), "account_id")


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts, parse their dates and coerce size and revenue potential to integers."""
    with_parsed_dates = coerce_dates(
        deduplicate_by_key(accounts, "account_id"), ACCOUNT_DATE_COLUMNS
    )
    return coerce_integers(with_parsed_dates, ACCOUNT_INTEGER_COLUMNS)


def select_primary_contacts(contacts: DataFrame) -> DataFrame:
    """Deduplicate contacts and return the details of the one with the lowest ID per account."""
    normalized_contacts = with_optional_columns(
        contacts, {"phone": "string", "email": "string"}
    )
    unique_contacts = deduplicate_by_key(normalized_contacts, "contact_id")
    primary_contacts = keep_first_per_key(
        unique_contacts, ["account_id"], [asc_nulls_last("contact_id")]
    )
    return primary_contacts.select("account_id", *CONTACT_DETAIL_COLUMNS)


def summarize_activities(
    activities: DataFrame, *group_cols: str, **extra_aggregates: Column
) -> DataFrame:
    """Compute activity counts and first and last contact times per account, including duplicates.

    Every metric is partially aggregated before the shuffle, so a skewed catch-all account shuffles
    one row per task. ``group_cols`` are additional grouping columns, and ``extra_aggregates`` may
    reference ``activity_time``.
    """
    return (
        filter_not_null(activities, "account_id")
        .withColumn("activity_time", column_as_timestamp(activities, "activity_date"))
        .groupBy("account_id", *group_cols)
        .agg(
            count("activity_id").alias("total_interactions"),
            F.max("activity_time").alias("last_contact"),
            F.min("activity_time").alias("first_contact"),
            *(
                count_if(col("activity_type") == label).alias(name)
                for name, label in CHANNELS.items()
            ),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge ``summarize_activities`` results computed over disjoint sets of activities."""
    return summaries.groupBy("account_id").agg(
        F.sum("total_interactions").alias("total_interactions"),
        F.max("last_contact").alias("last_contact"),
        F.min("first_contact").alias("first_contact"),
        *(F.sum(name).alias(name) for name in CHANNELS),
    )


def account_master(
    accounts: DataFrame,
    contacts: DataFrame | None = None,
    activities: DataFrame | None = None,
    *,
    fill_counts: bool = False,
) -> DataFrame:
    """Build the account master from the raw exports. Omitted exports add no columns.

    Contacts are joined null-safely, so null account IDs match each other. Account columns whose
    names collide with contact or activity columns are renamed to ``account_NAME``. With
    ``fill_counts``, blank activity counts in the account export itself are filled with 0.
    """
    activity_stats = None if activities is None else compute_activity_stats(activities)
    return build_master_from_stats(
        accounts, contacts, activity_stats, fill_counts=fill_counts
    )


def compute_activity_stats(activities: DataFrame) -> DataFrame:
    """Compute activity stats, including ``invalid_dates``, for the master and its validation."""
    invalid_date_count = count("activity_date") - count("activity_time")
    return summarize_activities(
        _with_null_safe_key(activities), invalid_dates=invalid_date_count
    )


def build_master_from_stats(
    accounts: DataFrame,
    contacts: DataFrame | None,
    activity_stats: DataFrame | None,
    *,
    fill_counts: bool = False,
) -> DataFrame:
    """Build the account master from ``compute_activity_stats`` output instead of raw activities."""
    master = clean_accounts(_with_null_safe_key(accounts))
    if fill_counts:
        existing_count_cols = [
            name for name in master.columns if name.lower() in ACTIVITY_COUNT_COLUMNS
        ]
        master = coerce_integers(master, existing_count_cols)
    if contacts is not None:
        master = _enrich_accounts(
            master, select_primary_contacts(_with_null_safe_key(contacts))
        )
    if activity_stats is not None:
        summary = filter_not_null(activity_stats, "account_id.id").drop("invalid_dates")
        counts = {name: coalesce(name, lit(0)) for name in ACTIVITY_COUNT_COLUMNS}
        master = _enrich_accounts(master, summary).withColumns(counts)
    return master.withColumn("account_id", col("account_id.id"))


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``account_id`` in a struct, where nulls compare equal.

    This lets all aggregations and joins reuse the same partitioning.
    """
    return df.withColumn("account_id", struct(col("account_id").alias("id")))


def _enrich_accounts(accounts: DataFrame, details: DataFrame) -> DataFrame:
    detail_cols = details.drop("account_id").columns
    existing_cols = {name.lower() for name in accounts.columns}

    def resolve_name_collision(name: str) -> str:
        prefixed = f"account_{name.lower()}"
        return (
            resolve_name_collision(prefixed) if prefixed in existing_cols else prefixed
        )

    account_cols = [
        resolve_name_collision(name) if name.lower() in detail_cols else name
        for name in accounts.columns
    ]
    joined = accounts.toDF(*account_cols).join(details, "account_id", "left")
    return joined.select(*map(column, account_cols), *detail_cols)
