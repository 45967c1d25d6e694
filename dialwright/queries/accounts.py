"""Queries for building and maintaining the account master, and for account-level analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialwright.jobs import accounts as jobs
from dialwright.jobs.account_merge import merge_duplicate_accounts
from dialwright.plans import account_changes, account_history, account_links, master
from dialwright.queries.parameters import AS_OF, SCORE_DATES
from dialwright.sources.exports import read_table, read_tables, table_path
from dialwright.sources.schemas import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    ACTIVITIES,
    CONTACTS,
    PROSPECTS,
    SALES_LOG,
)
from dialwright.sources.sinks import write_csv
from dialwright.sources.workspace import create_temp_folder


def account_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per account, with its primary contact and activity summary."""
    exports = jobs.AccountExports.in_folder(data_dir)
    return jobs.build_master(spark, exports, create_temp_folder(spark, "master")).master


def accounts_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account export as CSV with a header, preserving quotes and line breaks in notes."""
    return write_csv(
        read_table(spark, data_dir, ACCOUNTS), create_temp_folder(spark, "accounts")
    )


def primary_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, phone and email of the contact with the lowest id for each account."""
    return master.select_primary_contacts(read_table(spark, data_dir, CONTACTS))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's interaction counts by channel, and its first and last contact times."""
    return master.summarize_activities(read_table(spark, data_dir, ACTIVITIES))


def accounts_with_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account master without an activity export."""
    return master.account_master(*read_tables(spark, data_dir, ACCOUNTS, CONTACTS))


def accounts_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account master without a contact export."""
    accounts, activities = read_tables(spark, data_dir, ACCOUNTS, ACTIVITIES)
    return master.account_master(accounts, activities=activities)


def account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored account table and return the result."""
    paths = table_path(data_dir, ACCOUNTS), table_path(data_dir, ACCOUNT_UPDATES)
    return jobs.merge_account_feed(spark, *paths, create_temp_folder(spark, "accounts"))


def account_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each account's owning rep and territory."""
    paths = table_path(data_dir, ACCOUNTS), table_path(data_dir, ACCOUNT_UPDATES)
    return jobs.write_owner_history(spark, *paths, create_temp_folder(spark, "owners"))


def revenue_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversions credited to a rep who did not own the account at the time."""
    tables = read_tables(spark, data_dir, SALES_LOG, ACCOUNTS, ACCOUNT_UPDATES)
    return account_changes.find_miscredited_conversions(*tables)


def activity_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each monthly load into the stored activity summary and return the result."""
    activities_path = table_path(data_dir, ACTIVITIES)
    return jobs.merge_activity_loads(
        spark, activities_path, create_temp_folder(spark, "summary")
    )


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity count, longest inactivity gap and five latest activities."""
    return account_history.contact_history(
        read_table(spark, data_dir, ACTIVITIES), AS_OF
    )


def account_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's scores and tier at the start of each of the last six months."""
    tables = read_tables(spark, data_dir, ACCOUNTS, ACTIVITIES)
    return account_history.with_previous_tier(
        account_history.score_accounts_as_of(*tables, SCORE_DATES)
    )


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions and revenue per tier for the month following each score date."""
    *tables, sales_log = read_tables(spark, data_dir, ACCOUNTS, ACTIVITIES, SALES_LOG)
    history = account_history.score_accounts_as_of(*tables, SCORE_DATES)
    return account_history.backtest_scores(history, sales_log, SCORE_DATES)


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate accounts by shared emails and phone numbers."""
    return account_links.find_duplicate_clusters(
        *read_tables(spark, data_dir, ACCOUNTS, CONTACTS)
    )


def account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate accounts, moving contacts, activities, calls and deals to the survivor."""
    return merge_duplicate_accounts(
        spark, data_dir, create_temp_folder(spark, "merged")
    )


def account_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root account and the total revenue of that hierarchy."""
    return account_links.roll_up_account_hierarchy(
        *read_tables(spark, data_dir, ACCOUNTS, SALES_LOG)
    )


def similar_prospect_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match prospects to existing accounts by name."""
    return account_links.find_similar_accounts(
        *read_tables(spark, data_dir, PROSPECTS, ACCOUNTS)
    )
