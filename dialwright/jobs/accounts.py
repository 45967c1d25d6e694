"""Jobs that clean the account exports and keep stored account tables up to date."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, replace
from pyspark.sql.types import StructType

from dialwright.functions.dates import year_month
from dialwright.plans import account_changes, master, quality
from dialwright.sources.deliveries import Delivery
from dialwright.sources.exports import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    read_export,
    read_export_files,
    require_columns,
    table_path,
    normalize_column_names,
)
from dialwright.sources.incremental import KeyedTable, read_stored_schema
from dialwright.sources.schemas import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    ACTIVITIES,
    CONTACTS,
    LEADS,
)
from dialwright.sources.sinks import write_csv, write_table
from dialwright.sources.workspace import materialize_with_metrics, short_lived_folders

log = logging.getLogger(__name__)

MASTER_EXPORTS = (ACCOUNTS, CONTACTS, ACTIVITIES)


@dataclass(frozen=True)
class AccountExports:
    """Input paths and read options for the account master. Contacts and activities are optional.

    If ``fill_counts`` is set, blank activity counts in the account export itself are filled with 0.
    """

    accounts: str
    contacts: str | None = None
    activities: str | None = None
    csv: CsvOptions = DEFAULT_CSV_OPTIONS
    fill_counts: bool = False

    @classmethod
    def in_folder(cls, folder: str) -> AccountExports:
        """Build the paths to all three exports in a folder of Parquet exports."""
        return cls(*(table_path(folder, export) for export in MASTER_EXPORTS))

    def read(self, spark: SparkSession) -> list[DataFrame | None]:
        """Read and validate the three exports, returning None for any without a path.

        If ``account_id`` is a string in any export, it is cast to string in all of them.
        """
        paths = self.accounts, self.contacts, self.activities
        tables = [
            None if path is None else read_export(spark, path, export, self.csv)
            for path, export in zip(paths, MASTER_EXPORTS, strict=True)
        ]
        if any(df and ("account_id", "string") in df.dtypes for df in tables):
            string_id = col("account_id").cast("string")
            return [df and df.withColumn("account_id", string_id) for df in tables]
        return tables

    def as_leads(self, spark: SparkSession) -> DataFrame:
        """Build the account master and normalize its scoring column names to the leads schema."""
        accounts = master.account_master(
            *self.read(spark), fill_counts=self.fill_counts
        )
        return normalize_column_names(accounts, LEADS)


class Finding(NamedTuple):
    """A data quality finding: one row from ``quality.get_quality_findings``."""

    dataset: str
    issue: str
    column_name: str
    affected_rows: int


@dataclass(frozen=True)
class MasterRun:
    """The written account master and the short list of data quality findings from cleaning it."""

    master: DataFrame
    findings: list[Finding]


def build_master(
    spark: SparkSession, exports: AccountExports, output_path: str
) -> MasterRun:
    """Build the account master and overwrite ``output_path`` with it as CSV with a header.

    Activities, by far the largest export, are scanned once for both the master and the findings.
    Ids and dates in the other two exports are validated concurrently.
    """
    with short_lived_folders(spark), ThreadPoolExecutor(1) as pool:
        accounts, contacts, activities = exports.read(spark)
        findings_df = quality.get_quality_findings(accounts, contacts)
        findings_future = pool.submit(
            inheritable_thread_target(spark)(findings_df.collect)
        )
        activity_stats, invalid_date_count = None, 0
        if activities is not None:
            activity_stats, (invalid_date_count,) = materialize_with_metrics(
                master.compute_activity_stats(activities),
                "tallies",
                F.sum("invalid_dates"),
            )
        master_df = master.build_master_from_stats(
            accounts, contacts, activity_stats, fill_counts=exports.fill_counts
        )
        written_df = write_csv(master_df, output_path)
        findings = [Finding(*row) for row in findings_future.result()]
    if invalid_date_count:
        findings.append(
            Finding(
                ACTIVITIES.name,
                quality.INVALID_DATE,
                "activity_date",
                invalid_date_count,
            )
        )
    for dataset, issue, column_name, affected_rows in findings:
        log.info(
            "%s.%s: %d rows with issue %s", dataset, column_name, affected_rows, issue
        )
    return MasterRun(written_df, findings)


def remove_duplicates(
    spark: SparkSession, accounts_path: str, contacts_path: str, output_folder: str
) -> DataFrame:
    """Deduplicate accounts and contacts, and quarantine the removed rows.

    The tables are written to ``clean/NAME`` and ``quarantine/NAME``. Returns a report listing
    each removed row, the row retained instead, and the columns in which they differ.
    """
    accounts = read_export(spark, accounts_path, ACCOUNTS)
    contacts = read_export(spark, contacts_path, CONTACTS)
    return _deduplicate_export(
        accounts, ACCOUNTS.name, "account_id", output_folder
    ).unionByName(
        _deduplicate_export(contacts, CONTACTS.name, "contact_id", output_folder)
    )


def _deduplicate_export(
    export: DataFrame, dataset: str, key: str, output_folder: str
) -> DataFrame:
    deduped_df = write_table(
        master.deduplicate_by_key(export, key), f"{output_folder}/clean/{dataset}"
    )
    duplicates = quality.find_removed_duplicates(export, deduped_df, key)
    return write_table(duplicates, f"{output_folder}/quarantine/{dataset}").select(
        lit(dataset).alias("dataset"),
        "src_order",
        col(key).alias("record_id"),
        "kept_src_order",
        "differing_columns",
    )


def merge_account_feed(
    spark: SparkSession, accounts_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Upsert a change feed into the stored account table and return the non-deleted accounts.

    The first run initializes the table from the account export. Only updates newer than the stored
    records are applied, so feeds may overlap, repeat or arrive out of order.
    """
    schema = StructType.fromDDL(f"{ACCOUNT_UPDATES.schema}, merge_action string")
    table = KeyedTable(spark, output_path, schema, ["account_id"])
    if not table.versions:
        accounts = read_export(spark, accounts_path, ACCOUNTS)
        table.upsert("export", account_changes.build_initial_snapshot(accounts))
    feed = read_export(spark, feed_path, ACCOUNT_UPDATES)
    table.upsert(
        f"feed-{table.versions}",
        account_changes.filter_newer_updates(feed, table.read()),
    )
    return account_changes.drop_deleted_accounts(table.read())


def write_owner_history(
    spark: SparkSession, accounts_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Overwrite the account ownership history table and return it."""
    accounts = read_export(spark, accounts_path, ACCOUNTS)
    feed = read_export(spark, feed_path, ACCOUNT_UPDATES)
    return write_table(account_changes.build_owner_history(accounts, feed), output_path)


def merge_activity_loads(
    spark: SparkSession, activities_path: str, output_path: str
) -> DataFrame:
    """Incrementally merge new activity batches into the stored summary and return the summary.

    A batch holds the rows from unprocessed files for one calendar month of ``loaded_at``, so months
    can arrive late or out of order. Processed files are not read again, and rows redelivered in
    rewritten or moved files are counted once. Each batch upserts only the affected accounts and
    is committed separately, so an interrupted run resumes from the next batch.
    """
    with short_lived_folders(spark):
        delivery = Delivery.find(spark, activities_path, output_path)
        activities = read_export_files(
            spark, activities_path, ACTIVITIES, delivery.paths
        )
        require_columns(activities, ["loaded_at"], ACTIVITIES.name)
        schema = (
            read_stored_schema(spark, output_path)
            or master.summarize_activities(activities).schema
        )
        table = KeyedTable(spark, output_path, schema, ["account_id"])
        if not delivery.paths:
            return table.read()

        load_month = replace(year_month(col("loaded_at")), lit("-"))
        activities_with_month = activities.select(
            *ACTIVITIES.required, "loaded_at"
        ).withColumn("month", coalesce(load_month, lit("undated")))
        batches, (months,) = materialize_with_metrics(
            activities_with_month.sortWithinPartitions("month"),
            "loads",
            collect_set("month"),
        )
        for month in sorted(m for m in months if not table.has(delivery.label(m))):
            batch = batches.filter(col("month") == month).drop("month")
            batch_summary = master.summarize_activities(
                delivery.uncounted(batch, month, table.labels)
            )
            existing_summary = table.read().join(
                batch_summary, "account_id", "left_semi"
            )
            table.upsert(
                delivery.label(month),
                master.combine_summaries(batch_summary.unionByName(existing_summary)),
            )
        delivery.record()
    return table.read()
