"""Data cleaning and data quality queries for the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialwright.jobs.accounts import AccountExports, remove_duplicates
from dialwright.operators import cleaning
from dialwright.plans import master, quality, scores
from dialwright.sources.exports import read_table, read_tables, table_path
from dialwright.sources.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    CONTACTS,
    OPPORTUNITIES,
    PROSPECTS,
    SALES_LOG,
)
from dialwright.sources.workspace import create_temp_folder


def validated_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prospect export's required columns and cast its values."""
    return scores.clean_prospects(read_table(spark, data_dir, PROSPECTS))


def activities_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse activity dates, setting invalid dates to null."""
    return cleaning.coerce_dates(
        read_table(spark, data_dir, ACTIVITIES), ["activity_date"]
    )


def prospect_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's four scoring inputs, with 0 for missing or non-numeric values."""
    df = cleaning.coerce_numbers(
        read_table(spark, data_dir, PROSPECTS), scores.NUMERIC_INPUTS
    )
    return df.select("src_order", *scores.NUMERIC_INPUTS)


def account_whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast company size and revenue potential to integers, filling nulls with 0."""
    columns = master.ACCOUNT_INTEGER_COLUMNS
    df = cleaning.coerce_integers(read_table(spark, data_dir, ACCOUNTS), columns)
    return df.select("src_order", *columns)


def unique_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate contacts by ID, keeping the first row."""
    return master.deduplicate_by_key(
        read_table(spark, data_dir, CONTACTS), "contact_id"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates removed and the unparseable dates found during cleaning."""
    return quality.get_quality_findings(*AccountExports.in_folder(data_dir).read(spark))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate IDs in accounts and in contacts, including zero counts."""
    checks = quality.run_quality_checks(
        *read_tables(spark, data_dir, ACCOUNTS, CONTACTS)
    )
    return checks.filter(col("issue") == quality.DUPLICATE)


def invalid_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable values per date column, including zero counts."""
    accounts, activities = read_tables(spark, data_dir, ACCOUNTS, ACTIVITIES)
    checks = quality.run_quality_checks(accounts, activities=activities)
    return checks.filter(col("issue") == quality.INVALID_DATE)


def removed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined duplicate with the retained row and the columns that differ."""
    paths = table_path(data_dir, ACCOUNTS), table_path(data_dir, CONTACTS)
    return remove_duplicates(spark, *paths, create_temp_folder(spark, "deduplicated"))


def date_format_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with invalid dates, recovering those that match another known format."""
    return quality.recover_invalid_dates(read_table(spark, data_dir, SALES_LOG))


def date_formats_to_declare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid dates that each common format would recover, per date column."""
    exports = ACCOUNTS, ACTIVITIES, PROSPECTS, SALES_LOG
    tables = {export.name: read_table(spark, data_dir, export) for export in exports}
    return quality.suggest_date_formats(tables)


def date_formats_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile non-standard date formats, with evidence for day-first or month-first order."""
    exports = ACCOUNTS, ACTIVITIES, PROSPECTS, SALES_LOG
    tables = {export.name: read_table(spark, data_dir, export) for export in exports}
    return quality.profile_export_date_formats(tables)


def suspicious_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that parse successfully but violate business rules."""
    tables = read_tables(spark, data_dir, ACCOUNTS, SALES_LOG, OPPORTUNITIES)
    return quality.find_suspicious_values(*tables)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown account IDs referenced by contacts, activities, calls and opportunities."""
    exports = CONTACTS, ACTIVITIES, SALES_LOG, OPPORTUNITIES
    child_tables = {
        export.name: read_table(spark, data_dir, export) for export in exports
    }
    return quality.find_orphan_records(
        read_table(spark, data_dir, ACCOUNTS), child_tables
    )
