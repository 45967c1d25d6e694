"""Data quality checks for the exports: duplicates, invalid dates, rule violations and orphans."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
)

from dialwright.functions.calls import is_converted
from dialwright.functions.date_formats import (
    COMMON_FORMATS,
    DECLARED_FORMATS,
    parse_declared_format,
)
from dialwright.functions.generators import explode_variants
from dialwright.functions.lookups import column
from dialwright.operators.cleaning import (
    filter_not_null,
    is_invalid_date,
    column_as_timestamp,
)
from dialwright.operators.date_discovery import profile_date_formats
from dialwright.operators.skew import HotKeys, join_lookup
from dialwright.plans.master import ACCOUNT_DATE_COLUMNS
from dialwright.sources.schemas import DATE_STRING_COLUMNS

DUPLICATE = "duplicate"
INVALID_DATE = "invalid_date"


def run_quality_checks(
    accounts: DataFrame,
    contacts: DataFrame | None = None,
    activities: DataFrame | None = None,
) -> DataFrame:
    """Return one row per cleaning check with its ``affected_rows`` count, including zero counts.

    Date columns missing from an export are skipped.
    """
    checks = _count_issues("accounts", accounts, "account_id", ACCOUNT_DATE_COLUMNS)
    if contacts is not None:
        checks = checks.unionByName(
            _count_issues("contacts", contacts, "contact_id", [])
        )
    if activities is not None and "activity_date" in activities.columns:
        checks = checks.unionByName(
            _count_issues("activities", activities, None, ["activity_date"])
        )
    return checks


def get_quality_findings(
    accounts: DataFrame,
    contacts: DataFrame | None = None,
    activities: DataFrame | None = None,
) -> DataFrame:
    """Return the duplicate and invalid-date checks that affect at least one row."""
    return run_quality_checks(accounts, contacts, activities).filter(
        col("affected_rows") > 0
    )


def _count_issues(
    dataset: str, df: DataFrame, key: str | None, date_columns: Sequence[str]
) -> DataFrame:
    """Count an export's issues in one pass. With a key, count invalid dates after deduplication."""
    invalid_flags = {
        name: is_invalid_date(df, name) for name in date_columns if name in df.columns
    }
    counts = {(INVALID_DATE, name): count_if(name) for name in invalid_flags}
    df = df.withColumns(invalid_flags)
    if key is not None:
        first_row_flags = (
            min_by(name, "src_order").alias(name) for name in invalid_flags
        )
        df = df.groupBy(key).agg((F.count("*") - 1).alias("_extra"), *first_row_flags)
        counts[DUPLICATE, key] = coalesce(F.sum("_extra"), lit(0))
    totals = df.agg(*(count.alias(name) for (_, name), count in counts.items()))
    return totals.select(
        explode_variants(
            {
                "dataset": dataset,
                "issue": issue,
                "column_name": name,
                "affected_rows": col(name),
            }
            for issue, name in counts
        )
    )


def find_removed_duplicates(
    export: DataFrame, deduplicated: DataFrame, key: str
) -> DataFrame:
    """Return the export rows missing from ``deduplicated``, which holds one row per key.

    Adds ``kept_src_order`` and ``differing_columns``. The latter lists the columns whose raw values
    differ from the surviving row, and is empty for an exact duplicate.
    """
    survivors = deduplicated.select(key, struct("*").alias("_kept"))
    survivor = col("_kept")
    differences = (
        when(~column(name).eqNullSafe(survivor[name]), name)
        for name in export.columns
        if name != "src_order"
    )
    return (
        join_lookup(export, survivors, HotKeys.of(export, [key]))
        .filter(col("src_order") != survivor["src_order"])
        .withColumn("kept_src_order", survivor["src_order"])
        .withColumn("differing_columns", concat_ws(",", *differences))
        .drop("_kept")
    )


def recover_invalid_dates(sales_log: DataFrame) -> DataFrame:
    """Return calls with an invalid date, recovering the date where a declared format matches."""
    parsed_dates = {
        fmt: parse_declared_format(col("call_date"), fmt) for fmt in DECLARED_FORMATS
    }
    matched_formats = (
        when(parsed.isNotNull(), fmt) for fmt, parsed in parsed_dates.items()
    )
    return sales_log.filter(is_invalid_date(sales_log, "call_date")).select(
        "src_order",
        "call_date",
        coalesce(*matched_formats).alias("matched_format"),
        coalesce(*parsed_dates.values()).alias("recovered_date"),
        "revenue",
    )


def suggest_date_formats(
    exports: Mapping[str, DataFrame], candidate_formats: Sequence[str] = COMMON_FORMATS
) -> DataFrame:
    """Suggest formats that would recover the invalid values in each export's date columns.

    Each row has the column's ``invalid_dates`` count, how many of them are ``recoverable`` with its
    ``date_format``, and how many of those are ``unambiguous`` (match no other candidate). Between
    a month-first and a day-first format, only the one actually in use has unambiguous matches.
    """

    def select_invalid_dates(dataset: str, df: DataFrame) -> DataFrame:
        date_columns = [name for name in DATE_STRING_COLUMNS if name in df.columns]
        invalid_values = {
            name: when(is_invalid_date(df, name), col(name)) for name in date_columns
        }
        unpivoted = explode_variants(
            {"dataset": dataset, "column_name": name, "text": value.cast("string")}
            for name, value in invalid_values.items()
        )
        return filter_not_null(df.select(unpivoted), "text")

    invalid_dates = reduce(
        DataFrame.union, starmap(select_invalid_dates, exports.items())
    )
    match_flags = array(
        *(
            parse_declared_format(col("text"), fmt).isNotNull()
            for fmt in candidate_formats
        )
    )
    is_unambiguous = size(array_remove("fits", False)) == 1
    format_counts = (
        struct(
            lit(fmt).alias("date_format"),
            count_if(col("fits")[index]).alias("recoverable"),
            count_if(col("fits")[index] & is_unambiguous).alias("unambiguous"),
        )
        for index, fmt in enumerate(candidate_formats)
    )
    return (
        invalid_dates.withColumn("fits", match_flags)
        .groupBy("dataset", "column_name")
        .agg(
            F.count("*").alias("invalid_dates"), array(*format_counts).alias("tallies")
        )
        .select("dataset", "column_name", "invalid_dates", inline("tallies"))
        .filter(col("recoverable") > 0)
    )


def profile_export_date_formats(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_date_formats`` on each export's date columns, tagging rows with ``dataset``."""

    def profile_export(dataset: str, df: DataFrame) -> DataFrame:
        date_columns = [name for name in DATE_STRING_COLUMNS if name in df.columns]
        return profile_date_formats(df, date_columns).select(
            lit(dataset).alias("dataset"), "*"
        )

    return reduce(DataFrame.union, starmap(profile_export, exports.items()))


def find_suspicious_values(
    accounts: DataFrame, sales_log: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Return one row per raw row and violated rule, for correction at the source. No shuffle."""
    created, last_active = (
        column_as_timestamp(accounts, name).cast("date")
        for name in ACCOUNT_DATE_COLUMNS
    )
    revenue = coalesce("revenue", lit(0))
    account_rules = {
        "negative_size": col("company_size") < 0,
        "negative_potential": col("revenue_potential") < 0,
        "rate_out_of_range": ~col("historical_conversion_rate").between(0, 1),
        "activity_before_creation": last_active < created,
    }
    call_rules = {
        "conversion_without_revenue": is_converted() & (revenue <= 0),
        "revenue_without_rep": (revenue != 0) & col("rep_name").isNull(),
        "revenue_without_type": (revenue != 0) & col("revenue_type").isNull(),
    }
    opportunity_rules = {
        "negative_amount": col("amount") < 0,
        "probability_out_of_range": ~col("probability").between(0, 100),
    }
    return (
        _find_rule_violations("accounts", accounts, account_rules)
        .unionByName(_find_rule_violations("sales_log", sales_log, call_rules))
        .unionByName(
            _find_rule_violations("opportunities", opportunities, opportunity_rules)
        )
    )


def _find_rule_violations(
    dataset: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    rule_results = explode_variants(
        {"issue": name, "broken": is_violated} for name, is_violated in rules.items()
    )
    return (
        df.filter(reduce(operator.or_, rules.values()))
        .select(lit(dataset).alias("dataset"), "src_order", rule_results)
        .filter("broken")
        .drop("broken")
    )


def find_orphan_records(
    accounts: DataFrame, child_exports: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows that reference an unknown account, per export and ``account_id``.

    Ids from all exports, including accounts, are counted in a single aggregation to avoid a join.
    """
    exports = {"_known": accounts, **child_exports}
    account_refs = (
        filter_not_null(df, "account_id").select(
            "account_id", lit(name).alias("dataset")
        )
        for name, df in exports.items()
    )
    return (
        reduce(DataFrame.unionByName, account_refs)
        .groupBy("account_id")
        .agg(*(count_if(col("dataset") == name).alias(name) for name in exports))
        .filter(col("_known") == 0)
        .unpivot("account_id", list(child_exports), "dataset", "orphan_rows")
        .filter(col("orphan_rows") > 0)
        .select("dataset", "account_id", "orphan_rows")
    )
