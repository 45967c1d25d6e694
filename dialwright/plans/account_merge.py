"""Merge duplicate accounts into a survivor record, the one with the lowest account ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, nullif, when

from dialwright.functions.lookups import column
from dialwright.functions.numbers import sum_money
from dialwright.operators.cleaning import column_as_timestamp
from dialwright.operators.skew import materialize_and_join_lookup
from dialwright.plans.master import get_unique_accounts

_REPORT_COLUMNS = (
    "account_name",
    "territory",
    "rep_name",
    "company_size",
    "revenue_potential",
)


def remap_account_ids(
    df: DataFrame, survivors: DataFrame, key: str = "account_id"
) -> DataFrame:
    """Replace each account ID with its ``survivor_id``, leaving unmapped IDs unchanged.

    Only IDs that change are included in the join, which keeps the lookup table small.
    """
    changed_ids = survivors.filter(col("account_id") != col("survivor_id"))
    id_mapping = changed_ids.select("account_id", "survivor_id").toDF(key, "_survivor")
    joined = materialize_and_join_lookup(df, id_mapping, [key])
    return joined.withColumn(key, coalesce("_survivor", key)).drop("_survivor")


def build_survivor_accounts(accounts: DataFrame, survivors: DataFrame) -> DataFrame:
    """Build one row per survivor, taking each column's first non-null value in account ID order.

    ``merged_accounts`` counts the source accounts. Parent IDs are remapped to their survivors, and
    self-references are set to null.
    """
    members = get_unique_accounts(accounts).join(survivors, "account_id")
    if "parent_account_id" in accounts.columns:
        members = remap_account_ids(members, survivors, "parent_account_id").withColumn(
            "parent_account_id", nullif("parent_account_id", "survivor_id")
        )

    def first_non_null(name: str) -> Column:
        value = column(name)
        return min_by(value, when(value.isNotNull(), col("account_id"))).alias(name)

    agg_exprs = map(first_non_null, accounts.drop("account_id").columns)
    merged = members.groupBy("survivor_id").agg(
        count("*").alias("merged_accounts"), *agg_exprs
    )
    return merged.withColumnRenamed("survivor_id", "account_id")


def merge_report(
    accounts: DataFrame,
    contacts: DataFrame,
    activities: DataFrame,
    sales_log: DataFrame,
    opportunities: DataFrame,
) -> DataFrame:
    """Report each survivor's row counts in the remapped tables, last contact and revenue.

    ``accounts`` is the output of ``build_survivor_accounts``. Each table is aggregated by account
    before it is joined.
    """
    last_contact = F.max(column_as_timestamp(activities, "activity_date")).alias(
        "last_contact"
    )
    tables = {
        "contact_rows": (contacts, []),
        "activity_rows": (activities, [last_contact]),
        "call_rows": (sales_log, [sum_money("revenue").alias("revenue")]),
        "opportunity_rows": (opportunities, []),
    }
    account_columns = [
        "account_id",
        "merged_accounts",
        *(c for c in _REPORT_COLUMNS if c in accounts.columns),
    ]
    report = accounts.select(account_columns)
    for name, (df, extra_aggs) in tables.items():
        counts = df.groupBy("account_id").agg(count("*").alias(name), *extra_aggs)
        report = report.join(counts, "account_id", "left")
    return report.select(*account_columns, *tables, "last_contact", "revenue").fillna(
        0, [*tables, "revenue"]
    )
