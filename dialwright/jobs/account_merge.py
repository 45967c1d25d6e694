"""Job that merges duplicate accounts (one company under several ids) across all exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialwright.plans.account_links import find_duplicate_clusters
from dialwright.plans.account_merge import (
    merge_report,
    build_survivor_accounts,
    remap_account_ids,
)
from dialwright.sources.exports import read_table, read_tables, table_path
from dialwright.sources.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    CONTACTS,
    OPPORTUNITIES,
    SALES_LOG,
)
from dialwright.sources.sinks import write_table
from dialwright.sources.workspace import short_lived_folders

REFERRING_EXPORTS = (CONTACTS, ACTIVITIES, SALES_LOG, OPPORTUNITIES)


def merge_duplicate_accounts(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write the exports with one account per company and return a report on the surviving accounts.

    The output is also a folder of Parquet exports, so other jobs can use it as input. Contacts,
    activities, calls and opportunities keep all their rows. ``survivors.parquet`` maps each
    account id to its surviving account id.
    """
    if input_folder.rstrip("/") == output_folder.rstrip("/"):
        raise FileExistsError(
            f"not replacing the exports in {input_folder}; name another folder"
        )
    accounts, contacts = read_tables(spark, input_folder, ACCOUNTS, CONTACTS)
    with short_lived_folders(spark):
        clusters = find_duplicate_clusters(accounts, contacts)
        id_mapping = write_table(
            clusters.select("account_id", col("cluster_id").alias("survivor_id")),
            f"{output_folder}/survivors.parquet",
        )
        tables = {ACCOUNTS.name: build_survivor_accounts(accounts, id_mapping)}
        for export in REFERRING_EXPORTS:
            tables[export.name] = remap_account_ids(
                read_table(spark, input_folder, export), id_mapping
            )
        written_dfs = [
            write_table(tables[export.name], table_path(output_folder, export))
            for export in (ACCOUNTS, *REFERRING_EXPORTS)
        ]
    return merge_report(*written_dfs)
