"""Streaming ingestion of the sales log and the activity feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from dialwright.functions.dates import is_date_text
from dialwright.operators.cleaning import filter_valid_dates
from dialwright.operators.skew import join_null_safe
from dialwright.sources.incremental import AppendTable
from dialwright.sources.schemas import ACTIVITIES, SALES_LOG
from dialwright.sources.sinks import read_stored_table
from dialwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerOptions,
    await_queries,
    read_export_stream,
    run_foreach_batch,
    start,
)

ACCEPTED = "accepted"
MISSING_DATE = "missing_date"
INVALID_DATE = "invalid_date"


@dataclass(frozen=True)
class IngestedLog:
    """The two outputs of ``ingest_sales_log``, each with a ``status`` column."""

    calls: DataFrame
    quarantine: DataFrame


def ingest_sales_log(
    spark: SparkSession,
    log_path: str,
    output_folder: str,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> IngestedLog:
    """Append calls with valid dates to ``calls`` and all other rows to ``quarantine``.

    Both are Spark file sinks, whose metadata logs guarantee exactly-once output. The ``calls``
    table is partitioned by ``call_day``. Rows are range-partitioned before the write, so a batch
    that covers a single day is still written in parallel.
    """
    stream_df = read_export_stream(spark, log_path, SALES_LOG, pace)
    call_date = col("call_date")
    valid_df = (
        filter_valid_dates(stream_df, "call_date", "call_time")
        .withColumns(
            {"status": lit(ACCEPTED), "call_day": col("call_time").cast("date")}
        )
        .repartitionByRange("call_day", "src_order")
    )
    invalid_df = stream_df.filter(~is_date_text(call_date)).withColumn(
        "status", when(call_date.isNull(), MISSING_DATE).otherwise(INVALID_DATE)
    )

    def start_parquet_sink(
        df: DataFrame, table_name: str, *partition_cols: str
    ) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option(
            "path", f"{output_folder}/{table_name}"
        )
        return start(
            writer.partitionBy(*partition_cols),
            f"{output_folder}/_checkpoint/{table_name}",
            pace,
        )

    await_queries(
        start_parquet_sink(valid_df, "calls", "call_day"),
        start_parquet_sink(invalid_df, "quarantine"),
    )
    return IngestedLog(
        read_stored_table(spark, f"{output_folder}/calls", valid_df.schema),
        read_stored_table(spark, f"{output_folder}/quarantine", invalid_df.schema),
    )


def ingest_activities(
    spark: SparkSession,
    feed_path: str,
    output_folder: str,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Append activities, deduplicating CRM redeliveries no matter how late they arrive.

    Duplicates share an id and differ only in ``loaded_at``; rows with a null id are all kept.
    Batches are deduplicated against the stored table, because a state store would hold a second
    copy of the data and streaming ``dropDuplicates`` shuffles all duplicates of a row to one task.
    """
    stream_df = read_export_stream(spark, feed_path, ACTIVITIES, pace).drop("loaded_at")
    table = AppendTable(spark, output_folder, stream_df.schema, layout="activity_id")
    activity_id = col("activity_id")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.filter(activity_id.isNotNull()).distinct()
        if table.versions:
            # Ids increase over time, so this range filter lets Parquet skip most stored files.
            min_id, max_id = batch_df.agg(
                F.min(activity_id), F.max(activity_id)
            ).first()
            existing_df = table.read().filter(activity_id.between(min_id, max_id))
            new_df = join_null_safe(new_df, existing_df, stream_df.columns, "left_anti")
        table.append(
            batch_id, new_df.unionByName(batch_df.filter(activity_id.isNull()))
        )

    run_foreach_batch(stream_df, append_batch, output_folder, pace)
    return table.read()
