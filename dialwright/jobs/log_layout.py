"""Partition the sales log by day so daily and monthly jobs can use partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialwright.operators.cleaning import column_as_timestamp
from dialwright.sources import files
from dialwright.sources.exports import DEFAULT_CSV_OPTIONS, CsvOptions, read_export
from dialwright.sources.schemas import CALL_DAY, SALES_LOG
from dialwright.sources.staging import PART_FILE_PREFIXES, staged
from dialwright.sources.workspace import short_lived_folders


def partition_log_by_day(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> DataFrame:
    """Overwrite ``output_path`` with the full log, partitioned by ``call_day``, and return it.

    Dates in a declared or inferred format are normalized to ``YYYY-MM-DD[ HH:MM:SS]``, so
    downstream jobs need no read options. Rows without a valid date are written unchanged to the
    null partition. A failed run leaves the previous output intact.
    """
    expected_prefixes = (f"{CALL_DAY}=", *PART_FILE_PREFIXES)
    with short_lived_folders(spark), staged(
        spark, output_path, expected_prefixes
    ) as staging_path:
        write_by_day(read_export(spark, log_path, SALES_LOG, csv), staging_path)
    return read_export(spark, output_path, SALES_LOG)


def write_by_day(sales_log: DataFrame, folder: str) -> None:
    """Write a log to a new folder, partitioned by ``call_day``.

    Large partitions are split across multiple write tasks.
    """
    df = sales_log.withColumn(
        CALL_DAY, column_as_timestamp(sales_log, "call_date").cast("date")
    )
    df.hint("rebalance", CALL_DAY).write.mode("append").partitionBy(CALL_DAY).parquet(
        folder
    )
    if not files.list_folders(df.sparkSession, folder):
        # An empty log produces no partitions, so write an empty file to preserve the schema.
        df.limit(0).write.mode("append").parquet(folder)
