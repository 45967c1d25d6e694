"""Ingest a CSV export that contains malformed records.

The standard readers reject such an export entirely, because silently skipping records could
underpay reps or call the wrong people. When a few bad records should not block the daily run, this
job quarantines them with their source file and line number, and writes the valid records for
downstream jobs. If too many are rejected, the delivery is considered bad and nothing is overwritten.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json

from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.exports import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    read_export_permissive,
    read_table,
    table_path,
)
from dialwright.sources.schemas import ExportSchema
from dialwright.sources.staging import resolve_read_path, staged
from dialwright.sources.workspace import short_lived_folders, observe_metrics

log = logging.getLogger(__name__)

MAX_REJECTED_RATIO = 0.01

_REJECTS_FILE = "rejects.parquet"


@dataclass(frozen=True)
class ValidatedExport:
    """The output of ``validate_export``. Every record is in exactly one of the two tables.

    Attributes:
        rows: The valid records, with the same types and order as ``read_export`` returns.
        rejects: The malformed records, as ``file``, starting ``line`` (1-based), number of ``lines``,
            ``reason`` and the raw ``record``. See ``CsvFiles.screened`` for the possible reasons.
    """

    rows: DataFrame
    rejects: DataFrame

    @classmethod
    def stored_in(
        cls, spark: SparkSession, folder: str, export: ExportSchema
    ) -> ValidatedExport:
        """Load the output of the last successful run."""
        folder = resolve_read_path(spark, folder)
        return cls(
            read_table(spark, folder, export),
            spark.read.parquet(f"{folder}/{_REJECTS_FILE}"),
        )

    def summary(self) -> DataFrame:
        """Return the count of rejected ``records`` and their ``first_line`` per ``file`` and ``reason``."""
        aggregations = count("*").alias("records"), F.min("line").alias("first_line")
        return self.rejects.groupBy("file", "reason").agg(*aggregations)


def validate_export(
    spark: SparkSession,
    path: str,
    export: ExportSchema,
    output_folder: str,
    csv_options: CsvOptions = DEFAULT_CSV_OPTIONS,
    max_rejected_share: float = MAX_REJECTED_RATIO,
) -> ValidatedExport:
    """Split a CSV export into valid and rejected records, and overwrite both tables together.

    Args:
        spark: The Spark session.
        path: A CSV file with a header row, or a folder of such files.
        export: The expected export schema.
        output_folder: The Parquet export folder to write the valid records and the rejects to.
        csv_options: CSV settings that cannot be inferred from the export.
        max_rejected_share: The maximum fraction of the export that may be rejected. Rejects are
            counted in lines, because an unbalanced quote can merge many records into one.

    Raises:
        MalformedExportError: Rejects exceed ``max_rejected_share``. The previous output is kept.
        MissingColumnsError: The header is missing required columns.
    """
    with short_lived_folders(spark), staged(
        spark, output_folder, (export.name, _REJECTS_FILE)
    ) as staging_path:
        valid_df, rejected_df = read_export_permissive(spark, path, export, csv_options)
        first_reject_expr = F.min(struct("file", "line", "reason"))
        rejected_df, get_rejected_metrics = observe_metrics(
            rejected_df, F.sum("lines"), to_json(first_reject_expr)
        )
        rejected_df.write.parquet(f"{staging_path}/{_REJECTS_FILE}")
        valid_df, get_valid_metrics = observe_metrics(valid_df, count("*"))
        valid_df.write.parquet(table_path(staging_path, export))

        (rejected_lines, first_reject), (valid_count,) = (
            get_rejected_metrics(),
            get_valid_metrics(),
        )
        if rejected_lines:
            message = f"{rejected_lines} lines are rejected and {valid_count} records kept; the first is {first_reject}"
            if rejected_lines > max_rejected_share * (rejected_lines + valid_count):
                raise MalformedExportError(f"{export.name}: {message}")
            log.warning("%s: %s", export.name, message)
    return ValidatedExport.stored_in(spark, output_folder, export)
