"""The job that loads uploaded prospect files into one typed table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dialwright.plans import uploads
from dialwright.sources.exports import read_export
from dialwright.sources.incremental import KeyedTable
from dialwright.sources.schemas import PROSPECT_FILES
from dialwright.sources.workspace import materialize, short_lived_folders


@dataclass(frozen=True)
class IngestRun:
    """The stored prospect and quarantine tables after an ingestion run."""

    prospects: DataFrame
    quarantine: DataFrame


@contextmanager
def checked_uploads(spark: SparkSession, uploads_path: str) -> Iterator[DataFrame]:
    """Yield the validated and split uploads, materialized once for all writes in the ``with`` block."""
    with short_lived_folders(spark):
        files_df = read_export(spark, uploads_path, PROSPECT_FILES)
        yield materialize(uploads.validate_files(files_df), "uploads")


def ingest_prospect_files(
    spark: SparkSession, uploads_path: str, output_folder: str
) -> IngestRun:
    """Load valid CSV uploads into ``prospects`` and rejected ones into ``quarantine``.

    Reloading a file replaces all of its previous rows in both tables, even if it is now shorter,
    rejected or corrected. Rows from other files are unaffected.
    """
    with checked_uploads(spark, uploads_path) as validated_df:

        def upsert_by_file(table_name: str, df: DataFrame) -> DataFrame:
            table = KeyedTable(
                spark, f"{output_folder}/{table_name}", df.schema, ["file_id"]
            )
            table.upsert(f"load-{table.versions}", df, removing=validated_df)
            return table.read()

        return IngestRun(
            upsert_by_file("prospects", uploads.parse_uploaded_prospects(validated_df)),
            upsert_by_file("quarantine", uploads.get_rejected_files(validated_df)),
        )
