"""Validation, ingestion, call sheet and lead ranking queries for branch office CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialwright.jobs.call_sheets import make_call_sheet_from_uploads
from dialwright.jobs.leads import rank_uploaded_leads
from dialwright.jobs.uploads import ingest_prospect_files
from dialwright.plans import uploads
from dialwright.plans.leads import RANKING_COLUMNS
from dialwright.queries.parameters import AS_OF, TODAY
from dialwright.sources.exports import read_table, table_path
from dialwright.sources.schemas import PROSPECT_FILES
from dialwright.sources.workspace import create_temp_folder


def prospect_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status and rejection reason, if any."""
    files = read_table(spark, data_dir, PROSPECT_FILES)
    return uploads.build_validation_report(uploads.validate_files(files))


def prospect_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all accepted files into one typed table and return the stored records."""
    input_path = table_path(data_dir, PROSPECT_FILES)
    return ingest_prospect_files(
        spark, input_path, create_temp_folder(spark, "uploads")
    ).prospects


def call_sheet_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return today's call sheet, built from all accepted files."""
    input_path = table_path(data_dir, PROSPECT_FILES)
    output_dir = create_temp_folder(spark, "sheet")
    return make_call_sheet_from_uploads(
        spark, input_path, output_dir, TODAY, AS_OF
    ).sheet


def ranked_leads_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one lead ranking across all readable files, regardless of schema."""
    input_path = table_path(data_dir, PROSPECT_FILES)
    ranked_leads = rank_uploaded_leads(
        spark, input_path, create_temp_folder(spark, "leads"), AS_OF
    )
    return ranked_leads.select(*uploads.UPLOAD_ORDER, "lead_name", *RANKING_COLUMNS)
