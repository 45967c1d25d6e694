"""Jobs that build and write call sheets."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from dialwright.functions.scoring import TIER_LABELS
from dialwright.jobs.accounts import AccountExports
from dialwright.jobs.uploads import checked_uploads
from dialwright.plans import call_sheets, uploads
from dialwright.sources import sinks
from dialwright.sources.exports import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    read_export,
    require_columns,
)
from dialwright.sources.schemas import EXPORT_ORDER, PROSPECTS
from dialwright.sources.settings import DEFAULT_SETTINGS, SheetSettings
from dialwright.sources.workspace import short_lived_folders, observe_metrics

log = logging.getLogger(__name__)

DEFAULT_RUN_TIME = time(6)


@dataclass(frozen=True)
class SheetRun:
    """The written call sheet, its row counts per tier and the written table of counts per rep."""

    sheet: DataFrame
    per_tier: dict[int, int]
    per_rep: DataFrame

    @property
    def total(self) -> int:
        """The number of rows on the sheet."""
        return sum(self.per_tier.values())


def make_call_sheet(
    spark: SparkSession,
    prospects_path: str,
    output_folder: str,
    run_date: date,
    as_of: datetime,
    settings: SheetSettings = DEFAULT_SETTINGS,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> SheetRun:
    """Build the daily call sheet from a prospect export and write it to its run date partition."""
    with short_lived_folders(spark):
        prospects = read_export(spark, prospects_path, PROSPECTS, csv)
        sheet = call_sheets.call_sheet(prospects, as_of, settings)
        return write_call_sheet(sheet, output_folder, run_date)


def make_call_sheet_from_master(
    spark: SparkSession,
    exports: AccountExports,
    output_folder: str,
    run_date: date,
    as_of: datetime,
    settings: SheetSettings = DEFAULT_SETTINGS,
) -> SheetRun:
    """Build the daily call sheet from raw exports, scoring accounts on their logged activities."""
    prospects = call_sheets.master_as_prospects(exports.as_leads(spark))
    require_columns(prospects, PROSPECTS.required, "the account master")
    return write_call_sheet(
        call_sheets.call_sheet(prospects, as_of, settings), output_folder, run_date
    )


def make_call_sheet_from_uploads(
    spark: SparkSession,
    uploads_path: str,
    output_folder: str,
    run_date: date,
    as_of: datetime,
    settings: SheetSettings = DEFAULT_SETTINGS,
) -> SheetRun:
    """Build the daily call sheet from uploaded CSVs, recording rejected files in ``quarantine``."""
    with checked_uploads(spark, uploads_path) as validated_uploads:
        quarantine_path = f"{output_folder}/quarantine/run_date={run_date}"
        sinks.write_table(
            uploads.get_rejected_files(validated_uploads), quarantine_path
        )
        prospects = uploads.parse_uploaded_prospects(validated_uploads)
        sheet = call_sheets.call_sheet(prospects, as_of, settings, uploads.UPLOAD_ORDER)
        return write_call_sheet(sheet, output_folder, run_date, uploads.UPLOAD_ORDER)


def write_call_sheet(
    sheet: DataFrame,
    output_folder: str,
    run_date: date,
    row_order: Sequence[str] = EXPORT_ORDER,
) -> SheetRun:
    """Write a call sheet under ``sheets`` as CSV with a header, sorted in call order.

    Only the partition for ``run_date`` is overwritten. Row counts per rep are written to
    ``calls_per_rep`` rather than collected, because there can be many reps.
    """
    sorted_df, get_tier_counts = observe_metrics(
        call_sheets.sort_call_sheet(sheet, row_order),
        *(count_if(col("tier") == tier) for tier in TIER_LABELS),
    )
    written_df = sinks.write_csv(
        sorted_df, f"{output_folder}/sheets/run_date={run_date}"
    )
    reps_path = f"{output_folder}/calls_per_rep/run_date={run_date}"
    rep_counts = sinks.write_csv(call_sheets.calls_per_rep(written_df), reps_path)
    tier_counts = dict(zip(TIER_LABELS, get_tier_counts(), strict=True))
    run = SheetRun(written_df, tier_counts, rep_counts)
    log.info(
        "%s: %d calls, per tier %s, per rep in %s",
        run_date,
        run.total,
        tier_counts,
        reps_path,
    )
    return run


def archive_call_sheets(
    spark: SparkSession,
    prospects_path: str,
    archive_path: str,
    run_dates: Sequence[date],
    settings: SheetSettings = DEFAULT_SETTINGS,
    time_of_day: time = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the call sheets for ``run_dates`` to a Parquet archive and return the full archive.

    Each sheet fully overwrites its run date partition; other partitions are unchanged.
    """
    prospects = read_export(spark, prospects_path, PROSPECTS)
    sheets = call_sheets.build_sheets_by_date(
        prospects, run_dates, time_of_day, settings
    )
    observed_df, get_metrics = observe_metrics(sheets, count("*"))
    sinks.replace_partitions(observed_df, archive_path, "run_date")
    if get_metrics() == [0]:
        # The write above only overwrites partitions with rows, so write empty ones explicitly.
        empty_sheet = sheets.drop("run_date").limit(0)
        for run_date in run_dates:
            sinks.write_table(empty_sheet, f"{archive_path}/run_date={run_date}")
    return sinks.read_stored_table(spark, archive_path, sheets.schema)
