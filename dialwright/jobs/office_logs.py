"""Combine the exports of multiple offices into one typed sales log and one typed activity log.

Offices export from differently configured systems and do not declare their date formats. Each
export's format is therefore inferred as the best match across all its dates, and only that format
is used to parse them: ``03/04/2026`` is in March for one office and in April for another.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dialwright.functions.date_formats import parse_declared_format
from dialwright.functions.numbers import MONEY
from dialwright.jobs.log_layout import write_by_day
from dialwright.operators.cleaning import infer_date_formats, with_optional_columns
from dialwright.sources import files
from dialwright.sources.exports import (
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    find_export,
    read_export,
    read_tables,
    table_path,
)
from dialwright.sources.schemas import (
    ACTIVITIES,
    CALL_DAY,
    ID_COLUMNS,
    SALES_LOG,
    ExportSchema,
)
from dialwright.sources.staging import resolve_read_path, staged
from dialwright.sources.workspace import short_lived_folders

log = logging.getLogger(__name__)

# Date formats supported by the offices' systems, in tie-breaking order.
OFFICE_FORMATS = (
    "YYYY-MM-DD HH:mm:ss",
    "MM/DD/YYYY HH:mm",
    "DD/MM/YYYY HH:mm",
    "DD.MM.YYYY HH:mm:ss",
)

_LOG_EXPORTS = (SALES_LOG, ACTIVITIES)
_REPORT_FILE = "import_report.parquet"


class _ExportReport(NamedTuple):
    dataset: str
    office: str
    date_format: str
    is_tied: bool
    records: int
    unreadable_dates: int


@dataclass(frozen=True)
class ImportedLogs:
    """The tables written by ``import_office_logs``.

    Attributes:
        sales_log: All columns of the call exports, plus each record's ``office``, its export's
            ``date_format``, the raw ``date_text`` and the ``call_day`` partition column.
            ``src_order`` is the record's position in its export, unless the export supplies it.
        activities: The equivalent table for the activity exports, unpartitioned.
        report: One row per ``dataset`` and ``office``, with the inferred ``date_format``, whether
            formats tied (``is_tied``), and the counts of ``records`` and ``unreadable_dates``.
    """

    sales_log: DataFrame
    activities: DataFrame
    report: DataFrame

    @classmethod
    def stored_in(cls, spark: SparkSession, folder: str) -> ImportedLogs:
        """Read the output of the last successful run."""
        folder = resolve_read_path(spark, folder)
        return cls(
            *read_tables(spark, folder, *_LOG_EXPORTS),
            spark.read.parquet(f"{folder}/{_REPORT_FILE}"),
        )

    def events(self) -> DataFrame:
        """Union both logs into one event table with common identifier and timestamp columns."""

        def select_events(
            df: DataFrame, export: ExportSchema, id_col: str, extra_cols: dict
        ) -> DataFrame:
            return with_optional_columns(
                df, {"account_id": "bigint", **extra_cols}
            ).select(
                lit(export.name).alias("dataset"),
                "office",
                "date_format",
                col(id_col).alias("record_id"),
                "account_id",
                col(export.dated_by).alias("event_time"),
                *extra_cols,
            )

        calls = select_events(
            self.sales_log, SALES_LOG, "src_order", {"revenue": MONEY}
        )
        activities = select_events(
            self.activities, ACTIVITIES, "activity_id", {"subject": "string"}
        )
        return _union_tables([calls, activities], ["record_id", "account_id"])


def import_office_logs(
    spark: SparkSession,
    exports_folder: str,
    output_folder: str,
    candidates: Sequence[str] = OFFICE_FORMATS,
    csv: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> ImportedLogs:
    """Overwrite the stored logs with the offices' exports, or change nothing if any is invalid.

    All records are written, including duplicates. Dates that do not match their export's format
    become null. The output is a folder of Parquet exports that all other jobs can read.

    Args:
        spark: The Spark session.
        exports_folder: Contains one subfolder per office, each with ``sales_log.csv`` and
            ``activities.csv``, which may be files or folders of files.
        output_folder: Destination for both logs and the report, which are committed together.
        candidates: Candidate date formats; a tie selects the earlier one and logs a warning.
        csv: Other CSV read options, such as the encoding.

    Raises:
        FileNotFoundError: There are no office folders, or an office is missing an export.
        MissingColumnsError: An export lacks required columns.
        BrokenExportError: A file has an unclosed quote or undecodable bytes; the error names it.
    """
    offices = files.list_folders(spark, exports_folder)
    if not offices:
        raise FileNotFoundError(f"no office has delivered exports to {exports_folder}")
    expected_prefixes = (*(export.name for export in _LOG_EXPORTS), _REPORT_FILE)
    with short_lived_folders(spark), staged(
        spark, output_folder, expected_prefixes
    ) as staging_path:
        read_office = partial(_read_office, spark, exports_folder, candidates, csv)
        results_by_export = [
            [read_office(export, office) for office in offices]
            for export in _LOG_EXPORTS
        ]
        calls, activities = (
            _union_tables([df for df, _ in results], ID_COLUMNS)
            for results in results_by_export
        )
        write_by_day(calls, table_path(staging_path, SALES_LOG))
        activities.write.parquet(table_path(staging_path, ACTIVITIES))
        reports = [
            report._asdict() for results in results_by_export for _, report in results
        ]
        spark.createDataFrame(pa.Table.from_pylist(reports)).write.parquet(
            f"{staging_path}/{_REPORT_FILE}"
        )
    return ImportedLogs.stored_in(spark, output_folder)


def _read_office(
    spark: SparkSession,
    exports_folder: str,
    candidates: Sequence[str],
    csv: CsvOptions,
    export: ExportSchema,
    office: str,
) -> tuple[DataFrame, _ExportReport]:
    path = find_export(spark, f"{exports_folder}/{office}", export)
    raw_df = read_export(spark, path, export, csv, raw_dates=True)
    (inference,) = infer_date_formats(raw_df, [export.dated_by], candidates)
    report = _ExportReport(
        export.name,
        office,
        inference.winner,
        inference.is_tied,
        inference.rows,
        inference.misfits,
    )
    message = "%s of office %s: %d records, dated as %s but for %d unreadable dates"
    log.info(
        message,
        export.name,
        office,
        inference.rows,
        inference.winner,
        inference.misfits,
    )

    date_text = col(export.dated_by).cast("string")
    timestamp = parse_declared_format(date_text, inference.winner).cast("timestamp_ntz")
    metadata_cols = {
        "office": lit(office),
        "date_format": lit(inference.winner),
        "date_text": date_text,
    }
    renamed_df = raw_df.withColumnsRenamed(
        {name: f"export_{name}" for name in (*metadata_cols, CALL_DAY)}
    )
    return renamed_df.withColumns({export.dated_by: timestamp, **metadata_cols}), report


def _union_tables(tables: Sequence[DataFrame], id_cols: Sequence[str]) -> DataFrame:
    """Union tables by name, allowing missing columns.

    An id column that is a string in any table is cast to string in all of them.
    """
    string_id_cols = {
        name for df in tables for name, dtype in df.dtypes if dtype == "string"
    } & set(id_cols)
    aligned_dfs = (
        df.withColumns(
            {
                name: col(name).cast("string")
                for name in string_id_cols & set(df.columns)
            }
        )
        for df in tables
    )
    return reduce(lambda acc, df: acc.unionByName(df, True), aligned_dfs)
