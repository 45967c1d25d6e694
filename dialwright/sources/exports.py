"""Readers for CRM exports stored as Parquet or as CSV with a header row."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dialwright.functions.csv_text import normalize_decimal_separator
from dialwright.functions.date_formats import normalize_date_text, date_range_prefilter
from dialwright.functions.dates import is_date_text
from dialwright.functions.lookups import column
from dialwright.functions.numbers import MONEY, finite, parse_number_text
from dialwright.operators.cleaning import resolve_date_formats
from dialwright.sources import csv_files, csv_layouts, files
from dialwright.sources.csv_dialects import Dialect
from dialwright.sources.file_order import (
    POSITION_COLUMN,
    number_in_file_order,
    with_split_metadata,
)
from dialwright.sources.schemas import (
    DATE_STRING_COLUMNS,
    NUMERIC_STRING_COLUMNS,
    ID_COLUMNS,
    SALES_LOG,
    ExportSchema,
)
from dialwright.sources.sinks import empty_table, is_stored_csv, read_stored_csv
from dialwright.sources.staging import resolve_read_path

log = logging.getLogger(__name__)

# IDs with a leading zero are treated as strings. Spreadsheets append ".0" to numeric IDs.
_NUMERIC_ID_PATTERN = r"\A *(?:0|-?[1-9]\d{0,17})(?:\.0+)? *\z"


class MissingColumnsError(ValueError):
    """Raised when an export is missing required columns."""


@dataclass(frozen=True)
class CsvOptions:
    """Read options that cannot be inferred from the export itself.

    Attributes:
        text_ids: Keep and sort CSV record IDs as strings, even if all of them are integers.
        multi_line: Set to False if no CSV field has a line break, to skip the detection pass.
        date_formats: Additional accepted date formats, such as ``MM/DD/YYYY HH:mm``. These also
            apply to date strings in Parquet.
        guess_dates_from: Candidate date formats. Each date column also accepts the candidate that
            matches the most values. Inference costs one pass over the export.
        encoding: The CSV encoding, such as ``cp1252`` or ``shift_jis``. Defaults to UTF-8, or to
            UTF-16 if indicated by a byte order mark (BOM). With mixed layouts, a BOM overrides it.
        decimal_comma: Whether CSV numbers use a decimal comma, as in ``1.234,50``.
        mixed_layouts: Allow the CSV files in a directory to differ in columns, column order,
            delimiter and BOM. Every file must have the required columns; other missing columns
            are filled with null. Detecting the layouts costs one pass over the export.
        discover_dates: Also accept every format that ``operators.date_discovery`` detects in a date
            column. Declared formats take precedence. This also costs one pass.
    """

    text_ids: bool = False
    multi_line: bool = True
    date_formats: Sequence[str] = ()
    guess_dates_from: Sequence[str] = ()
    encoding: str | None = None
    decimal_comma: bool = False
    mixed_layouts: bool = False
    discover_dates: bool = False


DEFAULT_CSV_OPTIONS = CsvOptions()


def table_path(directory: str, export: ExportSchema) -> str:
    """Return the path of an export in a directory of Parquet exports."""
    return f"{directory}/{export.name}.parquet"


def find_export(spark: SparkSession, directory: str, export: ExportSchema) -> str:
    """Locate an export in a directory, as ``NAME.parquet``, ``NAME.csv`` or ``NAME.csv.gz``."""
    paths = [
        f"{directory}/{export.name}.{extension}"
        for extension in ("parquet", "csv", "csv.gz")
    ]
    return next((path for path in paths if files.exists(spark, path)), paths[0])


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a directory of CSV files."""
    basename = path.rstrip("/").rpartition("/")[2]
    return ".csv" in basename.lower() or files.glob_exists(spark, f"{path}/*.csv*")


def read_table(spark: SparkSession, directory: str, export: ExportSchema) -> DataFrame:
    """Read one export from a directory of Parquet exports."""
    return read_export(spark, table_path(directory, export), export)


def read_tables(
    spark: SparkSession, directory: str, *exports: ExportSchema
) -> list[DataFrame]:
    """Read several exports from a directory of Parquet exports, in the order given."""
    return [read_table(spark, directory, export) for export in exports]


def read_export(
    spark: SparkSession,
    path: str,
    export: ExportSchema,
    options: CsvOptions = DEFAULT_CSV_OPTIONS,
    *,
    order_matters: bool = True,
    days: Sequence[date] = (),
    raw_dates: bool = False,
) -> DataFrame:
    """Read an export from a file or directory and validate its columns.

    Known columns are matched case-insensitively, so ``Account_ID`` becomes ``account_id``. NaN and
    infinity become null. For CSV, the delimiter and line terminator are detected from the header,
    ID columns remain strings unless all values are integers, and counts of unparseable date, money
    and double values are logged as warnings. A missing ``src_order`` is assigned in file order.

    Args:
        spark: The Spark session.
        path: The path to Parquet data, or to CSV data with a header row.
        export: The expected export schema.
        options: Read options that cannot be inferred from the export itself.
        order_matters: Set to False to skip row numbering, such as in a job that only aggregates.
        days: The first and last day of the caller's date filter on a log. Date normalization blocks
            pushdown of that filter, so a prefilter on the raw strings is pushed down instead.
        raw_dates: Leave date strings unchanged, for callers that do their own validation.

    Raises:
        FileNotFoundError: The path does not exist.
        MissingColumnsError: Required columns are missing. The message lists all of them.
        MalformedExportError: A CSV file cannot be fully parsed. The message names the file.
    """
    path = _resolve_path(spark, path, export)
    needs_order = order_matters and "src_order" in export.columns
    date_cols = () if raw_dates else DATE_STRING_COLUMNS
    is_stored = is_stored_csv(spark, path)
    if is_csv(spark, path) and not is_stored:
        return _read_csv(spark, path, export, options, needs_order, date_cols)

    raw_df = read_stored_csv(spark, path) if is_stored else spark.read.parquet(path)
    df = normalize_column_names(raw_df, export)
    require_columns(df, export.required, export.name)
    if needs_order and "src_order" not in df.columns:
        df = number_in_file_order(with_split_metadata(df)).select(
            _src_order_column(), *map(column, df.columns)
        )
    formats_by_col = _resolve_date_formats(df, date_cols, options)
    if days and formats_by_col.get(export.dated_by):
        df = df.filter(
            date_range_prefilter(
                col(export.dated_by), formats_by_col[export.dated_by], *days
            )
        )
    return _with_declared_dates(nullify_non_finite(df), formats_by_col)


def read_sales_log(
    spark: SparkSession,
    source: str | DataFrame,
    options: CsvOptions,
    days: Sequence[date] = (),
) -> DataFrame:
    """Read the sales log without row numbering. A DataFrame ``source`` is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    return read_export(
        spark, source, SALES_LOG, options, order_matters=False, days=days
    )


def read_export_files(
    spark: SparkSession, path: str, export: ExportSchema, paths: Sequence[str]
) -> DataFrame:
    """Read selected files under ``path``, validated as in ``read_export`` but not numbered."""
    if not paths:
        return empty_table(spark, export.schema)
    if is_csv(spark, path):
        return _read_csv(
            spark, list(paths), export, DEFAULT_CSV_OPTIONS, False, DATE_STRING_COLUMNS
        )
    reader_options = {} if files.is_file(spark, path) else {"basePath": path}
    df = normalize_column_names(
        spark.read.options(**reader_options).parquet(*paths), export
    )
    require_columns(df, export.required, export.name)
    return nullify_non_finite(df)


def read_export_permissive(
    spark: SparkSession,
    path: str,
    export: ExportSchema,
    options: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV export like ``read_export``, returning valid rows and rejects separately."""
    layouts, column_names = _open_csv(
        spark, _resolve_path(spark, path, export), export, options
    )
    numbered = "src_order" in export.columns and "src_order" not in column_names
    results = [
        source.screened(layout_cols, numbered=numbered)
        for source, layout_cols in layouts
    ]
    records_df = csv_layouts.union_layouts(
        [valid_df for valid_df, _ in results], numbered=numbered
    )
    rejects_df = reduce(DataFrame.union, (malformed_df for _, malformed_df in results))
    return (
        _apply_schema(
            records_df, column_names, export, options, numbered, DATE_STRING_COLUMNS
        ),
        rejects_df,
    )


def require_columns(df: DataFrame, required: Sequence[str], label: str) -> None:
    """Raise ``MissingColumnsError`` listing all missing columns if any required ones are absent."""
    _require_names(df.columns, required, label)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    finite_exprs = {
        name: finite(column(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(finite_exprs) if finite_exprs else df


def normalize_column_names(df: DataFrame, export: ExportSchema) -> DataFrame:
    """Rename known columns and their aliases to the schema's canonical names, ignoring case."""
    column_names = _normalize_header(df.columns, export)
    return df if column_names == df.columns else df.toDF(*column_names)


def _require_names(present: Sequence[str], required: Sequence[str], label: str) -> None:
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{label} lacks required columns: {', '.join(missing)}"
        )


def _resolve_path(spark: SparkSession, path: str, export: ExportSchema) -> str:
    path = resolve_read_path(spark, path)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"the {export.name} export is missing: {path}")
    return path


def _normalize_header(header: Sequence[str], export: ExportSchema) -> list[str]:
    """Return canonical column names, suffixing blanks and later duplicates with their index."""
    lowercase = [name.lower() for name in header]
    canonical_names = {name: name for name in export.columns}
    canonical_names.update(
        {alias: name for alias, name in export.aliases.items() if name not in lowercase}
    )
    return [
        (
            canonical_names.get(lowercase[i], name)
            if name and lowercase[i] not in lowercase[:i]
            else f"{name}_{i}"
        )
        for i, name in enumerate(header)
    ]


def _src_order_column() -> Column:
    return col(POSITION_COLUMN).alias("src_order")


def _resolve_date_formats(
    df: DataFrame, date_cols: Sequence[str], options: CsvOptions
) -> dict[str, Sequence[str]]:
    column_names = [name for name in df.columns if name.lower() in date_cols]
    configured_formats = options.date_formats, options.guess_dates_from
    return resolve_date_formats(
        df, column_names, *configured_formats, discover=options.discover_dates
    )


def _with_declared_dates(
    df: DataFrame, formats_by_col: Mapping[str, Sequence[str]]
) -> DataFrame:
    date_exprs = {
        name: normalize_date_text(col(name), formats)
        for name, formats in formats_by_col.items()
        if formats
    }
    return df.withColumns(date_exprs) if date_exprs else df


def _open_csv(
    spark: SparkSession,
    path: str | list[str],
    export: ExportSchema,
    options: CsvOptions,
) -> tuple[list[tuple[csv_files.CsvFiles, list[str]]], list[str]]:
    """Return each layout's files and column names, and the union of all column names."""
    groups = (
        csv_layouts.group_files_by_layout(spark, path) if options.mixed_layouts else []
    )
    layouts = []
    canonical_names = {}
    known_columns = {*export.columns, *export.aliases}
    for group in groups or [path]:
        dialect = Dialect.of_files(
            spark, group, known_columns, options.encoding, mark_decides=bool(groups)
        )
        source = csv_files.CsvFiles.at(spark, group, dialect)
        column_names = _normalize_header(source.header, export)
        layouts.append(
            (
                source,
                [
                    canonical_names.setdefault(name.lower(), name)
                    for name in column_names
                ],
            )
        )

    # Explicit src_order values in some files cannot be mixed with generated positions in others.
    has_src_order = "src_order" in export.columns and "src_order" in canonical_names
    required = [*export.required, *["src_order"] * has_src_order]
    labels = [group[0] for group in groups] or [export.name]
    for (_, column_names), label in zip(layouts, labels, strict=True):
        _require_names(column_names, required, label)
    return layouts, list(canonical_names.values())


def _read_csv(
    spark: SparkSession,
    path: str | list[str],
    export: ExportSchema,
    options: CsvOptions,
    needs_order: bool,
    date_cols: Sequence[str],
) -> DataFrame:
    layouts, column_names = _open_csv(spark, path, export, options)
    numbered = needs_order and "src_order" not in column_names
    layout_dfs = [
        source.records(layout_cols, multi_line=options.multi_line, numbered=numbered)
        for source, layout_cols in layouts
    ]
    records_df = csv_layouts.union_layouts(layout_dfs, numbered=numbered)
    return _apply_schema(records_df, column_names, export, options, numbered, date_cols)


def _apply_schema(
    records_df: DataFrame,
    column_names: Sequence[str],
    export: ExportSchema,
    options: CsvOptions,
    numbered: bool,
    date_cols: Sequence[str],
) -> DataFrame:
    dtypes = {name: export.columns.get(name, "string") for name in column_names}
    double_cols = [name for name in column_names if dtypes[name] == "double"]
    money_cols = [name for name in column_names if dtypes[name] == MONEY]
    if options.decimal_comma:
        numeric_cols = {
            *double_cols,
            *money_cols,
            *(name for name in column_names if name.lower() in NUMERIC_STRING_COLUMNS),
        }
        records_df = records_df.withColumns(
            {name: normalize_decimal_separator(col(name)) for name in numeric_cols}
        )
    formats_by_col = _resolve_date_formats(records_df, date_cols, options)

    id_cols = [
        name for name in column_names if name in ID_COLUMNS and name in export.columns
    ]
    parse_checks = {
        **{name: col(name).rlike(_NUMERIC_ID_PATTERN) for name in id_cols},
        **{name: is_date_text(col(name)) for name in formats_by_col},
        **{name: col(name).try_cast(MONEY).isNotNull() for name in money_cols},
        **{name: parse_number_text(col(name)).isNotNull() for name in double_cols},
    }
    df, counts = csv_files.validate_records(
        _with_declared_dates(records_df, formats_by_col),
        [
            col(name).isNotNull() & ~is_parseable
            for name, is_parseable in parse_checks.items()
        ],
    )
    unparseable_counts = dict(zip(parse_checks, counts, strict=True))
    for name, count in unparseable_counts.items():
        if count and name not in id_cols:
            log.warning(
                "%s.%s: %d unreadable values count as missing", export.name, name, count
            )

    def cast_column(name: str) -> Column:
        text = column(name)
        if name in id_cols:
            numeric_id = text.try_cast("decimal(18,0)").cast("bigint")
            return text if options.text_ids or unparseable_counts[name] else numeric_id
        return (
            parse_number_text(text)
            if dtypes[name] == "double"
            else text.try_cast(dtypes[name])
        )

    typed_cols = [cast_column(name).alias(name) for name in column_names]
    return (
        df.select(_src_order_column(), *typed_cols)
        if numbered
        else df.select(*typed_cols)
    )
