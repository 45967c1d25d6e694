"""Validate and parse branch office prospect uploads: one CSV file per row, with its own header.

Files are validated and parsed independently, so a malformed file only affects its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat_ws,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from dialwright.functions import csv_text
from dialwright.functions.generators import evaluate_once
from dialwright.plans.leads import NAME_COLUMNS, UNKNOWN_NAME
from dialwright.plans.master import CHANNELS
from dialwright.plans.scores import NUMERIC_INPUTS, clean_prospects
from dialwright.sources.schemas import PROSPECTS

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_COLUMNS = "missing_columns"
READABLE_STATUSES = (OK, MISSING_COLUMNS)

UPLOAD_ORDER = ("file_id", "record_no")
LARGE_FILE_BYTES = 1024 * 1024


def validate_files(uploads: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``missing_columns``, ``header`` and ``records``.

    ``csv_text`` is retained only for files that a job may reject.
    """
    body, header = col("body"), col("header")
    required_headers = map(_to_header_name, PROSPECTS.required)
    missing_headers = (
        when(~array_contains(header, name), name) for name in required_headers
    )
    missing_columns = concat_ws(",", *missing_headers)
    status = (
        when(size("records") == 0, EMPTY)
        .when(try_element_at("records", lit(-1)) == "", MALFORMED)
        .when(missing_columns != "", MISSING_COLUMNS)
        .otherwise(OK)
    )
    return (
        _repartition_for_parallelism(uploads)
        .withColumn("body", csv_text.strip_preamble(col("csv_text")))
        .withColumn("header", csv_text.split_fields(csv_text.first_record(body)))
        .withColumn("records", csv_text.records(body, size(header)))
        .withColumn("status", evaluate_once(status))
        .withColumn(
            "missing_columns", when(col("status") == MISSING_COLUMNS, missing_columns)
        )
        .withColumn("is_large", octet_length("csv_text") > LARGE_FILE_BYTES)
        .withColumn("csv_text", when(col("status") != OK, col("csv_text")))
        .drop("body")
    )


def build_validation_report(validated_files: DataFrame) -> DataFrame:
    """Return each file's validation status and, if it is readable, its record count."""
    record_count = size("records") - 1
    return validated_files.select(
        "file_id",
        "file_name",
        "status",
        "missing_columns",
        when(col("status").isin(*READABLE_STATUSES), record_count)
        .cast("bigint")
        .alias("records"),
    )


def get_rejected_files(
    validated_files: DataFrame, accepted_statuses: tuple[str, ...] = (OK,)
) -> DataFrame:
    """Return the rejected files with their full text and rejection reason, for quarantine."""
    rejected = validated_files.filter(~col("status").isin(*accepted_statuses))
    return rejected.select(
        "file_id", "file_name", "status", "missing_columns", "csv_text"
    )


def parse_uploaded_prospects(validated_files: DataFrame) -> DataFrame:
    """Parse the records of all accepted files into one typed prospect table."""
    column_names = [name for name in PROSPECTS.columns if name != "src_order"]
    records = _parse_records(validated_files.filter(col("status") == OK), column_names)
    return clean_prospects(records.select(*UPLOAD_ORDER, *column_names))


def parse_uploaded_leads(validated_files: DataFrame) -> DataFrame:
    """Parse the records of all readable files into string columns for the lead model.

    The model distinguishes a numeric column missing from the file (0) from a blank value (null).
    """
    numeric_columns = (*NUMERIC_INPUTS, *CHANNELS)
    text_columns = (
        "rep_name",
        "territory",
        "campaign_type",
        "last_contact",
        "phone",
        "email",
    )
    readable_files = validated_files.filter(col("status").isin(*READABLE_STATUSES))
    records = _parse_records(
        readable_files, [*NAME_COLUMNS, *text_columns, *numeric_columns]
    )

    lead_name = lit(UNKNOWN_NAME)
    for name in reversed(NAME_COLUMNS):
        lead_name = when(_has_column(name), col(name)).otherwise(lead_name)
    return records.select(
        *UPLOAD_ORDER,
        lead_name.alias("lead_name"),
        *text_columns,
        *(
            when(_has_column(name), col(name)).otherwise("0").alias(name)
            for name in numeric_columns
        ),
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _repartition_for_parallelism(uploads: DataFrame) -> DataFrame:
    """Repartition a table with few Parquet files, since parsing costs far more than reading."""
    parallelism = _get_default_parallelism(uploads)
    return (
        uploads
        if len(uploads.inputFiles()) >= parallelism
        else uploads.repartition(parallelism, "file_id")
    )


def _to_header_name(name: str) -> str:
    """Convert a column name to its upload header, e.g. ``rep_name`` to ``Rep_Name``."""
    return name.title()


def _has_column(name: str) -> Column:
    return col("places")[name] >= 0


def _parse_records(files: DataFrame, column_names: list[str]) -> DataFrame:
    """Return one row per record, with the given columns as text and header indexes in ``places``.

    Finding record boundaries requires a sequential scan of each file. Records from large files are
    then repartitioned so that the remaining work does not run in a single task.
    """
    header_indexes = (
        (array_position("header", _to_header_name(name)) - 1).cast("int").alias(name)
        for name in column_names
    )
    records = (
        files.withColumn("places", struct(*header_indexes))
        .select("*", posexplode("records").alias("record_no", "record"))
        .filter(col("record_no") > 0)
        .select(*UPLOAD_ORDER, "places", "is_large", "record")
    )
    rebalanced = records.filter(~col("is_large")).unionByName(
        records.filter("is_large").repartition(
            _get_default_parallelism(files), *UPLOAD_ORDER
        )
    )

    def to_named_struct(values: Column) -> Column:
        return struct(
            *(get(values, col("places")[name]).alias(name) for name in column_names)
        )

    # Using a generator splits each record only once and keeps the downstream generated code
    # small enough for the JVM to compile.
    values = transform(csv_text.split_fields(col("record")), csv_text.null_if_null_word)
    return rebalanced.select(
        *UPLOAD_ORDER, "places", inline(transform(array(values), to_named_struct))
    )
