"""Tests for CSV upload parsing against Python's csv module. The malformed files are synthetic."""

import csv
import io
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dialwright.functions.csv_text import NULL_VALUES
from dialwright.jobs.uploads import ingest_prospect_files
from dialwright.plans.uploads import (
    LARGE_FILE_BYTES,
    validate_files,
    parse_uploaded_prospects,
    build_validation_report,
)
from dialwright.queries import call_sheets_sql, common_sql, leads_sql, uploads
from dialwright.sources.schemas import LEADS, PROSPECT_FILES, PROSPECTS
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import create_export_df, count_scans, values, write_export

REQUIRED_COLUMNS = [name.title() for name in PROSPECTS.required]
HEADER = ",".join(REQUIRED_COLUMNS)
NUMERIC_COLUMNS = [
    *[
        "total_interactions",
        "company_size",
        "revenue_potential",
        "historical_conversion_rate",
    ],
    *["calls", "emails", "meetings"],
]


def parse(text):
    """Parse CSV text and return its status, missing columns, header and records."""
    # Python's csv module ends a record at a lone carriage return, but uploads treat it as data,
    # so replace it with a placeholder while parsing.
    masked_text = re.sub("\r(?!\n)", "\ue000", text.removeprefix("\ufeff"))
    try:
        rows = [
            row
            for row in csv.reader(io.StringIO(masked_text, newline=""), strict=True)
            if row
        ]
    except csv.Error:
        return "malformed", None, None, None
    if not rows:
        return "empty", None, None, None
    header, *records = (
        [field.replace("\ue000", "\r") for field in row] for row in rows
    )
    if any(len(record) > len(header) for record in records):
        return "malformed", None, None, None
    missing = ",".join(name for name in REQUIRED_COLUMNS if name not in header)
    return "missing_columns" if missing else "ok", missing or None, header, records


def parse_csv_records(parsed_files):
    """Yield the records of all parseable files, defaulting missing numeric columns to 0."""
    for file_id, (status, _, header, records) in parsed_files.items():
        for record_no, record in enumerate(records or [], 1):
            padded = [
                None if field in NULL_VALUES else field for field in record + [""] * 20
            ]
            known_columns = [name for name in LEADS.columns if name.title() in header]
            row = {name: padded[header.index(name.title())] for name in known_columns}
            name = row.get("prospect_name", row.get("account_name", "Unknown"))
            fields = {
                n: row.get(n, "0" if n in NUMERIC_COLUMNS else None)
                for n in LEADS.columns
            }
            yield dict(
                fields,
                file_id=file_id,
                record_no=record_no,
                status=status,
                lead_name=name,
            )


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


@pytest.fixture
def files(data_dir):
    rows = pq.read_table(f"{data_dir}/prospect_files.parquet").to_pylist()
    return {row["file_id"]: parse(row["csv_text"]) for row in rows}


def test_validation_report_matches_reference_parser(spark, data_dir, files):
    report_df = uploads.prospect_file_validation(spark, data_dir)
    assert values(report_df, "file_id", "status", "missing_columns", "records") == [
        (file_id, status, missing, header and len(records))
        for file_id, (status, missing, header, records) in sorted(files.items())
    ]


def test_ingest_call_sheet_and_ranking_match_reference_sql(spark, data_dir, files):
    connection = connect_duckdb(data_dir)
    connection.register("records", pa.Table.from_pylist(list(parse_csv_records(files))))
    numeric_casts = ", ".join(
        f"{common_sql.parse_double(name)} AS {name}" for name in NUMERIC_COLUMNS
    )
    typed_sql = f"""
        SELECT * REPLACE (record_no::INTEGER AS record_no, {numeric_casts},
            {common_sql.timestamp("last_contact")} AS last_contact)
        FROM records"""
    accepted_sql = common_sql.fill_missing_numbers(f"{typed_sql} WHERE status = 'ok'")
    keys = "file_id, record_no"
    columns = ", ".join(list(PROSPECTS.columns)[1:])
    scored_sql = common_sql.score_leads(typed_sql, leads_sql.CHANNELS_USED)
    expected = {
        uploads.prospect_file_ingest: f"SELECT {keys}, {columns} FROM ({accepted_sql})",
        uploads.call_sheet_from_files: call_sheets_sql.call_sheet(accepted_sql, keys),
        uploads.ranked_leads_from_files: (
            f"SELECT {keys}, lead_name, {leads_sql.RANKING_COLUMNS} FROM ({scored_sql})"
        ),
    }
    for query, sql in expected.items():
        assert_matches_sql(query(spark, data_dir), sql, connection)


def build_upload_rows(texts):
    return [
        {"file_id": n, "file_name": f"{n}.csv", "csv_text": text} for n, text in texts
    ]


def test_validation_handles_csv_edge_cases(spark):
    expected = {
        "\ufeff\n\r\n": ("empty", None),
        HEADER: ("ok", 0),
        f'{HEADER}\n5" pipe,"a ""b"""\n \n""\n,\nlone\rreturn': ("ok", 5),
        f'{HEADER}\n"closed"then': ("malformed", None),
        f'{HEADER}\n"open""': ("malformed", None),
        f"{HEADER}\n,,,,,": ("malformed", None),
        '"Prospect_Name': ("malformed", None),
        f" {HEADER}\nx": ("missing_columns", 1),
    }
    uploads_df = create_export_df(
        spark, PROSPECT_FILES, build_upload_rows(enumerate(expected))
    )
    report = values(
        build_validation_report(validate_files(uploads_df)),
        "file_id",
        "status",
        "records",
    )
    assert [row[1:] for row in report] == [*expected.values()]


def test_large_files_and_fields_are_not_truncated(spark):
    name = 'a "long"\r\nname, ' * 60_000
    text = f'{HEADER}\n"{name.replace('"', '""')}"\n' + "x,y\n" * 30_000
    assert len(text) > LARGE_FILE_BYTES
    uploads_df = create_export_df(
        spark, PROSPECT_FILES, build_upload_rows([(1, text), (2, f"{HEADER}\nz")])
    )
    prospects_df = parse_uploaded_prospects(validate_files(uploads_df))
    assert values(prospects_df, "prospect_name") == [name, *["x"] * 30_000, "z"]


def test_reingesting_file_replaces_its_rows(spark, tmp_path):
    def run_ingest(texts):
        path = write_export(tmp_path, PROSPECT_FILES, build_upload_rows(texts.items()))
        result = ingest_prospect_files(spark, path, f"{tmp_path}/out")
        return values(result.prospects, "prospect_name"), values(
            result.quarantine, "file_id", "status"
        )

    initial_files = {1: f"{HEADER}\na\nb", 2: f"{HEADER}\nc", 3: "", 4: f"{HEADER}\nd"}
    assert run_ingest(initial_files) == (["a", "b", "c", "d"], [(3, "empty")])
    updated_files = {1: f"{HEADER}\ne", 2: '"', 3: f"{HEADER}\nf\ng"}
    assert (
        run_ingest(updated_files)
        == run_ingest(updated_files)
        == (["d", "e", "f", "g"], [(2, "malformed")])
    )


@pytest.mark.parametrize(
    "query",
    [
        uploads.prospect_file_ingest,
        uploads.call_sheet_from_files,
        uploads.ranked_leads_from_files,
    ],
    ids=lambda query: query.__name__,
)
def test_each_upload_is_read_and_split_once(spark, awkward_dir, plans_run, query):
    query(spark, awkward_dir)
    plans = plans_run()
    assert (
        count_scans(plans, "csv_text") - count_scans(plans, "csv_text", "status") == 1
    )
