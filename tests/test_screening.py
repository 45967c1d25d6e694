"""Tests for quarantining malformed records. All records, valid or malformed, are synthetic."""

import pytest
from pyspark.sql.functions import substring_index

from dialwright.cli import main
from dialwright.jobs.screening import ValidatedExport, validate_export
from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.schemas import ACCOUNTS
from tests.tables import values

HEADER = b"Account_ID,Account_Name,Territory,Notes\n"

INPUT_FILES = {
    "a.csv": HEADER
    + b'1,5",N,"two\nlines"\n\n2,a,b,c,d\r\n3,Caf\xe9,N,\n4,"x\ny"z,N,\n5,e,N,\n',
    "b.csv": HEADER + b'6,f,S,\n7,g,S,"torn\n8,or,not\n',
    "c.csv": b"Id,Name\n9,h\n",
    "d.csv": HEADER,
}


def write_input_files(input_dir, contents_by_name):
    input_dir.mkdir()
    for name, content in contents_by_name.items():
        (input_dir / name).write_bytes(content)
    return str(input_dir)


@pytest.mark.usefixtures("either_size")
def test_keeps_valid_records_and_reports_rejects_by_file_and_line(
    spark, tmp_path, caplog
):
    path = write_input_files(tmp_path / "in", INPUT_FILES)
    result = validate_export(
        spark, path, ACCOUNTS, f"{tmp_path}/out", max_rejected_share=1
    )
    assert values(result.rows, *result.rows.columns) == [
        (1, 1, '5"', "N", "two\nlines"),
        (2, 5, "e", "N", None),
        (3, 6, "f", "S", None),
    ]
    rejects_df = result.rejects.withColumn("file", substring_index("file", "/", -1))
    assert values(rejects_df, *rejects_df.columns) == [
        ("a.csv", 5, 1, "surplus_fields", "2,a,b,c,d"),
        ("a.csv", 6, 1, "undecodable", "3,Caf�,N,"),
        ("a.csv", 7, 2, "broken_quote", '4,"x\ny"z,N,'),
        ("b.csv", 3, 1, "open_quote", '7,g,S,"torn'),
        ("b.csv", 4, 1, "open_quote", "8,or,not"),
        ("c.csv", 1, 1, "other_header", "Id,Name"),
        ("c.csv", 2, 1, "other_header", "9,h"),
    ]
    assert ("open_quote", 2, 3) in values(
        result.summary(), "reason", "records", "first_line"
    )
    assert "8 lines are rejected and 3 records kept" in caplog.text


def test_unbalanced_quote_exceeding_reject_threshold_leaves_output_unchanged(
    spark, tmp_path
):
    output_dir = f"{tmp_path}/out"
    records = b"1,a,N,\n" * 200
    below_threshold_dir = write_input_files(
        tmp_path / "good", {"a.csv": HEADER + records + b"2,b,N,,surplus\n"}
    )
    main(
        [
            "screen",
            "--kind",
            "accounts",
            "--export",
            below_threshold_dir,
            "--output",
            output_dir,
        ]
    )

    malformed_lines = b'3,"stray,N,\n' + records + b'4,"d",N,\n'
    above_threshold_dir = write_input_files(
        tmp_path / "bad", {"b.csv": HEADER + malformed_lines + records * 2}
    )
    with pytest.raises(
        MalformedExportError, match="202 lines are rejected.*b.csv.*broken_quote"
    ):
        validate_export(spark, above_threshold_dir, ACCOUNTS, output_dir)
    stored_export = ValidatedExport.stored_in(spark, output_dir, ACCOUNTS)
    assert (stored_export.rows.count(), stored_export.rejects.count()) == (200, 1)


def test_header_only_export_returns_empty_rows_and_rejects(spark, tmp_path):
    path = write_input_files(tmp_path / "in", {"a.csv": HEADER})
    result = validate_export(spark, path, ACCOUNTS, f"{tmp_path}/out")
    assert result.rows.isEmpty() and result.rejects.isEmpty()
