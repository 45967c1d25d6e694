"""Tests for mixed-layout CSV directories against Python's csv module. All test data is synthetic."""

import csv
import io
import random

import pytest

from dialwright.cli import main
from dialwright.jobs.screening import validate_export
from dialwright.sources import csv_layouts
from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.exports import CsvOptions, MissingColumnsError, read_export
from dialwright.sources.schemas import ACCOUNTS

MIXED_LAYOUT_OPTIONS = CsvOptions(mixed_layouts=True)
HEADER = "Account_ID,Account_Name,Territory\n"
LAYOUTS = [
    (["Account_ID", "Account_Name", "Territory"], ",", "cp1252"),
    (["Tel. No", "TERRITORY", "Notes", "account_name", "Account_ID"], ";", "cp1252"),
    (["Account_ID", "Territory", "Account_Name", "tel. no"], "\t", "utf-16"),
]


def write(directory, **contents):
    for name, text in contents.items():
        (directory / f"{name}.csv").write_text(text)


def collect_in_source_order(df):
    return [tuple(row) for row in df.orderBy("src_order").collect()]


def test_unions_interleaved_layouts_by_name_with_consecutive_src_order(
    spark, tmp_path, split_bytes
):
    split_bytes(401)
    rng, records = random.Random(1), []
    for file_index, n_rows in enumerate([30, 40, 25, 0, 1, 35, 20]):
        header, delimiter, encoding = LAYOUTS[file_index % len(LAYOUTS)]
        characters = 'xé,;"' + "\n" * (delimiter == ";")
        rows = [
            ["".join(rng.choices(characters, k=5)) for _ in header]
            for _ in range(n_rows)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerows([[], header, *rows])
        (tmp_path / f"{file_index} [100%]+{{a}}.csv").write_bytes(
            buffer.getvalue().encode(encoding)
        )
        records += [dict(zip(map(str.lower, header), row, strict=True)) for row in rows]
    write(tmp_path, blank=" \n\n")

    options = CsvOptions(mixed_layouts=True, encoding="cp1252")
    result_df = read_export(spark, str(tmp_path), ACCOUNTS, options)
    columns = ["account_id", "account_name", "territory", "Tel. No", "notes"]
    assert result_df.columns == ["src_order", *columns]
    assert collect_in_source_order(result_df) == [
        (row_number, *(record.get(name.lower()) for name in columns))
        for row_number, record in enumerate(records, 1)
    ]


def test_one_string_id_widens_ids_to_string_across_layouts(spark, tmp_path):
    write(
        tmp_path, a=f"{HEADER}1,a,N\n", b="Territory;Account_Name;Account_ID\nS;b;007\n"
    )
    result_df = read_export(spark, str(tmp_path), ACCOUNTS, MIXED_LAYOUT_OPTIONS)
    assert collect_in_source_order(result_df) == [
        (1, "1", "a", "N"),
        (2, "007", "b", "S"),
    ]


@pytest.mark.parametrize(
    ("other", "complaint"),
    [
        (
            "Account_ID,Account_Name\n2,b\n",
            "other.csv lacks required columns: territory",
        ),
        ("2,b,S\n", "other.csv lacks required columns: account_id"),
        (f"src_order,{HEADER}7,2,b,S\n", "usual.csv lacks required columns: src_order"),
    ],
)
def test_missing_required_columns_raise_with_file_name(
    spark, tmp_path, other, complaint
):
    write(tmp_path, usual=f"{HEADER}1,a,N\n", other=other)
    with pytest.raises(MissingColumnsError, match=complaint):
        read_export(spark, str(tmp_path), ACCOUNTS, MIXED_LAYOUT_OPTIONS)


def test_rejects_too_many_layouts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_layouts, "MAX_LAYOUTS", 1)
    write(tmp_path, a=HEADER, b=HEADER, c="1,a,N\n")
    with pytest.raises(MalformedExportError, match="2 layouts; has .*c.csv a header"):
        read_export(spark, str(tmp_path), ACCOUNTS, MIXED_LAYOUT_OPTIONS)


def test_validates_each_record_against_its_file_header(spark, tmp_path_factory):
    input_dir, output_dir = (
        tmp_path_factory.mktemp(name) for name in ("export", "screened")
    )
    write(
        input_dir,
        a=f"{HEADER}1,a,N,x\n2,b,N\n",
        b=f"Notes,{HEADER}x,3,c,S\n",
        c=f"{HEADER}4,d,W\n",
    )
    result = validate_export(
        spark, str(input_dir), ACCOUNTS, str(output_dir), MIXED_LAYOUT_OPTIONS, 0.5
    )
    assert [row[:2] for row in collect_in_source_order(result.rows)] == [
        (1, 2),
        (2, 3),
        (3, 4),
    ]
    assert [(row.line, row.reason) for row in result.rejects.collect()] == [
        (2, "surplus_fields")
    ]


def test_commissions_include_sales_before_and_after_layout_change(spark, tmp_path):
    (log_dir := tmp_path / "log").mkdir()
    write(
        log_dir,
        old="Date,Rep_Name,Territory,Revenue_Type,Revenue\n2026-02-01,Ann,N,Retention,100\n",
        new="Revenue|Call_Date|Rep_Name|Territory|Revenue_Type\n50|2026-02-09|Ann|N|Retention\n",
    )
    (plan_path := tmp_path / "plan.json").write_text("{}")
    path_args = [
        "--log",
        str(log_dir),
        "--plan",
        str(plan_path),
        "--output",
        f"{tmp_path}/pay",
    ]
    main(["commissions", *path_args, "--period", "2026-02", "--mixed-layouts"])
    assert spark.read.parquet(f"{tmp_path}/pay").first().retention_revenue == 150
