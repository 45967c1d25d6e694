"""Tests for the CSV dialects and encodings of spreadsheet exports. All test data is synthetic."""

import csv
import gzip
import io
import random
from decimal import Decimal

import pytest

from dialwright.sources.csv_dialects import Dialect
from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.exports import CsvOptions, read_export
from dialwright.sources.schemas import ACCOUNTS, LEADS, SALES_LOG

COLUMN_NAMES = ["Account_ID", "Account_Name", "Territory", "Notes"]
FIELD_CHARACTERS = [
    "a",
    " ",
    ",",
    ";",
    "\t",
    "|",
    '"',
    '"',
    "\n",
    "\r",
    "\r\n",
    "é",
    "上",
    "一",
    "😀",
]


def read(spark, path, export=ACCOUNTS, **options):
    df = read_export(spark, str(path), export, CsvOptions(**options))
    return [tuple(row)[1:] for row in df.orderBy("src_order").collect()]


def generate_random_csv(rng, delimiter, line_end):
    def generate_field():
        text = "".join(rng.choices(FIELD_CHARACTERS, k=rng.randrange(5)))
        must_quote = text.startswith('"') or {delimiter, "\r", "\n"} & set(text)
        return '"' + text.replace('"', '""') + '"' if must_quote else text

    records = [
        COLUMN_NAMES,
        *(
            [str(i), generate_field(), generate_field(), generate_field()]
            for i in range(200)
        ),
    ]
    return "".join(delimiter.join(record) + line_end for record in records)


@pytest.mark.parametrize(
    ("delimiter", "line_end", "encoding"),
    [
        (",", "\r", "utf-8"),
        (";", "\r\n", "utf-8"),
        ("\t", "\r\n", "utf-16-le"),
        ("|", "\r", "utf-16-be"),
    ],
)
def test_random_files_match_python_csv_reader(
    spark, tmp_path, split_bytes, delimiter, line_end, encoding
):
    # Use an odd split size so that some splits start in the middle of a character.
    split_bytes(701)
    rng, expected = random.Random(delimiter), []
    for name in "ab":
        text = generate_random_csv(rng, delimiter, line_end)
        (tmp_path / f"{name} 100%.csv").write_bytes(f"\ufeff{text}".encode(encoding))
        expected += list(
            csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        )[1:]
    assert read(spark, tmp_path) == [
        (int(account_id), *(field or None for field in fields))
        for account_id, *fields in expected
    ]


@pytest.mark.parametrize(
    ("head", "delimiter", "line_end"),
    [
        ("", ",", "\n"),
        ("notes", ",", "\n"),
        ("notes,a;b;c;d\r\n", ",", "\n"),
        ("Size, in all;Notes\r\r\n", ";", "\n"),
        ('\r\r"last\nvisit"\tnotes\r1\t2', "\t", "\r"),
        ('"last\rvisit"|notes\n', "|", "\n"),
    ],
)
def test_detects_dialect_from_header(head, delimiter, line_end):
    dialect = Dialect.of_head(head.encode(), ACCOUNTS.columns)
    assert (dialect.delimiter, dialect.line_end) == (delimiter, line_end)


def test_detects_gzip_file_dialect_and_keeps_tab_only_record(spark, tmp_path):
    text = "\t".join(COLUMN_NAMES) + "\r1\ta\tb\tc\r\t\t\t\r \r"
    (tmp_path / "accounts.csv.gz").write_bytes(gzip.compress(text.encode("utf-16")))
    assert read(spark, tmp_path) == [(1, "a", "b", "c"), (None,) * 4]


@pytest.mark.parametrize(
    "ending",
    [b"x", b"\x00\xd8a\x00", "ક一".encode("utf-16-le")],
    ids=["half a character", "half a pair", "false line end"],
)
def test_utf_16_decodes_losslessly_or_raises_with_file_name(spark, tmp_path, ending):
    valid_bytes = (",".join(COLUMN_NAMES) + "\n1,a,b,ક").encode("utf-16-le")
    (tmp_path / "sound.csv").write_bytes(valid_bytes)
    assert read(spark, tmp_path, encoding="utf-16-le") == [(1, "a", "b", "ક")]
    (tmp_path / "torn.csv").write_bytes(valid_bytes + b" \x00" + ending)
    with pytest.raises(MalformedExportError, match="torn.csv: .* not utf-16-le"):
        read(spark, tmp_path, encoding="utf-16-le")


# In the first three encodings, the first character's second byte equals the delimiter byte.
@pytest.mark.parametrize(
    ("encoding", "letters"),
    [
        ("shift_jis", "ポソｱ"),
        ("big5", "四功"),
        ("gb18030", "億é😀"),
        ("euc-kr", "한글"),
    ],
)
def test_multibyte_encoding_decodes_losslessly_or_raises_with_file_name(
    spark, tmp_path, split_bytes, encoding, letters
):
    split_bytes(301)
    rng = random.Random(encoding)
    buffer = io.StringIO()
    rows = [
        (i, *("".join(rng.choices(f'{letters}x"\n|', k=4)) for _ in range(3)))
        for i in range(99)
    ]
    csv.writer(buffer, delimiter="|").writerows([[*COLUMN_NAMES[:3], letters], *rows])
    (tmp_path / "sound.csv").write_bytes(buffer.getvalue().encode(encoding))
    assert read(spark, tmp_path, encoding=encoding) == rows

    (tmp_path / "torn.csv").write_bytes(
        (buffer.getvalue() + letters[0]).encode(encoding)[:-1]
    )
    with pytest.raises(
        MalformedExportError, match="torn.csv: .* has bytes that are not"
    ):
        read(spark, tmp_path, encoding=encoding)


@pytest.mark.parametrize(("delimiter", "line_end"), [(";", "\n"), (",", "\r")])
def test_rejects_file_with_mismatched_dialect(spark, tmp_path, delimiter, line_end):
    (tmp_path / "usual.csv").write_text(",".join(COLUMN_NAMES) + "\n1,a,b,c" * 9)
    (tmp_path / "other.csv").write_text(
        delimiter.join(COLUMN_NAMES) + f"{line_end}2", newline=""
    )
    with pytest.raises(MalformedExportError, match="other.csv: its CSV header"):
        read(spark, tmp_path)


def test_parses_decimal_commas_when_enabled(spark, tmp_path, caplog):
    amounts = {
        "1.234,50": "1234.50",
        "-0,07": "-0.07",
        "1.200": "1200",
        "1,2E+03": "1200",
    }
    records = "".join(f"2026-03-04;1,5;{text}\n" for text in [*amounts, "1,2,3"])
    (tmp_path / "log.csv").write_text(f"Date;Rep_Name;Revenue\n{records}")
    assert read(spark, tmp_path / "log.csv", SALES_LOG, decimal_comma=True) == [
        ("2026-03-04", "1,5", amount)
        for amount in [*map(Decimal, amounts.values()), None]
    ]
    assert "revenue: 1 unreadable" in caplog.text

    (tmp_path / "leads.csv").write_text(
        "Calls;Historical_Conversion_Rate\n1.000;,25\nfew;0.125\n"
    )
    leads = read(spark, tmp_path / "leads.csv", LEADS, decimal_comma=True)
    assert leads == [("1000", ".25"), ("few", "0.125")]


def test_warns_with_unparseable_count_when_decimal_comma_is_disabled(
    spark, tmp_path, caplog
):
    (tmp_path / "accounts.csv").write_text(
        ";".join([*COLUMN_NAMES, "Company_Size"]) + "\n1;a;b;c;2,5\n"
    )
    assert read(spark, tmp_path) == [(1, "a", "b", "c", None)]
    assert "company_size: 1 unreadable" in caplog.text
