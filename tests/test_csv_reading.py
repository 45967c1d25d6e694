"""Tests for the splittable CSV reader against Python's csv module. All test data is synthetic."""

import csv
import io
import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from dialwright.functions import csv_text
from dialwright.functions.character_sets import CharacterSet
from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.exports import CsvOptions, read_export
from dialwright.sources.schemas import ACCOUNTS
from tests.tables import create_df, values

HEADER = "Account_ID,Account_Name,Territory,Notes\n"


def read(spark, path, **options):
    df = read_export(spark, str(path), ACCOUNTS, CsvOptions(**options))
    return sorted(map(tuple, df.collect()))


def generate_minimally_quoted_csv(rng, n_records):
    """Generate valid CSV that mostly leaves quote characters unescaped where that is allowed."""

    def generate_field():
        text = "".join(
            rng.choices(["a", " ", ",", '"', '"', "\n", "\r\n"], k=rng.randrange(6))
        )
        must_quote = text.startswith('"') or "," in text or "\n" in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    line_ends = rng.choices(["\n", "\r\n", "\n\n"], k=n_records)
    records = (
        f"{i},{generate_field()},{generate_field()},{generate_field()}{end}"
        for i, end in enumerate(line_ends)
    )
    return HEADER + "".join(records)


def assert_reads_random_files(spark, directory, seed):
    rng, expected = random.Random(seed), []
    for name in "ab":
        text = generate_minimally_quoted_csv(rng, 250)
        (directory / f"{name}.csv").write_text(text, newline="")
        expected += list(
            filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        )[1:]
    assert read(spark, directory) == [
        (row_number, int(account_id), *(field or None for field in fields))
        for row_number, (account_id, *fields) in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("size", [311, 2000, 1 << 20])
def test_random_files_match_python_csv_reader(spark, tmp_path, split_bytes, size):
    split_bytes(size)
    assert_reads_random_files(spark, tmp_path, size)


@pytest.mark.usefixtures("everything_is_large")
def test_propagates_quote_state_across_large_file_splits(spark, tmp_path, split_bytes):
    split_bytes(3000)
    assert_reads_random_files(spark, tmp_path, 1)


def test_quote_state_transitions_match_python_for_all_short_lines(spark):
    lines = [
        "".join(line) for length in range(8) for line in product('a,"', repeat=length)
    ]

    def ends_inside_quotes(line):
        return len(list(csv.reader([f"{line}\n", "x\n"]))) == 1

    quote_flags = csv_text.opens_quote(col("line")), csv_text.closes_quote(col("line"))
    actual = create_df(spark, "line string", zip(lines)).select(*quote_flags).collect()
    assert actual == [
        (ends_inside_quotes(line), not ends_inside_quotes(f'"{line}')) for line in lines
    ]


def test_reads_literal_quotes_alongside_multiline_fields(spark, tmp_path):
    text = '1,Acme 5",North,x\n2,Other,South,"one\n \ntwo"\n3,27" wide,East,"a\nb"'
    (tmp_path / "accounts.csv").write_text(HEADER + text)
    assert read(spark, tmp_path) == [
        (1, 1, 'Acme 5"', "North", "x"),
        (2, 2, "Other", "South", "one\n \ntwo"),
        (3, 3, '27" wide', "East", "a\nb"),
    ]


@pytest.mark.parametrize(
    "ending", ['9,a,b,"cut\noff', '9,"a\nb"c,d,e\n', '9,a,"b\nc",d,e\n']
)
def test_malformed_record_among_valid_quotes_raises_with_file_name(
    spark, tmp_path, ending
):
    text = generate_minimally_quoted_csv(random.Random(2), 30)
    (tmp_path / "torn.csv").write_text(text + ending, newline="")
    (tmp_path / "whole.csv").write_text(text, newline="")
    with pytest.raises(MalformedExportError, match="torn.csv: a record"):
        read(spark, tmp_path)


@pytest.mark.parametrize("multi_line", [True, False])
def test_skips_whitespace_only_lines(spark, tmp_path, multi_line):
    (tmp_path / "accounts.csv").write_text(
        f"  \n{HEADER}1,a,b,c\n \t \r\n2, ,b,c\n ", newline=""
    )
    actual = read(spark, tmp_path, multi_line=multi_line)
    assert actual == [(1, 1, "a", "b", "c"), (2, 2, " ", "b", "c")]


def test_reads_multiline_header(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text(
        HEADER.replace("Notes", '"Last\nvisit"') + "1,a,b,c\n"
    )
    assert read_export(spark, str(tmp_path), ACCOUNTS).first()["Last\nvisit"] == "c"


@pytest.mark.parametrize(
    ("encoding", "names"),
    [
        ("latin-1", ["Cafè", "Café\x85"]),
        ("cp1252", ["Œuvre", "€5 “x”"]),
        ("koi8-r", ["да", "нет"]),
    ],
)
def test_single_byte_encoding_decodes_losslessly_or_raises(
    spark, tmp_path, encoding, names
):
    text = f'{HEADER}1,{names[0]},x,"a\nb"\n2,{names[1]},x,\n'
    (tmp_path / "branch.csv").write_bytes(text.encode(encoding))
    df = read_export(spark, str(tmp_path), ACCOUNTS, CsvOptions(encoding=encoding))
    assert values(df, "account_name") == names
    with pytest.raises(
        MalformedExportError, match="branch.csv: a record has bytes .* not utf-8"
    ):
        read(spark, tmp_path)


@pytest.mark.parametrize(
    ("content", "encoding"),
    [
        (HEADER.encode() + b"1,\x81,b,c", "cp1252"),
        (HEADER.encode() + "1,a,b,é".encode()[:-1], "utf-8"),
        (HEADER.encode("utf-16"), "utf-8"),
    ],
    ids=["undefined byte", "half a character", "utf-16"],
)
def test_undecodable_bytes_raise_with_file_name(spark, tmp_path, content, encoding):
    (tmp_path / "branch.csv").write_bytes(content)
    with pytest.raises(MalformedExportError, match=f"branch.csv: .* not {encoding}"):
        read(spark, tmp_path, encoding=encoding)


def test_preserves_literal_replacement_character(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text(f"{HEADER}1,�,b,c\n", encoding="utf-8")
    assert read(spark, tmp_path) == [(1, 1, "�", "b", "c")]


@pytest.mark.parametrize(
    "name", ["utf-16", "iso2022_jp", "utf-7", "cp037", "no such set"]
)
def test_rejects_unsplittable_or_unknown_encodings(name):
    with pytest.raises(ValueError):
        CharacterSet.named(name)
