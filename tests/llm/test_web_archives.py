"""Tests for WARC archives, read back with and without Spark. All test data is synthetic."""

import gzip
import random
import re
from collections import Counter
from datetime import datetime
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from dialwright.llm import queries, queries_sql, web_archives
from dialwright.llm.web_archives import read_archives, resolve_revisits, write_archives
from tests.compare import assert_matches_sql, connect_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df_with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2026, 3, 4, 12)

# Payloads of 999 and 1000 bytes, and one that mimics a WARC record boundary.
SMALL, LARGE = "é" * 499 + "x", "é" * 500
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0" * 50
EDGE_CASE_PAGES = [
    *((page_id, f"https://a.example/{page_id}", LARGE) for page_id in (-1, 9, 4)),
    *((page_id, None, SMALL) for page_id in (10, 11)),
    *(
        (page_id, "https://b.example/\r\nWARC-Type: x", WARC_LIKE_PAYLOAD)
        for page_id in (12, 13)
    ),
    *(
        (page_id, "", text)
        for page_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 600_000], 20)
    ),
]


def read_raw_warc_records(directory):
    for archive in directory.glob("part-*"):
        data = gzip.decompress(archive.read_bytes())
        while data:
            header_block, _, data = data.partition(b"\r\n\r\n")
            version, *lines = header_block.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            length = int(headers["Content-Length"])
            assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
            yield headers, data[:length].partition(b"\r\n\r\n")[2]
            data = data[length + 4 :]


def build_external_warc_record(record_type, block, **headers):
    lines = "".join(
        f"warc-{name.replace('_', '-')}:{value}\r\n" for name, value in headers.items()
    )
    header_block = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{lines}Content-Length: {len(block)}"
    )
    return f"{header_block}\r\n\r\n{block}\r\n\r\n"


def assert_archive_matches_sql(spark, data_dir):
    result_df = queries.archived_pages(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, connect_duckdb(data_dir))


def test_sample_pages_match_sql(spark, sample_dir):
    assert_archive_matches_sql(spark, sample_dir)


@pytest.mark.usefixtures("either_size")
def test_edge_case_pages_match_sql(spark, tmp_path):
    duplicates = [
        (page_id, "https://c.example/", WARC_LIKE_PAYLOAD)
        for page_id in range(100, 130)
    ]
    create_df_with_conflicting_columns(
        spark, PAGES_SCHEMA, EDGE_CASE_PAGES + duplicates
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_archive_matches_sql(spark, str(tmp_path))


def test_writes_valid_warc_with_deduplicated_payloads(spark, tmp_path):
    write_archives(
        create_df_with_conflicting_columns(spark, PAGES_SCHEMA, EDGE_CASE_PAGES),
        f"{tmp_path}/out",
        NOON,
    )
    records = {
        int(record[0]["WARC-Page-ID"]): record
        for record in read_raw_warc_records(tmp_path / "out")
    }
    assert len({headers["WARC-Record-ID"] for headers, _ in records.values()}) == len(
        EDGE_CASE_PAGES
    )
    original_ids = {-1: 9, 4: 9, 12: 13}
    for page_id, _, html in EDGE_CASE_PAGES:
        (headers, stored_payload), payload = records[page_id], (html or "").encode()
        assert re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", headers["WARC-Record-ID"])
        assert headers["WARC-Date"] == "2026-03-04T12:00:00Z"
        assert headers["WARC-Payload-Digest"] == f"sha1:{sha1(payload).hexdigest()}"
        if page_id in original_ids:
            assert (headers["WARC-Type"], stored_payload) == ("revisit", b"")
            assert (
                headers["WARC-Refers-To"]
                == records[original_ids[page_id]][0]["WARC-Record-ID"]
            )
        else:
            assert (headers["WARC-Type"], stored_payload) == ("response", payload)


def test_null_and_duplicate_ids_each_produce_a_record(spark, tmp_path):
    pages = [
        (None, "a", LARGE),
        (1, "b", LARGE),
        (1, "b", LARGE),
        (2, "c", LARGE),
        (2, "d", LARGE),
    ]
    write_archives(
        create_df_with_conflicting_columns(spark, PAGES_SCHEMA, pages),
        f"{tmp_path}/out",
        NOON,
    )
    rows = resolve_revisits(read_archives(spark, f"{tmp_path}/out")).collect()
    expected = {("a", 2): 1, ("b", 2): 2, ("c", 2): 1, ("d", None): 1}
    assert Counter((row.url, row.refers_to) for row in rows) == expected


def test_resolves_external_revisits_by_id_or_digest(spark, tmp_path):
    response = build_external_warc_record(
        "response", "body", record_id="<a>", payload_digest="sha1:AB"
    )
    (tmp_path / "first.warc").write_bytes(
        (build_external_warc_record("warcinfo", "x") + response).encode()
    )
    revisits = [
        build_external_warc_record("revisit", "", target_uri="by id", refers_to="<a>"),
        build_external_warc_record(
            "revisit", "", target_uri="by\r\n digest", payload_digest="sha1:AB"
        ),
        build_external_warc_record("revisit", "", target_uri="lost", refers_to="<z>"),
    ]
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress("".join(revisits).encode()))
    rows = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    sizes = {row.url: row.payload_bytes for row in rows}
    assert sizes == {None: 4, "by id": 4, "by digest": 4, "lost": None}


def test_truncated_archive_raises_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_external_warc_record("response", "a whole body").encode()[:-9]
    )
    with pytest.raises(PySparkException, match="cut.warc is not a whole WARC file"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    write_archives(
        create_df_with_conflicting_columns(spark, PAGES_SCHEMA, []),
        f"{tmp_path}/out",
        NOON,
    )
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/out")).collect() == []
    with pytest.raises(FileExistsError, match="already exists"):
        write_archives(
            create_df_with_conflicting_columns(spark, PAGES_SCHEMA, []),
            f"{tmp_path}/out",
            NOON,
        )


@pytest.mark.usefixtures("everything_is_large")
def test_deduplicates_without_shuffling_payloads(
    spark, tmp_path, monkeypatch, plans_run
):
    monkeypatch.setattr(web_archives, "_WAVE_WORDS", 3)
    rng = random.Random(1)
    pages = [
        (i, None, f"{rng.randrange(150):5}" * rng.choice([199, 200]))
        for i in range(600)
    ]
    for part in range(6):
        create_df_with_conflicting_columns(
            spark, PAGES_SCHEMA, pages[part::6]
        ).write.mode("append").parquet(f"{tmp_path}/pages")
    write_archives(spark.read.parquet(f"{tmp_path}/pages"), f"{tmp_path}/out", NOON)
    conflicting_columns = dict.fromkeys(
        ["refers_to", "wanted", "source", "payload_sha1"], lit("extra")
    )
    result_df = resolve_revisits(
        read_archives(spark, f"{tmp_path}/out").withColumns(conflicting_columns)
    )

    def get_original_id(page_id, html):
        max_id = max(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        return max_id if len(html) >= 1000 and max_id != page_id else None

    assert sorted(
        result_df.select("page_id", "payload_bytes", "refers_to").collect()
    ) == [
        (page_id, len(html), get_original_id(page_id, html))
        for page_id, _, html in pages
    ]
    plans = plans_run()
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans))
    assert exchange_inputs and not any(
        re.search(r"\b(payload|html)#", columns) for columns in exchange_inputs
    )
    assert sum("bits#" in plan and "payload#" in plan for plan in plans) > 1


@pytest.mark.parametrize(
    ("name", "pack"), [("big.warc", bytes), ("big.warc.gz", gzip.compress)]
)
def test_streams_archive_larger_than_split_size(spark, tmp_path, name, pack):
    rng = random.Random(2)
    bodies = [
        "".join(rng.choices("\r\n\0abcdefgh", k=rng.randrange(3000)))
        for _ in range(900)
    ]
    records = "".join(build_external_warc_record("response", body) for body in bodies)
    (tmp_path / name).write_bytes(pack(records.encode()))
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.sources.binaryFile.maxLength",
    )
    try:
        for key in config_keys:
            spark.conf.set(key, "10000")
        rows = read_archives(spark, str(tmp_path)).collect()
    finally:
        for key in config_keys:
            spark.conf.unset(key)
    assert [row.payload.decode() for row in rows] == bodies
