"""Tests for deduplicating WARC archives across crawls. All pages and records are synthetic."""

from datetime import datetime

import pytest

from dialwright.llm.web_archives import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import create_df_with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
LONG = "<p>" + "é" * 600
OTHER = "<p>" + "b" * 1200
NOT_FOUND_RESPONSE = b"HTTP/1.1 404 Not Found\r\n\r\n"


def build_external_warc_record(record_type, day, digest, payload=b""):
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:day:{day}>",
        f"WARC-Date: 2026-01-0{day}T00:00:00Z",
        "WARC-Target-URI: https://example.org/gone",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(NOT_FOUND_RESPONSE + payload)}",
    ]
    return (
        "\r\n".join([*header_lines, "", ""]).encode()
        + NOT_FOUND_RESPONSE
        + payload
        + b"\r\n\r\n"
    )


def merge_and_read_archives(spark, input_path, output_path):
    deduplicate_archives(read_archives(spark, str(input_path)), str(output_path))
    return resolve_revisits(read_archives(spark, str(output_path))).collect()


@pytest.mark.usefixtures("either_size")
def test_deduplicates_across_crawls_and_preserves_revisits_and_dates(spark, tmp_path):
    crawls = {
        1: {1: LONG, 2: LONG, 3: "tiny", 4: OTHER},
        2: {5: LONG, 6: "tiny", None: None},
    }
    for month, pages in crawls.items():
        pages_df = create_df_with_conflicting_columns(
            spark,
            PAGES_SCHEMA,
            [(page_id, None, html) for page_id, html in pages.items()],
        )
        write_archives(pages_df, f"{tmp_path}/crawl-{month}", datetime(2026, month, 1))
    records = merge_and_read_archives(spark, tmp_path / "crawl-*", tmp_path / "merged")
    assert len({row.record_id for row in records}) == len(records) == 7
    by_page = {
        r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.date[:7])
        for r in records
    }
    assert by_page == {
        1: ("revisit", 5, 1203, "2026-01"),
        2: ("revisit", 5, 1203, "2026-01"),
        3: ("response", None, 4, "2026-01"),
        4: ("response", None, 1203, "2026-01"),
        5: ("response", None, 1203, "2026-02"),
        6: ("response", None, 4, "2026-02"),
        None: ("response", None, 0, "2026-02"),
    }


def test_preserves_http_headers_of_external_records(spark, tmp_path):
    records = build_external_warc_record(
        "response", 1, "AAAA", b"gone"
    ) + build_external_warc_record("revisit", 2, "AAAA")
    (tmp_path / "other.warc").write_bytes(records)
    response, revisit = sorted(
        merge_and_read_archives(spark, tmp_path, tmp_path / "merged"),
        key=lambda r: r.date,
    )
    assert (response.record_type, revisit.record_type) == ("response", "revisit")
    assert (revisit.refers_to_record, revisit.payload_bytes) == (response.record_id, 4)
    assert response.http_header == revisit.http_header == NOT_FOUND_RESPONSE


def test_orphaned_revisit_raises_before_writing(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        build_external_warc_record("revisit", 2, "BBBB")
    )
    with pytest.raises(ValueError, match="1 revisit records have no response"):
        merge_and_read_archives(spark, tmp_path, tmp_path / "merged")
    assert not (tmp_path / "merged").exists()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert merge_and_read_archives(spark, tmp_path, tmp_path / "merged") == []
