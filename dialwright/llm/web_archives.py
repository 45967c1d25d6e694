"""Read and write deduplicated WARC archives, storing duplicate payloads as revisit records.

Deduplication shuffles only headers. They are aggregated by payload digest to one original each,
so even a payload shared by a third of all pages shuffles just one row per task. Payloads remain in
their staging files. Revisits are written from headers alone, so each payload only needs a one-bit
exclusion flag, which is broadcast in a bitmap keyed by file and row.

``write_archives`` takes pages as input, while ``deduplicate_archives`` takes records from existing
archives, such as those of several crawls.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    shiftright,
    struct,
    substring_index,
    to_json,
    when,
)

from dialwright.llm.batches import bit_mask
from dialwright.llm.warc_files import read_records, write_records
from dialwright.operators.sequences import running_total, scan_groups
from dialwright.operators.skew import HotKeys, materialize_and_join_lookup
from dialwright.sources import files
from dialwright.sources.staging import staged
from dialwright.sources.workspace import (
    materialize,
    materialize_with_metrics,
    short_lived_folders,
)

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"
_HEADER_COLUMNS = (
    """page_id url date record_id record_type payload_digest refers_to_record archive
    content_type http_header""".split()
)
# 64-bit words of the exclusion bitmap per broadcast batch; may be exceeded by one file's words.
_WAVE_WORDS = 1 << 18


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one WARC record for each row of ``(page_id, url, html)``.

    The payload is the untruncated HTML encoded as UTF-8. Binary input is written unchanged, and
    null becomes an empty payload. Among pages with identical payloads, the one with the highest ID
    is the response and the rest are revisits. Null IDs sort lowest, and ties are broken by URL. A
    null URL is written as ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate
    rows produce duplicate records. Record IDs are derived from content, so they are stable across
    reruns. Empty input produces a directory with no records. The output directory becomes visible
    only once the write completes.

    Args:
        pages: The pages to archive.
        output_dir: Output directory, which must not already exist.
        captured_at: Capture timestamp for all records. A naive datetime is treated as UTC.
        min_revisit_bytes: Smaller payloads are always stored, as a revisit would save no space.
    """
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%S}Z"
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce("url", lit(_DEFAULT_URL))
    for character, encoded in (("\r", "%0D"), ("\n", "%0A")):
        url = replace(url, lit(character), lit(encoded))
    captures = pages.select(
        _page_struct(col("page_id"), url, lit(date)),
        sha1(payload).alias("digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        format_string(_HTTP_HEADER, length(payload))
        .cast("binary")
        .alias("http_header"),
        payload.alias("payload"),
    )
    _write_captures(captures, output_dir, min_revisit_bytes)


def deduplicate_archives(
    records: DataFrame, output_dir: str, min_revisit_bytes: int = 1000
) -> None:
    """Rewrite records from ``read_archives``, replacing duplicate payloads with revisits.

    Each record keeps its page ID, URL, date and HTTP header, and gets a new WARC header. Among
    responses with the same payload, the one with the highest (page ID, URL, date) remains a
    response, so payloads never move between records. All others, including existing revisits,
    refer to it. Duplicate records are preserved, and empty input produces a directory with no
    records.

    Args:
        records: Response and revisit records from any WARC writer.
        output_dir: Output directory, which must not already exist.
        min_revisit_bytes: Smaller payloads are not deduplicated unless they already had a revisit.

    Raises:
        ValueError: A revisit refers to a response missing from ``records``. Nothing is written.
    """
    revisits = resolve_revisits(records).filter(col("record_type") == REVISIT)
    if orphan_count := revisits.filter(isnull("payload_sha1")).count():
        raise ValueError(
            f"{orphan_count} revisit records have no response among these archives"
        )
    page = _page_struct(col("page_id"), col("url"), col("date"))
    common_cols = (page, "content_type", "http_header")
    captures = (
        records.filter(col("record_type") == RESPONSE)
        .select(*common_cols, sha1("payload").alias("digest"), "payload")
        .union(revisits.select(*common_cols, "payload_sha1", lit(None)))
    )
    _write_captures(captures, output_dir, min_revisit_bytes)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from WARC archives, one row per record.

    The columns are ``page_id`` (null in archives from other writers), ``url``, ``date``,
    ``record_id``, ``record_type``, ``payload_digest`` (as declared, without the algorithm prefix),
    ``refers_to_record``, ``archive``, ``content_type``, ``http_header`` and ``payload``, which is
    empty for a revisit.
    """
    headers = col("headers")
    return (
        read_records(spark, path)
        .select(
            headers["warc-page-id"].try_cast("bigint").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-date"].alias("date"),
            headers["warc-record-id"].alias("record_id"),
            headers["warc-type"].alias("record_type"),
            substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            headers["warc-refers-to"].alias("refers_to_record"),
            "archive",
            headers["content-type"].alias("content_type"),
            "http_header",
            "payload",
        )
        .filter(col("record_type").isin(RESPONSE, REVISIT))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the headers from ``read_archives``, joining each revisit to its original response.

    The payload is replaced by ``payload_bytes`` and ``payload_sha1``, computed from the stored
    payload. Revisits also get the original's page ID (``refers_to``) and ``original_archive``. A
    revisit with no record reference is matched by digest to the response with the highest page ID.
    All four columns are null for unmatched revisits. Extra input columns are ignored.
    """
    payload_metadata = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_sha1": sha1("payload"),
    }
    headers = materialize(
        records.withColumns(payload_metadata).select(
            *_HEADER_COLUMNS, *payload_metadata
        ),
        "headers",
    )
    responses = headers.filter(col("record_type") == RESPONSE)
    revisits = headers.filter(col("record_type") == REVISIT).drop(*payload_metadata)

    # A response can be matched by either its record ID or its digest.
    join_key = explode(array_compact(array("record_id", "payload_digest"))).alias(
        "wanted"
    )
    source = struct(
        col("page_id").alias("refers_to"),
        col("archive").alias("original_archive"),
        *payload_metadata,
    )
    revisits = revisits.withColumn(
        "wanted", coalesce("refers_to_record", "payload_digest")
    )
    originals = (
        responses.select(join_key, source.alias("source"))
        .groupBy("wanted")
        .agg(F.max("source").alias("source"))
        .join(revisits.select("wanted").distinct(), "wanted", "left_semi")
    )
    resolved = materialize_and_join_lookup(
        revisits, originals.select("wanted", "source.*"), ["wanted"]
    ).drop("wanted")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _page_struct(page_id: Column, url: Column, date: Column) -> Column:
    fields = (
        page_id.cast("bigint").alias("page_id"),
        url.alias("url"),
        date.alias("date"),
    )
    return struct(*fields).alias("page")


def _write_captures(
    captures: DataFrame, output_dir: str, min_revisit_bytes: int
) -> None:
    """Write one record per capture.

    A null ``payload`` means that another capture with the same ``digest`` stores it.
    """
    spark = captures.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    with short_lived_folders(spark), staged(spark, output_dir) as staging_dir:
        materialized = materialize(
            captures.withColumn("size", length("payload")), "captures"
        )
        indexed_captures = materialized.selectExpr(
            "*", "_metadata.file_name file", "_metadata.row_index row"
        )
        revisits = materialize(
            _find_revisits(indexed_captures.drop("payload"), min_revisit_bytes),
            "revisits",
        )
        write_records(revisits.select(_serialize_record(REVISIT)), staging_dir)
        for responses in _read_batches_excluding(indexed_captures, revisits):
            write_records(responses.select(_serialize_record(RESPONSE)), staging_dir)


def _find_revisits(headers: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return captures to write as revisits, each with the ``original`` page storing its payload."""
    has_payload = isnotnull("size")
    needs_revisit = ~has_payload | (col("size") >= min_revisit_bytes)
    originals = (
        headers.select("digest", when(has_payload, col("page")), needs_revisit)
        .toDF("digest", "holder", "needs_revisit")
        .groupBy("digest")
        .agg(
            F.max("holder").alias("original"),
            ((count("*") > 1) & bool_or("needs_revisit")).alias("revisited"),
        )
        .filter("revisited")
    )
    # URLs vary in length, so estimate their size as one narrow row per 100 bytes.
    row_weight = ceil((coalesce(octet_length("original.url"), lit(0)) + 1) / 100)
    resolved = materialize_and_join_lookup(
        headers, originals.drop("revisited"), ["digest"], entries=row_weight
    )
    original = col("original")
    return resolved.filter(
        original.isNotNull() & ((original != col("page")) | ~has_payload)
    )


def _read_batches_excluding(
    indexed_df: DataFrame, excluded_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield batches of stored rows without shuffling them, skipping excluded ``(file, row)`` keys.

    The excluded rows are encoded as a bitmap. Each batch reads a range of files and broadcasts only
    the matching part of the bitmap, so broadcast size does not grow with the crawl.
    """
    word_index = shiftright("row", 6).alias("word")
    row_mask = bit_mask(col("row"))
    file = col("file")
    bitmap, (n_words,) = materialize_with_metrics(
        excluded_df.groupBy(file, word_index).agg(bit_or(row_mask).alias("bits")),
        "verdicts",
        count("*"),
    )
    global_group = HotKeys.of(bitmap, [], at_most=n_words)
    word_count = col("count")
    file_offsets = scan_groups(
        bitmap.groupBy(file).count(),
        global_group,
        ["file"],
        end=running_total(word_count),
    )
    batches = file_offsets.groupBy(floor((col("end") - word_count) / _WAVE_WORDS)).agg(
        F.min(file)
    )
    start_files = sorted(start_file for _, start_file in batches.collect())
    for start_file, end_file in pairwise(["", *start_files[1:], None]):
        in_batch = (
            (file >= start_file) & (file < end_file) if end_file else file >= start_file
        )
        batch_df = indexed_df.filter(in_batch).select("*", word_index)
        joined_df = batch_df.join(
            broadcast(bitmap.filter(in_batch)), ["file", "word"], "left"
        )
        yield joined_df.filter(coalesce("bits", lit(0)).bitwiseAND(row_mask) == 0)


def _serialize_record(record_type: str) -> Column:
    """Serialize a capture to WARC bytes. Revisits require ``original``, responses ``payload``."""
    page = col("page")
    original = col("original")
    digest = col("digest")

    def build_record_id(capture: Column, warc_type: str) -> Column:
        content_hash = sha1(concat(to_json(capture), digest, lit(warc_type)))
        uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
        return regexp_replace(content_hash, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")

    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id(original, RESPONSE),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": lit("length"),
    }
    http_header = col("http_header")
    body = lit(b"") if record_type == REVISIT else col("payload")
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": build_record_id(page, record_type),
        "WARC-Date": page["date"],
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        **(revisit_fields if record_type == REVISIT else {}),
        "Content-Type": col("content_type"),
        "Content-Length": length(http_header) + length(body),
    }
    # Fields with null values are omitted.
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    blank_line = lit(b"\r\n\r\n")
    parts = header.cast("binary"), blank_line, http_header, body, blank_line
    return concat(*parts).alias("record")
