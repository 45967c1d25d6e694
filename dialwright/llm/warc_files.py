"""Read and write WARC 1.1 files on the executors using Spark's built-in file sources.

Each record is a separate gzip member, as archive tools expect of ``.warc.gz``. Spark's commit
protocol keeps files from failed or retried tasks out of the output directory. Files keep their
committed names, ``part-*.txt``: renaming millions of them would run entirely on the driver and, on
an object store, require copying each one.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialwright.llm.batches import BATCH_BYTES, arrow_schema, map_batches, objects

_CHUNKS_PER_FILE = 16
_COMPRESSION_LEVEL = 3
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
# Archive glob patterns, keyed by file extension.
_ARCHIVE_GLOBS = {".txt": "part-*.txt", ".warc": "*.warc", ".warc.gz": "*.warc.gz"}
_LINE_SEPARATOR = "\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_RECORD_SCHEMA = (
    "archive string, headers map<string, string>, http_header binary, payload binary"
)


def write_records(records: DataFrame, output_dir: str) -> None:
    """Append complete WARC records from the binary ``record`` column, in files of about 32 MB."""

    def compress_batch(batch: pa.RecordBatch) -> list:
        members = b"".join(map(_gzip_member, objects(batch["record"])))
        # Spark appends a separator to each row. A gzip member ends with its length, whose last byte
        # is zero below 16 MB, so drop that byte and let the NUL separator replace it.
        if members[-1]:
            members += _gzip_member(b"")
        return [[members[:-1]]]

    members = map_batches(
        records.select("record"), "record", compress_batch, "members binary"
    )
    writer = members.select(members["members"].cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", _CHUNKS_PER_FILE).text(
        output_dir, "none", lineSep="\0"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records at a path as ``(archive, headers, http_header, payload)``.

    Reads ``write_records`` output and any ``.warc`` or ``.warc.gz`` files. Header names are
    lowercased. For HTTP messages, the payload is the body as stored. Each file is streamed through
    one task regardless of size. A corrupt or truncated file fails the job with an error naming it.
    """
    schema = arrow_schema(_RECORD_SCHEMA)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        lines = (
            row for b in batches for row in zip(*map(objects, b.columns), strict=True)
        )
        for (file_path, file_size), file_lines in groupby(lines, itemgetter(0, 1)):
            for row in _parse_records(
                file_path, _ReassembledStream(map(itemgetter(2), file_lines), file_size)
            ):
                rows.append(row)
                parts = row["payload"], row["http_header"], *row["headers"].values()
                size += sum(map(len, parts))
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    scans = (
        _pieces(spark, path, extension, glob)
        for extension, glob in _ARCHIVE_GLOBS.items()
    )
    return reduce(DataFrame.union, scans).mapInArrow(parse_archives, _RECORD_SCHEMA)


def _pieces(spark: SparkSession, path: str, extension: str, glob: str) -> DataFrame:
    """Read each matching file as ordered (path, size, bytes) rows, split on ``_LINE_SEPARATOR``."""
    # The passthrough codec leaves the bytes unchanged and makes the file non-splittable. Its config
    # key differs between Hadoop builds.
    codec = getattr(spark._jvm, "org.apache.hadoop.io.compress.PassthroughCodec")
    codec_options = {
        "io.compression.codecs": codec.CLASSNAME,
        codec.OPT_EXTENSION: extension,
    }
    lines = spark.read.options(**codec_options).text(
        path, lineSep=_LINE_SEPARATOR, pathGlobFilter=glob
    )
    return lines.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )


class _ReassembledStream(io.RawIOBase):
    """A file stream rebuilt from ``_pieces``, capped at ``size`` to avoid an extra separator."""

    def __init__(self, lines: Iterable[bytes], size: int) -> None:
        self._pieces = (line + _LINE_SEPARATOR.encode() for line in lines)
        self._pending, self._left = memoryview(b""), size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._pending = self._pending or memoryview(next(self._pieces, b""))
        count = min(len(buffer), len(self._pending), self._left)
        buffer[:count], self._pending = self._pending[:count], self._pending[count:]
        self._left -= count
        return count


def _gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_FORMAT)


def _parse_records(file_path: str, raw_stream: io.RawIOBase) -> Iterator[dict]:
    stream = io.BufferedReader(raw_stream)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield {"archive": file_path, **_read_record(stream)}
            elif line.strip():
                raise ValueError("a record does not start with its version")
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise ValueError(f"{file_path} is not a whole WARC file: {error!r}") from error


def _read_record(stream: BinaryIO) -> dict:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    length = int(headers["content-length"])
    block = stream.read(length)
    if len(block) != length:
        raise EOFError("a record is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    body_offset = _HEADER_END.search(block).end() if is_http else 0
    return {
        "headers": headers,
        "http_header": block[:body_offset],
        "payload": block[body_offset:],
    }
