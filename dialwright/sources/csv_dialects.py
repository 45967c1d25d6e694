"""CSV dialect detection: encoding, line terminator and field delimiter.

An export re-saved from a spreadsheet may use semicolons or tabs, UTF-16, or bare carriage returns.
All three properties can be detected from the header, so only the first bytes of one file are read.
Every file is later validated against that header, so a file in another dialect is rejected.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialwright.functions.character_sets import UTF_8, CharacterSet
from dialwright.sources import files
from dialwright.sources.file_order import with_split_metadata

# In priority order, which breaks ties between delimiters that match a header equally well.
DELIMITERS = (",", ";", "\t", "|")

_HEAD_BYTES = 1 << 16
# Spark skips empty files, but a file may still contain only a byte order mark (BOM) or a newline.
_MAX_SAMPLE_FILES = 16


@dataclass(frozen=True)
class Dialect:
    """The encoding, delimiter and line terminator of a CSV file. CRLF is treated as LF."""

    character_set: CharacterSet
    delimiter: str = ","
    line_end: str = "\n"

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        path: str | list[str],
        known_columns: Collection[str],
        encoding: str | None = None,
        *,
        mark_decides: bool = False,
    ) -> Dialect:
        """Detect the dialect from the first sampled file that has a header; see ``of_head``.

        If ``mark_decides`` is true, a BOM overrides ``encoding``.
        """
        files_df = spark.read.format("binaryFile").load(path).filter(col("length") > 0)
        for (file_path,) in files_df.select("path").take(_MAX_SAMPLE_FILES):
            head = files.read_head(spark, file_path, _HEAD_BYTES)
            if re.search(rb"\w", head):
                use_bom = mark_decides and CharacterSet.marked(head)
                return cls.of_head(head, known_columns, None if use_bom else encoding)
        return cls.of_head(b"", known_columns, encoding)

    @classmethod
    def of_head(
        cls, head: bytes, known_columns: Collection[str], encoding: str | None = None
    ) -> Dialect:
        """Detect the dialect from the first bytes of a file.

        Args:
            head: The file's first bytes, which may be truncated at any offset.
            known_columns: Lowercase column names. The delimiter with the most matches is chosen.
            encoding: The file encoding. If omitted, it is taken from the BOM or defaults to UTF-8.
        """
        bom_charset = None if encoding else CharacterSet.marked(head)
        charset = bom_charset or CharacterSet.named(encoding or UTF_8)
        text = head.decode(charset.name, "replace").lstrip("\ufeff \t\r\n")

        def count_known_columns(delimiter: str) -> int:
            return sum(
                name.lower() in known_columns
                for name in _parse_first_record(text, delimiter)[0]
            )

        delimiter = max(DELIMITERS, key=count_known_columns)
        _, header_end = _parse_first_record(text, delimiter)
        ends_with_cr = re.match(r"\r++(?!\n)", text[header_end - 1 :])
        return cls(charset, delimiter, "\r" if ends_with_cr else "\n")

    def read_lines(self, spark: SparkSession, path: str | list[str]) -> DataFrame:
        """Read each line as decoded ``_text``, with the ``_file`` and ``_split`` it starts in."""
        reader = spark.read.option("encoding", self.character_set.line_end_encoding)
        lines_df = with_split_metadata(reader.text(path, lineSep=self.line_end))
        text = self.character_set.decode(col("value"))
        return lines_df.select(text.alias("_text"), "_file", "_split")


def _parse_first_record(text: str, delimiter: str) -> tuple[list[str], int]:
    """Return the fields of the first record and the offset just past its line terminator."""
    stream = io.StringIO(text, newline="")
    return next(csv.reader(stream, delimiter=delimiter), []), stream.tell()
