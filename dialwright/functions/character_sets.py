"""Decode the lines of a text file and detect encoding errors.

Spark treats all bytes as UTF-8 and silently replaces invalid sequences when they leave the JVM.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    is_valid_utf8,
    lit,
    ltrim,
    octet_length,
    translate,
    when,
)

UTF_8 = "utf-8"

_ASCII = bytes(range(128))
_UPPER_HALF = bytes(range(128, 256))
# No single-byte encoding contains this character, so it can safely mark undefined bytes.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_INVALID_UTF_8_BYTE = b"\xff"

# Per UTF-16 byte order: Spark's charset name and a byte regex for one character or surrogate pair.
_UTF_16 = {
    "utf-16-le": ("UTF-16LE", r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]"),
    "utf-16-be": ("UTF-16BE", r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF]."),
}

# CJK encodings whose multi-byte characters never contain a CR or LF byte.
_MULTI_BYTE_ENCODINGS = (
    "shift_jis cp932 euc_jp gb2312 gbk gb18030 big5 cp950 euc_kr cp949".split()
)


@dataclass(frozen=True)
class CharacterSet:
    """A splittable encoding: UTF-8, UTF-16, or a stateless superset of ASCII.

    In UTF-16, bytes from two adjacent characters can look like a line separator, such as a Gujarati
    letter next to U+4E00. The resulting line has an odd byte count and is treated as malformed.

    Attributes:
        name: The Python codec name.
        upper_half: For a single-byte encoding, the characters for bytes 128 to 255.
    """

    name: str
    upper_half: str | None = None

    @classmethod
    def named(cls, name: str) -> CharacterSet:
        """Look up an encoding such as ``latin-1``, ``windows-1252``, ``koi8-r`` or ``shift_jis``.

        Raises:
            ValueError: The encoding is unknown, unsupported, or UTF-16 without a byte order.
        """
        try:
            codec = codecs.lookup(name)
        except LookupError as error:
            raise ValueError(error) from None
        if codec.name in (UTF_8, "utf-8-sig"):
            return cls(UTF_8)
        if codec.name in _UTF_16 or codec.name in _MULTI_BYTE_ENCODINGS:
            return cls(codec.name)
        if codec.name == "utf-16":
            raise ValueError(
                "name utf-16-le or utf-16-be, or leave it to the byte order mark"
            )
        decoded = [
            codec.incrementaldecoder("replace").decode(bytes([byte]))
            for byte in range(256)
        ]
        if decoded[:128] != list(_ASCII.decode()) or not all(decoded):
            raise ValueError(
                f"{name} is not a set in which lines can be found from anywhere"
            )
        return cls(codec.name, "".join(decoded[128:]))

    @classmethod
    def marked(cls, head: bytes) -> CharacterSet | None:
        """Detect the encoding from a leading UTF-16 byte order mark, or return None if absent."""
        matches = (
            cls(name) for name in _UTF_16 if head.startswith("\ufeff".encode(name))
        )
        return next(matches, None)

    @property
    def line_end_encoding(self) -> str:
        """The name of a Spark charset that encodes line separators the same way as this one."""
        return _UTF_16[self.name][0] if self.name in _UTF_16 else "UTF-8"

    def decode(self, raw_line: Column) -> Column:
        """Decode a string column containing the raw bytes of a line."""
        if self.name == UTF_8:
            return raw_line
        latin1_text = F.decode(raw_line.cast("binary"), "ISO-8859-1")
        if self.name in _UTF_16:
            spark_charset, char_pattern = _UTF_16[self.name]
            text = ltrim(
                F.decode(raw_line.cast("binary"), spark_charset), lit("\ufeff")
            )
            # Validate first: Spark would raise on invalid bytes without identifying the file.
            is_valid = latin1_text.rlike(rf"(?s)\A(?:{char_pattern})*+\z")
            return when(is_valid, text).otherwise(
                lit(_INVALID_UTF_8_BYTE).cast("string")
            )
        is_ascii = octet_length(latin1_text) == octet_length(raw_line)
        if self.name in _MULTI_BYTE_ENCODINGS:
            return coalesce(
                _decode_multi_byte(when(~is_ascii, raw_line.cast("binary")), self.name),
                raw_line,
            )
        translated = translate(
            latin1_text, _UPPER_HALF.decode("latin-1"), self.upper_half
        )
        return when(is_ascii, raw_line).otherwise(translated)

    def is_garbled(self, decoded: Column) -> Column:
        """Return whether a ``decode`` result came from bytes that are invalid in this encoding."""
        if self.upper_half is None:
            return ~is_valid_utf8(decoded)
        return decoded.contains(_REPLACEMENT_CHAR)


def _decode_multi_byte(raw_bytes: Column, encoding: str) -> Column:
    """Decode a multi-byte encoding with a UDF, since Spark's ``decode`` supports none of them."""

    def to_utf_8(line: bytes) -> bytes:
        try:
            return line.decode(encoding).encode()
        except UnicodeDecodeError:
            return _INVALID_UTF_8_BYTE

    @arrow_udf("binary")
    def recode(lines: pa.Array) -> pa.Array:
        return pa.array(
            [line and to_utf_8(line) for line in lines.to_pylist()], lines.type
        )

    return recode(raw_bytes).cast("string")
