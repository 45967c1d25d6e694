"""Parallel parsing and strict validation of CSV files with a header row.

Spark's CSV source reads each file in a single task in multiline mode, treats everything after an
unclosed quote as one field, and drops extra fields. This module instead reads files as splittable
text and merges only the lines that belong to multiline records.

Whether a line starts inside a quoted field depends on all preceding lines. However, each line is a
transition function over the two quote states, and these functions compose. A prefix scan over the
few lines that can change the state therefore gives the same result as a sequential parser.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    getbit,
    lit,
    make_valid_utf8,
    map_from_entries,
    pmod,
    regexp_count,
    rtrim,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from dialwright.functions import csv_text
from dialwright.functions.generators import explode_variants
from dialwright.operators.sequences import (
    next_value,
    previous_non_null,
    running_total,
    scan_groups,
)
from dialwright.operators.skew import HotKeys, materialize_and_join_lookup
from dialwright.sources.csv_dialects import Dialect
from dialwright.sources.file_order import (
    POSITION_COLUMN,
    number_in_file_order,
    assign_global_positions,
)
from dialwright.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# A quote that is not closed within this many lines is reported as unclosed.
MAX_RECORD_LINES = 100_000
MAX_HEADER_LINES = 1_000

# Line bitmaps and record numbering use blocks of 64 words of 64 bits, with one bit per line.
_WORD_SHIFT, _BLOCK_SHIFT, _LAST_BIT = 6, 12, 63


class MalformedExportError(ValueError):
    """Raised when a CSV file cannot be read without losing rows or values."""


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file, or a directory of CSV files that share a header.

    Attributes:
        lines: The ``_text`` of each line, with its ``_file`` and the ``_split`` that it starts in.
        header: The raw column names.
        dialect: The CSV dialect of the files.
    """

    lines: DataFrame
    header: list[str]
    dialect: Dialect

    @classmethod
    def at(
        cls, spark: SparkSession, path: str | list[str], dialect: Dialect
    ) -> CsvFiles:
        """Open the files at ``path`` and parse the header from one of them."""
        lines_df = dialect.read_lines(spark, path)
        charset = dialect.character_set
        first_splits_df = lines_df.filter(col("_split") == 0).withColumns(
            {
                "garbled": charset.is_garbled(col("_text")),
                "goes_on": csv_text.opens_quote(col("_text"), dialect.delimiter),
            }
        )
        first_line = first_splits_df.filter(~_is_blank(dialect)).first()
        if first_line is None:
            return cls(lines_df, [], dialect)
        if first_line.garbled:
            raise MalformedExportError(
                f"{first_line['_file']}: its header is not {charset.name}"
            )
        header_file_df = first_splits_df.filter(col("_file") == first_line["_file"])
        head = (
            header_file_df.take(MAX_HEADER_LINES)
            if first_line.goes_on
            else [first_line]
        )
        try:
            header_lines = (
                line["_text"] + dialect.line_end
                for line in head[head.index(first_line) :]
            )
            header = next(
                csv.reader(header_lines, delimiter=dialect.delimiter, strict=True)
            )
        except csv.Error as error:
            raise MalformedExportError(
                f"{first_line['_file']} has a broken header: {error}"
            ) from error
        return cls(lines_df, header, dialect)

    def records(
        self, column_names: Sequence[str], *, multi_line: bool, numbered: bool
    ) -> DataFrame:
        """Parse all records into the given string columns, ready for ``validate_records``.

        Null tokens become null. If ``numbered`` is true, ``POSITION_COLUMN`` holds each record's
        1-based position across the files. Splitting records into fields is the expensive step, so
        the result is materialized and later passes read only the columns they need.
        """

        def parse_multiline_records() -> DataFrame:
            records_df = self._parsed(
                _merge_multiline_records(
                    number_in_file_order(self.lines), self.dialect
                ),
                column_names,
            )
            return _number_within_blocks(records_df) if numbered else records_df

        opens_quote = csv_text.opens_quote(col("_text"), self.dialect.delimiter)
        if multi_line and not self.lines.filter(opens_quote).isEmpty():
            materialized_df = materialize_with_cleanup(
                self.lines.sparkSession, parse_multiline_records, "export"
            )
            return (
                _renumber_consecutively(materialized_df)
                if numbered
                else materialized_df
            )
        records_df = self._parsed(self.lines, column_names)
        if numbered:
            return number_in_file_order(records_df, header_rows=1)
        return materialize(records_df, "export")

    def screened(
        self, column_names: Sequence[str], *, numbered: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the valid ``records``, and the rejects as ``(file, line, lines, reason, record)``.

        The reject reason is the first that applies:

        - ``other_header``: the file lacks the expected header, so its columns are unknown.
        - ``open_quote``: a quote on this or an earlier line is never closed, so the line may be a
          fragment of a multiline field.
        - ``undecodable``: the record has bytes that are invalid in the file's encoding.
        - ``broken_quote``: text follows a closing quote.
        - ``surplus_fields``: the record has more fields than the header.
        """
        position = col(POSITION_COLUMN)
        delimiter = self.dialect.delimiter
        merged_df = materialize(
            _merge_multiline_records(number_in_file_order(self.lines), self.dialect),
            "export",
        )
        file_stats_df = merged_df.groupBy("_file").agg(
            F.min(position).alias("_start"),
            bool_or(self._is_header()).alias("_has_header"),
            F.min(
                when(csv_text.opens_quote(_record_text(), delimiter), position)
            ).alias("_torn_at"),
        )
        reject_reason = (
            when(~col("_has_header"), "other_header")
            .when(position >= col("_torn_at"), "open_quote")
            .when(self.dialect.character_set.is_garbled(_record_text()), "undecodable")
            .when(
                csv_text.is_valid_record(_record_text(), len(column_names), delimiter),
                None,
            )
            .when(
                csv_text.is_valid_record(_record_text(), None, delimiter),
                "surplus_fields",
            )
            .otherwise("broken_quote")
        )
        joined_df = materialize_and_join_lookup(
            merged_df.filter(~_is_blank(self.dialect)), file_stats_df, ["_file"]
        )
        record = make_valid_utf8(_record_text())
        rejects_df = joined_df.filter(reject_reason.isNotNull()).select(
            col("_file").alias("file"),
            (position - col("_start") + 1).alias("line"),
            (regexp_count(record, lit(self.dialect.line_end)) + 1).alias("lines"),
            reject_reason.alias("reason"),
            record.alias("record"),
        )
        valid_df = self._parsed(
            joined_df.filter(reject_reason.isNull()).select(*merged_df.columns),
            column_names,
        )
        materialized_df = materialize(
            _number_within_blocks(valid_df) if numbered else valid_df, "export"
        )
        return (
            _renumber_consecutively(materialized_df) if numbered else materialized_df
        ), rejects_df

    def _is_header(self) -> Column:
        name_patterns = (re.escape(name).replace('"', '""?') for name in self.header)
        header_pattern = f"[{self.dialect.delimiter}]".join(
            f'"?{pattern}"?' for pattern in name_patterns
        )
        return _record_text().rlike(rf"(?iu)\A{header_pattern}\z")

    def _parsed(self, lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
        text = _record_text()
        delimiter = self.dialect.delimiter
        charset = self.dialect.character_set
        fields = col("_fields")
        has_quote = col("_has_quote")
        fields_df = (
            lines_df.filter(~_is_blank(self.dialect))
            .withColumn("_has_quote", col("_text").contains('"'))
            .withColumn("_fields", csv_text.split_fields(text, delimiter, has_quote))
        )
        values = {
            name: csv_text.null_if_null_word(get(fields, i))
            for i, name in enumerate(column_names)
        }
        # A record without quotes or line feeds only needs its field count checked.
        needs_full_check = has_quote | (
            self.dialect.line_end != "\n" and text.contains("\n")
        )
        is_valid = csv_text.is_valid_record(text, len(column_names), delimiter)
        is_malformed = when(needs_full_check, ~is_valid).otherwise(
            size(fields) > len(column_names)
        )
        error_reason = when(
            charset.is_garbled(text), f"has bytes that are not {charset.name}"
        ).when(is_malformed, "has a broken quote or surplus fields")
        snippet = make_valid_utf8(text).substr(1, 80)
        error_message = concat(lit("a record "), error_reason, lit(": "), snippet)
        # The generator blocks predicate pushdown, so downstream filters do not re-parse the record.
        return fields_df.select(
            *lines_df.drop("_text").columns,
            self._is_header().alias("_is_header"),
            when(error_reason.isNotNull(), error_message).alias("_fault"),
            explode_variants([values]),
        )


def validate_records(
    records_df: DataFrame, conditions: Sequence[Column]
) -> tuple[DataFrame, list[int]]:
    """Validate records in one pass; return the non-header rows and a match count per condition.

    Raises:
        MalformedExportError: A file has a mismatched header, undecodable bytes, an unclosed quote,
            text after a closing quote, or a record with extra fields. The message names the file.
    """
    is_data = ~col("_is_header")
    counts = {
        f"_{i}": count_if(is_data & condition) for i, condition in enumerate(conditions)
    }
    header_error = when(
        bool_and("_is_data"), "its CSV header does not conform to the others"
    )
    file_error = coalesce(header_error, F.min("_fault"))
    # Spark uses a sort aggregate for min() on strings, so pre-aggregate to reduce its input.
    error_message, *totals = (
        records_df.groupBy("_file", "_fault")
        .agg(
            bool_and(is_data).alias("_is_data"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
        .groupBy("_file")
        .agg(file_error.alias("_fault"), *(F.sum(name).alias(name) for name in counts))
        .agg(F.min(concat("_file", lit(": "), "_fault")), *map(F.sum, counts))
        .first()
    )
    if error_message:
        raise MalformedExportError(error_message)
    return records_df.filter(is_data), [total or 0 for total in totals]


def _record_text() -> Column:
    text = col("_text")
    # rtrim scans the whole string, even if there is nothing to trim.
    return when(text.endswith("\r"), rtrim(text, lit("\r"))).otherwise(text)


def _is_blank(dialect: Dialect) -> Column:
    whitespace = " \t\r".replace(dialect.delimiter, "")
    # The comparison rules out most lines by their first byte, before the regex runs.
    return (col("_text") < "!") & col("_text").rlike(rf"\A[{whitespace}]*+\z")


def _find_multiline_spans(lines_df: DataFrame, delimiter: str) -> DataFrame:
    """Find each multiline record's ``first`` and ``last`` line; ``last`` is null if unterminated.

    A line that only opens a quote always ends inside a quoted field, and one that only closes a
    quote always ends outside. A line that could do either toggles the state. The state before a
    line is therefore the last state that was set, flipped once for each toggle since.
    """
    text = col("_text")
    line_number = col(POSITION_COLUMN)
    quote_flags = (
        csv_text.opens_quote(text, delimiter).alias("opens"),
        csv_text.closes_quote(text, delimiter).alias("closes"),
    )
    opens, closes = col("opens"), col("closes")
    quoted_df = lines_df.filter(text.contains('"')).select(
        "_file", line_number, *quote_flags
    )
    candidates_df, (n_candidates,) = materialize_with_metrics(
        quoted_df.filter(opens | closes), "quotes", count("*")
    )
    hot_keys = HotKeys.of(candidates_df, ["_file"], at_most=n_candidates)

    toggle = (opens & closes).cast("int")
    toggle_counts_df = scan_groups(
        candidates_df, hot_keys, [POSITION_COLUMN], swaps=running_total(toggle)
    )
    base_state = when(opens != closes, opens.cast("int") - col("swaps"))
    states_df = scan_groups(
        toggle_counts_df,
        hot_keys,
        [POSITION_COLUMN],
        last_set=previous_non_null(base_state),
    )
    starts_in_quotes = (
        pmod(coalesce("last_set", lit(0)) + col("swaps") - toggle, lit(2)) == 1
    )
    transitions_df = states_df.filter(when(starts_in_quotes, closes).otherwise(opens))
    paired_df = scan_groups(
        transitions_df, hot_keys, [POSITION_COLUMN], last=next_value(line_number)
    )
    return paired_df.filter(~starts_in_quotes).select(
        "_file", line_number.alias("first"), "last"
    )


def _merge_multiline_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Merge each record's lines. A line whose quote never closes stays separate and malformed."""
    text = col("_text")
    line_number = col(POSITION_COLUMN)
    spans_df = materialize(
        _find_multiline_spans(lines_df, dialect.delimiter)
        .filter(col("last") - col("first") < MAX_RECORD_LINES)
        .select("first", explode(sequence("first", "last")).alias(POSITION_COLUMN)),
        "spans",
    )
    multiline_df, single_line_df = _split_by_position(
        lines_df.select("_file", line_number, text), spans_df
    )
    sorted_lines = sort_array(collect_list(struct(line_number, text)))["_text"]
    by_record = multiline_df.join(spans_df.hint("merge"), POSITION_COLUMN).groupBy(
        "_file", "first"
    )
    return single_line_df.union(
        by_record.agg(array_join(sorted_lines, dialect.line_end))
    )


def _split_by_position(
    lines_df: DataFrame, positions_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those whose ``POSITION_COLUMN`` is in ``positions_df`` and the rest.

    The positions are encoded as a bitmap, which is small enough to broadcast for hundreds of
    millions of lines regardless of how many are selected. This avoids shuffling the lines.
    """
    word_index = (
        shiftright(POSITION_COLUMN, _WORD_SHIFT).bitwiseAND(_LAST_BIT).cast("int")
    )
    bit_index = col(POSITION_COLUMN).bitwiseAND(_LAST_BIT).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    word_indices = sequence(lit(0), lit(_LAST_BIT))
    bitmap_df = (
        positions_df.groupBy(_block_id(), word_index.alias("word"))
        .agg(bitmask.alias("bits"))
        .groupBy("_block")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("_words"))
        .withColumn(
            "_words", transform(word_indices, lambda i: try_element_at("_words", i))
        )
    )
    joined_df = materialize_and_join_lookup(
        lines_df.select("*", _block_id()), bitmap_df, ["_block"]
    )
    is_selected = getbit(coalesce(get("_words", word_index), lit(0)), bit_index) == 1
    return tuple(
        joined_df.filter(condition).select(*lines_df.columns)
        for condition in (is_selected, ~is_selected)
    )


def _block_id() -> Column:
    return shiftright(POSITION_COLUMN, _BLOCK_SHIFT).alias("_block")


def _number_within_blocks(records_df: DataFrame) -> DataFrame:
    """Replace starting line numbers with record numbers per ``_block``, not counting headers."""
    running_count = running_total((~col("_is_header")).cast("int"))
    position_in_block = running_count.within(
        Window.partitionBy("_block").orderBy(POSITION_COLUMN)
    )
    return records_df.select("*", _block_id()).withColumn(
        POSITION_COLUMN, position_in_block
    )


def _renumber_consecutively(materialized_df: DataFrame) -> DataFrame:
    """Assign global positions to the materialized output of ``_number_within_blocks``."""
    return assign_global_positions(
        materialized_df, ["_block"], col(POSITION_COLUMN), F.max(POSITION_COLUMN)
    ).drop("_block")
