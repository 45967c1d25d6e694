"""Support for CSV exports whose files differ in schema or dialect.

Over time, columns in a CRM report are added, dropped and reordered, and some deliveries are
re-saved from a spreadsheet. Files with the same first line share a layout, and even a very large
directory has only a few layouts. Files are therefore grouped by that line, each group is read in
parallel as a separate export, and the groups are unioned by column name without shuffling records.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    decode,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from dialwright.sources.csv_files import MalformedExportError
from dialwright.sources.file_order import (
    POSITION_COLUMN,
    assign_global_positions,
    with_split_metadata,
)

# Each layout adds a branch to the query plan. Exceeding this limit suggests files without headers.
MAX_LAYOUTS = 64

# Matches the bytes of a blank line in any encoding, with an optional UTF-16 byte order mark.
_BLANK_LINE_PATTERN = r"\A(?:\xFF\xFE|\xFE\xFF)?[ \t\x00]*+\z"


def group_files_by_layout(
    spark: SparkSession, path: str | list[str]
) -> list[list[str]]:
    """Return the paths of non-blank files, sorted by name and grouped by their first line.

    The collected lists are no larger than the file index Spark already keeps to plan the scan.

    Raises:
        MalformedExportError: There are more than ``MAX_LAYOUTS`` groups.
    """
    latin1_text = decode(col("value").cast("binary"), "ISO-8859-1")
    header_hashes_df = (
        with_split_metadata(spark.read.text(path))
        .filter((col("_split") == 0) & ~latin1_text.rlike(_BLANK_LINE_PATTERN))
        .withColumn("at", monotonically_increasing_id())
        .groupBy("_file")
        .agg(min_by(xxhash64("value"), "at"))
    )
    groups: dict[int, list[str]] = {}
    for file_uri, header_hash in sorted(header_hashes_df.collect()):
        groups.setdefault(header_hash, []).append(_to_literal_path(file_uri))
    if len(groups) > MAX_LAYOUTS:
        outlier_path = min(groups.values(), key=len)[0]
        raise MalformedExportError(
            f"the files have {len(groups)} layouts; has {outlier_path} a header?"
        )
    return list(groups.values())


def union_layouts(layout_dfs: Sequence[DataFrame], *, numbered: bool) -> DataFrame:
    """Union the ``CsvFiles.records`` of several layouts by name, filling missing columns with null.

    If ``numbered`` is true, positions are renumbered across all files in file name order.
    """
    records_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), layout_dfs
    )
    if not numbered or len(layout_dfs) == 1:
        return records_df
    row_count = count_if(~col("_is_header"))
    return assign_global_positions(
        records_df, ["_file"], col(POSITION_COLUMN), row_count
    )


def _to_literal_path(uri: str) -> str:
    """Decode a file URI from a scan and escape glob characters so it matches only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
