"""Finding every way in which the dates of a column are typed, without being told any.

A vote gives a column one format, but a column that many people typed has several. Each value is
reduced to its shape, with 1 for every digit, and the shapes are counted. ``11/11/1111 1:11`` is
itself a date of its format, so the formats' own patterns can name the shapes, and are tried on the
few distinct ones instead of on every row.

A shape does not show whether the day or the month comes first. A number above 12 does, and those
are counted over the whole column, whatever time of day follows them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    translate,
    when,
)

from dialwright.functions.date_formats import layout_pattern
from dialwright.functions.dates import is_date_text
from dialwright.functions.generators import explode_variants

log = logging.getLogger(__name__)

# Ways of typing a day that can be read in two orders: the usual reading, and the other.
AMBIGUOUS_DATE_FORMATS = {
    "M/D/YYYY": "D/M/YYYY",
    "M/D/YY": "D/M/YY",
    "M-D-YYYY": "D-M-YYYY",
    "D.M.YYYY": "M.D.YYYY",
    "D.M.YY": "M.D.YY",
}
# Those with one reading. The first that fits counts, so "May" is taken for a short name.
UNAMBIGUOUS_DATE_FORMATS = (
    "YYYY-M-D",
    "YYYY/M/D",
    "YYYY.M.D",
    "YYYYMMDD",
    "D-MMM-YYYY",
    "D-MMM-YY",
    "D MMM YYYY",
    "D MMMM YYYY",
    "MMM D, YYYY",
    "MMMM D, YYYY",
)
# What may follow a day. A time with an offset needs a zone, and so has to be declared.
TIME_FORMATS = (
    "",
    " H:mm",
    " H:mm:ss",
    " H:mm:ss.S",
    " h:mm A",
    " h:mm:ss A",
    ", h:mm A",
    "THH:mm",
    "THH:mm:ss",
    "THH:mm:ss.S",
)

_ABOVE_12 = r"(?:1[3-9]|2\d|3[01])[-/.]"
_UP_TO_12 = r"(?:0?[1-9]|1[0-2])[-/.]"


def profile_date_formats(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """The formats other than the standard one in some text columns, from one pass over all rows.

    A row has the ``column_name``, a ``date_format`` and the number of ``dates`` of its shape, real
    or not. ``day_first`` and ``month_first`` count the column's values that prove either order for
    that way of typing a day. The majority decides, and a tie leaves the usual reading and sets
    ``is_guess``. A column has at most one row per way of typing a day and a time.
    """
    text = col("text")
    shape = col("shape")
    day = col("day")
    cells = explode_variants(
        {"column_name": name, "text": col(name).cast("string")} for name in names
    )
    shapes = (
        rows.select(cells)
        .groupBy("column_name", translate(text, "0123456789", "1" * 10).alias("shape"))
        .agg(
            count("*").alias("dates"),
            count_if(text.rlike(rf"\A{_ABOVE_12}{_UP_TO_12}")).alias("day_first"),
            count_if(text.rlike(rf"\A{_UP_TO_12}{_ABOVE_12}")).alias("month_first"),
        )
    )
    days = [*AMBIGUOUS_DATE_FORMATS, *UNAMBIGUOUS_DATE_FORMATS]
    layout = {
        "day": when(
            ~is_date_text(shape),
            _first_matching_format(
                shape, days, after=_any_format_pattern(TIME_FORMATS)
            ),
        ),
        "time": _first_matching_format(
            shape, TIME_FORMATS, before=_any_format_pattern(days)
        ),
    }
    # As generated columns, these cannot be pushed below the aggregation by the filter on them.
    named = shapes.select("*", explode_variants([layout])).filter(day.isNotNull())
    alike = Window.partitionBy("column_name", "day")
    proofs = [
        F.sum(F.sum(name)).over(alike).alias(name)
        for name in ("day_first", "month_first")
    ]
    tallies = named.groupBy("column_name", day, "time").agg(
        F.sum("dates").alias("dates"), *proofs
    )

    day_lead = col("day_first") - col("month_first")
    lead = when(day.startswith("D"), day_lead).otherwise(-day_lead)
    other = coalesce(
        *(when(day == usual, other) for usual, other in AMBIGUOUS_DATE_FORMATS.items())
    )
    return tallies.select(
        "column_name",
        concat(when(lead < 0, other).otherwise(day), "time").alias("date_format"),
        "dates",
        "day_first",
        "month_first",
        (other.isNotNull() & (lead == 0)).alias("is_guess"),
    )


def discover_formats(rows: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    """The formats of ``profile_date_formats`` by column, commonest first.

    A warning names each whose order of day and month is a guess, or is contradicted by some values.
    """
    formats: dict[str, list[str]] = {name: [] for name in names}
    profile = profile_date_formats(rows, names).collect() if names else []
    for found in sorted(profile, key=lambda found: (-found.dates, found.date_format)):
        formats[found.column_name].append(found.date_format)
        if found.is_guess or min(found.day_first, found.month_first):
            log.warning(
                "%(column_name)s is read as %(date_format)s, with %(day_first)d values that have "
                "the day first and %(month_first)d the month",
                found.asDict(),
            )
    return formats


def _any_format_pattern(layouts: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(layout_pattern, layouts))})"


def _first_matching_format(
    shape: Column, layouts: Iterable[str], before: str = "", after: str = ""
) -> Column:
    patterns = {
        layout: rf"\A{before}{layout_pattern(layout)}{after}\z" for layout in layouts
    }
    return coalesce(
        *(when(shape.rlike(fits), layout) for layout, fits in patterns.items())
    )
