"""Other ways of typing a date than ``YYYY-MM-DD``, such as ``MM/DD/YYYY HH:mm``.

A format is compiled to a pattern that reorders the text for a plain cast. Spark's own parsers would
apply the session's time zone, and raise on texts that only its older parser accepts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import accumulate, groupby, product
from operator import or_
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    convert_timezone,
    hour,
    lit,
    make_dt_interval,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    when,
)

from dialwright.periods import ONE_DAY, days_in_range

# Non-ISO date formats that sales reps commonly enter.
DECLARED_FORMATS = ("MM/DD/YYYY", "DD.MM.YYYY")

# Candidates for inferring a column's date format. Ties go to the format listed first.
COMMON_FORMATS = tuple(
    date_format + time_format
    for date_format in ("YYYY-MM-DD", "M/D/YYYY", "D/M/YYYY", "D.M.YYYY")
    for time_format in ("", " H:mm", " H:mm:ss", " h:mm A")
)

_FULL_MONTH_NAMES = (
    """January February March April May June July August September October November
    December""".split()
)
_MONTH_NAMES = [name[:3] for name in _FULL_MONTH_NAMES]
_CENTURY = "20"

# Format token -> (field name, regex). Leading zeros are optional for single-letter tokens.
_DAY_FIELDS = {
    "YYYY": ("year", r"(?!0000)\d{4}"),
    "YY": ("year", r"\d\d"),
    "MMMM": ("month", "|".join(_FULL_MONTH_NAMES)),
    "MMM": ("month", "|".join(_MONTH_NAMES)),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "DD": ("day", r"\d\d"),
    "D": ("day", r"\d\d?"),
}
_TIME_FIELDS = {
    "HH": ("hour", r"[01]\d|2[0-3]"),
    "H": ("hour", r"[01]?\d|2[0-3]"),
    "hh": ("hour", r"0[1-9]|1[0-2]"),
    "h": ("hour", r"0?[1-9]|1[0-2]"),
    "mm": ("minute", r"[0-5]\d"),
    "ss": ("second", r"[0-5]\d"),
    "S": ("fraction", r"\d{1,9}"),
    "A": ("half", r"[AP]M"),
    "X": ("offset", r"Z|[+-](?:0\d|1[0-4])(?::?[0-5]\d)?"),
}
_FIELDS = _DAY_FIELDS | _TIME_FIELDS
# Fixed-width fields whose values are always as long as their token.
_ZERO_PADDED_FIELDS = ("YYYY", "YY", "MM", "DD", "HH", "mm", "ss")
_TIME_MARK, _ZONE_MARK = "T", " in "
# Maximum date shift when converting a timestamp with a UTC offset to another time zone.
_TIMEZONE_MARGIN = 2 * ONE_DAY

# Maximum number of date strings in a pushdown filter. Above this, shorter prefixes are matched.
_MAX_DATE_STRINGS = 128


@dataclass(frozen=True)
class DateFormat:
    """A validated date format: field tokens, literal text and an optional target time zone."""

    pieces: tuple[str, ...]
    zone: str | None = None

    @classmethod
    def named(cls, name: str) -> DateFormat:
        """Validate and compile a format string.

        A format requires a year (``YYYY``, or ``YY`` from 2000), a month (``MM``, ``M``, ``MMM``
        for ``Jan`` or ``MMMM`` for ``January``) and a day (``DD``, ``D``). A time requires an hour
        (``HH``, ``H``, or ``hh``, ``h`` with ``A`` for AM/PM) and ``mm``. It may include ``ss``,
        and ``S`` for fractional seconds, which are truncated. ``T`` is a literal.

        ``X`` is a UTC offset such as ``Z``, ``+0100`` or ``-05:00``. The day and month of such a
        timestamp depend on the team's time zone, so the format must end with that zone, as in
        ``YYYY-MM-DDTHH:mm:ss.SX in America/Chicago``. Values are converted to local time there.

        Raises:
            ValueError: A token or time zone is invalid, or a field is missing or duplicated.
        """
        layout, _, zone = name.partition(_ZONE_MARK)
        tokens = _pieces(layout)
        alpha_tokens = [
            token for token in tokens if token.isascii() and token.isalpha()
        ]
        if unknown := [
            token for token in alpha_tokens if token not in (*_FIELDS, _TIME_MARK)
        ]:
            raise ValueError(
                f"the date format {name!r} has unknown letters: {', '.join(unknown)}"
            )

        fields = [_FIELDS[token][0] for token in tokens if token in _FIELDS]
        required = ["year", "month", "day"]
        if any(token in _TIME_FIELDS for token in tokens):
            required += ["hour", "minute"]
        required += ["second"] * ("ss" in tokens or "S" in tokens) + ["fraction"] * (
            "S" in tokens
        )
        required += ["half"] * ("h" in tokens or "hh" in tokens) + ["offset"] * (
            "X" in tokens
        )
        if sorted(fields) != sorted(required):
            raise ValueError(
                f"the date format {name!r} needs exactly: {', '.join(required)}"
            )
        if ("X" in tokens) != bool(zone):
            raise ValueError(
                f"the date format {name!r} needs both X and 'in ZONE', or neither"
            )
        try:
            return cls(tokens, ZoneInfo(zone).key if zone else None)
        except (ZoneInfoNotFoundError, OSError) as error:
            raise ValueError(f"the date format {name!r} has an unknown zone") from error

    def parse(self, text: Column) -> Column:
        """Parse the entire string as a date or ``timestamp_ntz``, returning null if invalid."""
        if all(
            token in _ZERO_PADDED_FIELDS for token in self.pieces if token in _FIELDS
        ):
            return self._parse_by_position(text)
        pattern = self._pattern()
        century = _CENTURY if "YY" in self.pieces else ""
        second = "${second}" if "ss" in self.pieces else "00"
        time_template = " ${hour}:${minute}:" + second if "mm" in self.pieces else ""
        normalized = regexp_replace(
            text, pattern, century + "${year}-${month}-${day}" + time_template
        )
        if "MMM" in self.pieces or "MMMM" in self.pieces:
            month = self._field(text, "month")
            month_number = array_position(
                lit(_MONTH_NAMES), substring(month, 1, len("MMM"))
            )
            normalized = replace(normalized, month, month_number.cast("string"))

        value = normalized.try_cast("timestamp_ntz" if time_template else "date")
        if "A" in self.pieces:
            is_pm = self._field(text, "half") == "PM"
            is_twelve = hour(value) == 12
            value += make_dt_interval(
                hours=12 * (is_pm.cast("int") - is_twelve.cast("int"))
            )
        if self.zone:
            offset = nullif(self._field(text, "offset"), lit(""))
            value = convert_timezone(offset, lit(self.zone), value)
        return when(text.rlike(pattern), value)

    def may_name(self, text: Column, start_date: date, end_date: date) -> Column:
        """Build a Parquet pushdown predicate for a date range, with no false negatives."""
        if self.zone:
            start_date = start_date - _TIMEZONE_MARGIN
            end_date = end_date + _TIMEZONE_MARGIN
        groups = (
            list(group) for _, group in groupby(self.pieces, _TIME_FIELDS.__contains__)
        )
        group_index, tokens = next(
            item for item in enumerate(groups) if _DAY_FIELDS.keys() & item[1]
        )
        while (
            len(date_strings := _enumerate_date_strings(tokens, start_date, end_date))
            > _MAX_DATE_STRINGS
        ):
            tokens.pop()
        match_fn = text.contains if group_index else text.startswith
        return reduce(or_, map(match_fn, sorted(date_strings)), lit(False))

    def _parse_by_position(self, text: Column) -> Column:
        """Parse fixed-width fields with substrings, which is much faster than regex replacement."""
        starts = accumulate(map(len, self.pieces), initial=1)
        fields = {
            token: substring(text, start, len(token))
            for token, start in zip(self.pieces, starts, strict=False)
        }
        year = [lit(_CENTURY), fields["YY"]] if "YY" in fields else [fields["YYYY"]]
        parts = [*year, lit("-"), fields["MM"], lit("-"), fields["DD"]]
        if "mm" in fields:
            parts += [lit(" "), fields["HH"], lit(":"), fields["mm"]]
            parts += [lit(":"), fields["ss"]] if "ss" in fields else [lit(":00")]
        value = concat(*parts).try_cast("timestamp_ntz" if "mm" in fields else "date")
        has_expected_length = octet_length(text) == len("".join(self.pieces).encode())
        return when(has_expected_length & text.rlike(self._pattern()), value)

    def _field(self, text: Column, name: str) -> Column:
        fields = [_FIELDS[token][0] for token in self.pieces if token in _FIELDS]
        return regexp_extract(text, self._pattern(), fields.index(name) + 1)

    def _pattern(self) -> str:
        parts = (
            (
                "(?<{}>{})".format(*_FIELDS[token])
                if token in _FIELDS
                else re.escape(token)
            )
            for token in self.pieces
        )
        return rf"\A{''.join(parts)}\z"


def layout_pattern(layout: str) -> str:
    """Build an unanchored regex for a full or partial format, for use in larger patterns."""
    tokens = _pieces(layout)
    return "".join(
        f"(?:{_FIELDS[token][1]})" if token in _FIELDS else re.escape(token)
        for token in tokens
    )


def _pieces(layout: str) -> tuple[str, ...]:
    return tuple(match[0] for match in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", layout))


def _enumerate_date_strings(
    tokens: Sequence[str], start_date: date, end_date: date
) -> set[str]:
    date_strings = set()
    for day in days_in_range(start_date, end_date):
        year, month, day_of_month = day.isoformat().split("-")
        token_values = {
            "YYYY": [year],
            "YY": [year[len(_CENTURY) :]],
            "MMMM": [_FULL_MONTH_NAMES[day.month - 1]],
            "MMM": [_MONTH_NAMES[day.month - 1]],
            "MM": [month],
            "M": [month, str(day.month)],
            "DD": [day_of_month],
            "D": [day_of_month, str(day.day)],
        }
        date_strings.update(
            map(
                "".join,
                product(*(token_values.get(token, [token]) for token in tokens)),
            )
        )
    return date_strings


def parse_declared_format(text: Column, format_name: str) -> Column:
    """Parse text as a date or timestamp in the given format, returning null if invalid."""
    return DateFormat.named(format_name).parse(text)


def normalize_date_text(text: Column, formats: Sequence[str]) -> Column:
    """Convert to ``YYYY-MM-DD[ HH:MM:SS]`` using the first matching format, else keep the text."""
    return coalesce(
        *(parse_declared_format(text, name).cast("string") for name in formats), text
    )


def date_range_prefilter(
    text: Column, formats: Sequence[str], start_date: date, end_date: date
) -> Column:
    """Build a prefilter that keeps all raw text ``normalize_date_text`` maps into a date range.

    It compares the raw column with literals, so unlike the exact filter it can be pushed down.
    """
    in_range = (text >= start_date.isoformat()) & (
        text < (end_date + ONE_DAY).isoformat()
    )
    format_predicates = (
        DateFormat.named(name).may_name(text, start_date, end_date) for name in formats
    )
    return reduce(or_, format_predicates, in_range)
