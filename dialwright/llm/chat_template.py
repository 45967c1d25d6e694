"""Chat template markers that delimit turns, and escaping that keeps them out of turn content.

A user turn is ``[INST]text[/INST]``, an assistant turn is ``[ANSWER]text</s>``, a system turn is
``[SYSTEM]text[/SYSTEM]``, and any other role uses ``[ROLE]role[SAYS]text[/ROLE]``. Within roles and
texts, backslashes are doubled and markers are escaped with a backslash after their first character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

ASSISTANT = "assistant"
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
# Ordered by token id. Marker ids start after the last vocabulary id.
MARKERS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    """Escape backslashes and markers so that the text contains no literal marker."""
    # A leading character class cheaply skips characters that cannot start a marker.
    first_chars = re.escape("".join(sorted({"\\", *(marker[0] for marker in MARKERS)})))
    lookarounds = (
        f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})" for marker in MARKERS
    )
    needs_escape = "|".join([r"(?<=\\)", *lookarounds])
    return regexp_replace(text, f"[{first_chars}](?:{needs_escape})", r"$0\\")


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    parts = _MARKER_PATTERN.split(formatted)
    role_marker, text_marker, _ = OTHER_ROLE_MARKERS
    turns, other_role = [], ""
    for marker, text in zip(parts[1::2], map(unescape, parts[2::2]), strict=True):
        if marker == role_marker:
            other_role = text
        elif marker == text_marker:
            turns.append((other_role, text))
        elif marker in _ROLE_BY_OPENING_MARKER:
            turns.append((_ROLE_BY_OPENING_MARKER[marker], text))
    return turns
