"""Strictly parse dates and timestamps against a list of formats, independent of the session time zone.

In a format, yyyy, MM, dd, HH, mm and ss match exactly that many digits, and all other characters are literals.
Spark's built-in patterns also accept signs and longer years, and fail the job on text only the legacy parser accepts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, try_make_timestamp_ntz, when

from tillhouse.functions.quoting import escape_regex

TimeType = Literal["date", "timestamp"]

# The regex for each format token, ordered from year to second.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def _parse_with_format(text: Column, time_format: str) -> Column:
    """Parse ``text`` as a timestamp, returning null unless it fully matches the format and is a valid date."""
    segments = re.split(f"({'|'.join(_FORMAT_TOKEN_PATTERNS)})", time_format)
    tokens = segments[1::2]
    if len(set(tokens)) < len(tokens) or not {"yyyy", "MM", "dd"} <= set(tokens):
        raise ValueError(
            f"{time_format!r} must hold yyyy, MM and dd, and no part twice"
        )
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(segment) or escape_regex(segment)
        for segment in segments
    )
    fields = [
        (
            substring(text, time_format.index(token) + 1, len(token)).try_cast("int")
            if token in tokens
            else lit(0)
        )
        for token in _FORMAT_TOKEN_PATTERNS
    ]
    return when(text.rlike(rf"\A{pattern}\z"), try_make_timestamp_ntz(*fields))


def parse_time(
    text: Column, formats: Sequence[str], as_type: TimeType = "timestamp"
) -> Column:
    """Parse ``text`` as a date or ``timestamp_ntz`` using the first matching format, or return null if none match."""
    timestamp = coalesce(
        *[_parse_with_format(text, time_format) for time_format in formats], lit(None)
    )
    return timestamp.cast({"date": "date", "timestamp": "timestamp_ntz"}[as_type])


def matched_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the format that ``parse_time`` uses for ``text``, or null if none match."""
    matches = [
        when(_parse_with_format(text, time_format).isNotNull(), time_format)
        for time_format in formats
    ]
    return coalesce(*matches, lit(None).cast("string"))
