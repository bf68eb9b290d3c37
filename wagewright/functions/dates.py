"""Strict, time-zone-independent date parsing. Invalid dates become null instead of raising or rolling over."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback formats tried after ISO, keyed by the name used in reports.
EXTRA_DATE_FORMATS = {"month_first": "MM/dd/yyyy"}

_MONTH_NAMES = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]

# The calendar has no year 0000.
_YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_PATTERN = _YEAR_PATTERN + r"-\d{2}-\d{2}"
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": _YEAR_PATTERN,
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d{2}",
    "M": r"\d{1,2}",
    "dd": r"\d{2}",
    "d": r"\d{1,2}",
}


def parse_iso_date(value: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, on its own or followed by 'T' or a space. Return null if it is invalid.

    Leading and trailing spaces and the time of day are ignored. Date and timestamp columns are also accepted.
    """
    text = F.trim(value.cast("string"))
    return F.when(
        text.rlike(rf"\A{ISO_DATE_PATTERN}(?:[T ]|\z)"),
        text.substr(1, 10).try_cast("date"),
    )


def parse_date_with_format(value: Column, date_format: str) -> Column:
    """Parse the trimmed text as a date. Return null unless all of it is a valid date in ``date_format``.

    The format combines ``yyyy``, one of ``M``, ``MM`` and ``MMM`` (English names), and ``d`` or ``dd``
    with literal separators. Unlike ``to_date``, the result does not depend on the session's time zone
    or parser policy, and non-matching text avoids the cost of an exception.
    """
    segments = re.split(r"(y+|M+|d+)", date_format)
    tokens = segments[1::2]
    if sorted(token[0] for token in tokens) != ["M", "d", "y"] or not set(
        tokens
    ) <= set(_FORMAT_TOKEN_PATTERNS):
        raise ValueError(f"Unsupported date format: {date_format!r}")
    body = "".join(
        f"({_FORMAT_TOKEN_PATTERNS[seg]})" if seg in tokens else re.escape(seg)
        for seg in segments
    )
    pattern = rf"\A{body}\z"

    text = F.trim(value.cast("string"))
    parts = {
        token[0]: F.regexp_extract(text, pattern, group)
        for group, token in enumerate(tokens, start=1)
    }
    if "MMM" in tokens:
        parts["M"] = F.find_in_set(F.upper(parts["M"]), F.lit(",".join(_MONTH_NAMES)))
    return F.when(
        text.rlike(pattern),
        F.concat_ws("-", parts["y"], parts["M"], parts["d"]).try_cast("date"),
    )


def parse_mixed_date(
    value: Column, formats: Iterable[str] = tuple(EXTRA_DATE_FORMATS.values())
) -> Column:
    """Parse an ISO date, falling back to the first matching format in ``formats``."""
    return F.coalesce(
        parse_iso_date(value),
        *[parse_date_with_format(value, date_format) for date_format in formats],
    )


def delivery_date() -> Column:
    """Return the arrival date of a feed row. Rows with the same arrival date form one delivery."""
    return F.col("arrived_at").cast("date").alias("delivery_date")
