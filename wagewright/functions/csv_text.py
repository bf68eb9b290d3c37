"""Parse RFC 4180 text into records and fields, and strictly cast fields to typed values.

Spark's CSV reader is not suitable for validating external files: it either skips a mismatched header or
fails the whole load, supports one line ending per file and rewrites it inside quoted text, and accepts values
such as '1e3' or '2024-1-5'. These expressions preserve every character so that each record can be validated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from wagewright.functions.dates import ISO_DATE_PATTERN
from wagewright.schema import literal

# All quantifiers are possessive, so matching runs in linear time and does not overflow the stack on long input.
# An unclosed quote extends to the end of the text; a quote that does not open a field is a literal character.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PREFIX = r"\G(?:\A\x{FEFF})?+(?:\r?\n)*+(?!\z)"
_RECORD = rf"{_RECORD_PREFIX}({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTE = re.compile(rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}'.encode())

_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?\d++"),
    (FractionalType, r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"),
    (DateType, ISO_DATE_PATTERN),
)


def records(text: Column) -> Column:
    """Split file contents into raw records, dropping the byte order mark, line endings and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def read_records(file: BinaryIO, max_bytes: int) -> Iterator[bytes]:
    """Stream records, with their line endings, from a file too large to pass to ``records`` as a single value.

    A record over ``max_bytes``, e.g. from an unclosed quote, is replaced by a single-field message giving its size.
    """
    lines, size, in_quotes = [], 0, False
    line = file.readline(max_bytes).removeprefix("\ufeff".encode())
    while line:
        next_line = file.readline(max_bytes)
        in_quotes = (
            bool(_UNCLOSED_QUOTE.fullmatch(b'"' * in_quotes + line))
            if b'"' in line
            else in_quotes
        )
        size += len(line)
        if size <= max_bytes:
            lines.append(line)
        if not next_line or (line.endswith(b"\n") and not in_quotes):
            record = (
                b"".join(lines)
                if size <= max_bytes
                else b"A record of %d bytes is too long to load\n" % size
            )
            if record not in (b"\n", b"\r\n"):
                yield record
            lines, size = [], 0
        line = next_line


def extract_header(text: Column) -> Column:
    """Return the raw header of a file, or an empty string if the file has no records."""
    return F.regexp_extract(text, rf"\A{_RECORD}", 1)


def fields(record: Column) -> Column:
    """Split a raw record into unquoted fields, preserving surrounding whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(
        raw_fields,
        lambda field: F.when(field.startswith('"'), _unquote(field)).otherwise(field),
    )


def cast_field_sql(field: str, data_type: DataType) -> str:
    """Build SQL that casts the SQL expression ``field``, yielding null if it is empty or invalid for the type."""
    if isinstance(data_type, StringType):
        return f"if({field} = '', NULL, {field})"
    cast_sql = f"try_cast({field} AS {data_type.simpleString()})"
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            anchored_pattern = literal(rf"\A{pattern}\z")
            return f"if({field} RLIKE {anchored_pattern}, {cast_sql}, NULL)"
    return cast_sql


def _unquote(field: Column) -> Column:
    return F.replace(
        F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"?', "$1"),
        F.lit('""'),
        F.lit('"'),
    )
