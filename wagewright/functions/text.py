"""Normalize, tokenize and search names and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are Unicode letters and decimal digits.
WORD_CHARACTER = r"\p{javaLetterOrDigit}"


def standard_name(name: Column) -> Column:
    """Standardize a column name stored as a value: trim whitespace and replace inner spaces with underscores."""
    trim_pattern = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
    return F.translate(F.regexp_replace(name, trim_pattern, ""), " ", "_")


def normalize_spelling(text: Column) -> Column:
    """Lowercase the text, replace '&' with 'and' and collapse whitespace so that spelling variants match."""
    normalized = F.replace(F.lower(text), F.lit("&"), F.lit("and"))
    return F.trim(F.regexp_replace(normalized, r"[ \t\n\r\xA0]+", " "))


def words(text: Column) -> Column:
    """Tokenize ``text`` into runs of letters and digits, preserving order."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def whole_term_pattern(term: Column) -> Column:
    """Build a regex that matches ``term`` literally, with no adjacent letter or digit."""
    escaped = F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    # A literal prefix lets the regex engine skip ahead. The lookbehind spans up to two UTF-16 code units
    # because a letter can be a surrogate pair.
    return F.concat(
        escaped,
        F.lit(f"(?<!{WORD_CHARACTER}{{1,2}}"),
        escaped,
        F.lit(f")(?!{WORD_CHARACTER})"),
    )


def contains_term(text: Column, term: Column) -> Column:
    """Check whether ``text`` contains ``term`` as whole words. A cheap substring check runs before the regex."""
    return text.contains(term) & F.regexp_like(text, whole_term_pattern(term))


def sentences(text: Column) -> Column:
    """Split ``text`` into sentences and lines, dropping the delimiters."""
    for terminator in ".!?":
        text = F.replace(text, F.lit(f"{terminator} "), F.lit("\n"))
    # Splitting on a single literal character is several times faster than splitting on a regex.
    return F.split(text, "\n")
