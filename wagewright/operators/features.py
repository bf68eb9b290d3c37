"""Row-level features derived from postings. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions import dates, salary
from wagewright.functions.skills import SKILLS, flag_name, extract_skills
from wagewright.schema import (
    SALARY_MIDPOINT,
    SALARY_FROM,
    SALARY_TO,
    find_column,
    literal,
    quote,
    require_columns,
    require_salary_bounds,
    get_string_columns,
)

FEATURES = (
    SALARY_MIDPOINT,
    "salary_range_width",
    "salary_level",
    "posting_year",
    "posting_month",
    "is_high_salary",
    "title_length",
)

# Column name substrings that identify text columns to search for skills.
TEXT_COLUMN_HINTS = ("description", "skill", "requirement")

MATCHED_SKILLS = "matched_skills"


def add_features(df: DataFrame, features: Collection[str] = FEATURES) -> DataFrame:
    """Add the salary, date and title features listed in ``features`` (all by default).

    Date and title features are skipped if ``posting_date`` or ``business_title``, respectively, is missing.
    Salaries are used as posted: hourly and daily rates are not annualized.
    """
    unknown_features = set(features) - set(FEATURES)
    if unknown_features:
        raise ValueError(f"Unknown feature(s): {', '.join(sorted(unknown_features))}")
    require_salary_bounds(df)
    low, high = F.col(SALARY_FROM), F.col(SALARY_TO)
    midpoint = salary.midpoint(low, high)
    builders = {
        SALARY_MIDPOINT: lambda: midpoint,
        "salary_range_width": lambda: salary.range_width(low, high),
        "salary_level": lambda: salary.salary_level(midpoint),
        "is_high_salary": lambda: salary.is_high_salary(midpoint),
    }
    if find_column(df, "posting_date"):
        builders["posting_year"] = lambda: F.year(
            dates.parse_iso_date(F.col("posting_date"))
        )
        builders["posting_month"] = lambda: F.month(
            dates.parse_iso_date(F.col("posting_date"))
        )
    if find_column(df, "business_title"):
        builders["title_length"] = lambda: F.length("business_title")
    return df.withColumns(
        {
            name: builders[name]()
            for name in FEATURES
            if name in features and name in builders
        }
    )


def parse_mixed_dates(
    df: DataFrame,
    column: str = "posting_date",
    formats: Mapping[str, str] = dates.EXTRA_DATE_FORMATS,
) -> DataFrame:
    """Add ``parsed_date`` and ``date_form``, trying ISO first and then each of ``formats``.

    ``date_form`` is 'iso', the name of the first matching format, 'missing' for null or blank text, or
    'unparsed'.
    """
    text = F.col(quote(*require_columns(df, column)))
    parsed_dates = {"iso": dates.parse_iso_date(text)}
    parsed_dates |= {
        name: dates.parse_date_with_format(text, date_format)
        for name, date_format in formats.items()
    }
    matched_formats = [
        F.when(parsed_date.isNotNull(), name)
        for name, parsed_date in parsed_dates.items()
    ]
    fallback = F.when(F.trim(text.cast("string")) != "", "unparsed").otherwise(
        "missing"
    )
    return df.withColumns(
        {
            "parsed_date": F.coalesce(*parsed_dates.values()),
            "date_form": F.coalesce(*matched_formats, fallback),
        }
    )


def select_text_column(df: DataFrame, hints: Sequence[str] = TEXT_COLUMN_HINTS) -> str:
    """Return the first string column whose name contains one of ``hints``. Raises ValueError if there is none."""
    for name in get_string_columns(df):
        if any(hint in name.lower() for hint in hints):
            return name
    raise ValueError(
        f"No text to search for skills: no string column has any of {list(hints)} in its name"
    )


def matched_skills(
    df: DataFrame,
    skills: Sequence[str] = SKILLS,
    text_column: str | None = None,
    whole_words: bool = False,
) -> Column:
    """Return the ``matched_skills`` column, an array of the skills mentioned in each posting.

    Reuses the column if ``df`` already has it. This lets a job extract skills once, drop the large text
    column before its first shuffle, and still run the skill reports.
    """
    if MATCHED_SKILLS in df.columns:
        return F.col(MATCHED_SKILLS)
    return extract_skills(
        text_column or select_text_column(df), skills, whole_words
    ).alias(MATCHED_SKILLS)


def add_skill_flags(
    df: DataFrame,
    skills: Sequence[str] = SKILLS,
    text_column: str | None = None,
    whole_words: bool = False,
) -> DataFrame:
    """Add one ``has_<skill>`` column per skill: 1 if the posting's text mentions it, else 0."""
    matched_df = df.withColumn(
        MATCHED_SKILLS, matched_skills(df, skills, text_column, whole_words)
    )
    flag_exprs = [
        f"int(array_contains({MATCHED_SKILLS}, {literal(skill)})) AS {quote(name)}"
        for name, skill in {flag_name(skill): skill for skill in skills}.items()
    ]
    return matched_df.selectExpr(*map(quote, df.columns), *flag_exprs)
