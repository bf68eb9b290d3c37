"""Feature queries over the raw postings, returning all features or individual ones with their source columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.functions.skills import SKILLS, flag_name
from wagewright.operators import features
from wagewright.queries.inputs import raw_postings
from wagewright.queries.sql_parts import (
    FEATURE_COLUMNS_SQL,
    PARSE_ISO_DATE_SQL,
    PARSE_US_DATE_SQL,
)
from wagewright.schema import SALARY_MIDPOINT, SALARY_FROM, SALARY_TO, quote


def add_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seven salary, date and title features to the raw postings."""
    return features.add_features(raw_postings(spark, data_dir))


ADD_FEATURES_SQL = f"SELECT *, {FEATURE_COLUMNS_SQL} FROM job_postings"


def salary_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint of each posting's salary range."""
    return _select_features(spark, data_dir, SALARY_FROM, SALARY_TO, SALARY_MIDPOINT)


SALARY_MIDPOINT_SQL = f"SELECT job_id, salary_range_from, salary_range_to, salary_midpoint FROM ({ADD_FEATURES_SQL})"


def salary_range_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the width of each posting's salary range."""
    return _select_features(
        spark, data_dir, SALARY_FROM, SALARY_TO, "salary_range_width"
    )


SALARY_RANGE_WIDTH_SQL = f"""
SELECT job_id, salary_range_from, salary_range_to, salary_range_width FROM ({ADD_FEATURES_SQL})"""


def salary_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary level of each posting, from entry to executive."""
    return _select_features(spark, data_dir, SALARY_MIDPOINT, "salary_level")


SALARY_LEVEL_SQL = (
    f"SELECT job_id, salary_midpoint, salary_level FROM ({ADD_FEATURES_SQL})"
)


def is_high_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings with a salary midpoint of at least 100,000."""
    return _select_features(spark, data_dir, SALARY_MIDPOINT, "is_high_salary")


IS_HIGH_SALARY_SQL = (
    f"SELECT job_id, salary_midpoint, is_high_salary FROM ({ADD_FEATURES_SQL})"
)


def posting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from ISO-formatted posting dates."""
    return _select_features(
        spark, data_dir, "posting_date", "posting_year", "posting_month"
    )


POSTING_PERIOD_SQL = f"SELECT job_id, posting_date, posting_year, posting_month FROM ({ADD_FEATURES_SQL})"


def title_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each posting's title in code points."""
    return _select_features(spark, data_dir, "business_title", "title_length")


TITLE_LENGTH_SQL = (
    f"SELECT job_id, business_title, title_length FROM ({ADD_FEATURES_SQL})"
)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting date from any of the supported formats."""
    return features.parse_mixed_dates(
        raw_postings(spark, data_dir).select("job_id", "posting_date")
    )


PARSE_MIXED_DATES_SQL = f"""
SELECT job_id, posting_date, coalesce(iso, month_first) AS parsed_date,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN month_first IS NOT NULL THEN 'month_first'
            WHEN coalesce(trim(posting_date, ' '), '') = '' THEN 'missing' ELSE 'unparsed' END AS date_form
FROM (SELECT *, {PARSE_ISO_DATE_SQL} AS iso, {PARSE_US_DATE_SQL} AS month_first FROM job_postings)"""


def select_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free-text column used for skill matching."""
    raw_df = raw_postings(spark, data_dir)
    return raw_df.select("job_id", quote(features.select_text_column(raw_df)))


SELECT_TEXT_COLUMN_SQL = "SELECT job_id, job_description FROM job_postings"


def skill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 flag per technical skill indicating whether each posting's text mentions it."""
    return features.add_skill_flags(raw_postings(spark, data_dir)).selectExpr(
        "job_id", *map(flag_name, SKILLS)
    )


_FLAG_COLUMNS = ", ".join(
    f"coalesce(contains(lower(job_description), lower('{skill}')), false)::INT AS {flag_name(skill)}"
    for skill in SKILLS
)
SKILL_FLAGS_SQL = f"SELECT job_id, {_FLAG_COLUMNS} FROM job_postings"


def _select_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    feature_names = set(columns) & set(features.FEATURES)
    return features.add_features(raw_postings(spark, data_dir), feature_names).select(
        "job_id", *columns
    )
