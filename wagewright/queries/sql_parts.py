"""DuckDB SQL fragments shared by the ``_SQL`` statements in the query modules."""

from __future__ import annotations

from pyspark.sql.types import StringType

from wagewright.functions.skills import SKILLS
from wagewright.schema import POSTING_SCHEMA

POSTING_COLUMNS = POSTING_SCHEMA.names
STRING_COLUMNS = [
    field.name for field in POSTING_SCHEMA if field.dataType == StringType()
]
SALARY_BOUND_COLUMNS = ("salary_range_from", "salary_range_to")
KEY_CATEGORICAL_COLUMNS = (
    "job_category",
    "full_time_part_time_indicator",
    "career_level",
    "agency",
)

POSTING_COLUMNS_SQL = ", ".join(POSTING_COLUMNS)
FILL_SALARY_BOUNDS_SQL = ", ".join(
    f"CASE WHEN isnan({name}) THEN 0 ELSE coalesce({name}, 0) END AS {name}"
    for name in SALARY_BOUND_COLUMNS
)
CLEAN_STRINGS_SQL = ", ".join(
    f"trim(coalesce({name}, 'Unknown'), ' ') AS {name}" for name in STRING_COLUMNS
)
CLEANED_COLUMNS_SQL = f"* REPLACE ({FILL_SALARY_BOUNDS_SQL}, {CLEAN_STRINGS_SQL})"

HAS_SALARY_SQL = f"coalesce({' OR '.join(f'({name} > 0 AND NOT isnan({name}))' for name in SALARY_BOUND_COLUMNS)}, false)"
DEFECT_PREDICATES = {
    "missing_salary": " OR ".join(
        f"{name} IS NULL OR isnan({name})" for name in SALARY_BOUND_COLUMNS
    ),
    "zero_salary": " OR ".join(f"{name} = 0" for name in SALARY_BOUND_COLUMNS),
    "padded_text": " OR ".join(
        f"{name} <> trim({name}, ' ')" for name in STRING_COLUMNS
    ),
}

PARSE_ISO_DATE_SQL = r"""CASE WHEN regexp_matches(trim(posting_date, ' '), '^\d{4}-\d{2}-\d{2}($|[T ])')
    AND trim(posting_date, ' ')[1:4] <> '0000' THEN try_cast(trim(posting_date, ' ')[1:10] AS DATE) END"""
PARSE_US_DATE_SQL = r"""CASE WHEN regexp_full_match(trim(posting_date, ' '), '\d{2}/\d{2}/\d{4}')
    AND trim(posting_date, ' ')[7:10] <> '0000' THEN try_strptime(trim(posting_date, ' '), '%m/%d/%Y')::DATE END"""

_SALARY_MIDPOINT_SQL = "(salary_range_from + salary_range_to) / 2"
FEATURE_COLUMNS_SQL = f"""
    {_SALARY_MIDPOINT_SQL} AS salary_midpoint,
    salary_range_to - salary_range_from AS salary_range_width,
    CASE WHEN {_SALARY_MIDPOINT_SQL} < 50000 THEN 'Entry-Level' WHEN {_SALARY_MIDPOINT_SQL} < 80000 THEN 'Mid-Level'
         WHEN {_SALARY_MIDPOINT_SQL} < 120000 THEN 'Senior-Level' ELSE 'Executive-Level' END AS salary_level,
    year({PARSE_ISO_DATE_SQL})::INT AS posting_year,
    month({PARSE_ISO_DATE_SQL})::INT AS posting_month,
    CASE WHEN {_SALARY_MIDPOINT_SQL} >= 100000 THEN 1 ELSE 0 END AS is_high_salary,
    length(business_title)::INT AS title_length"""

SKILL_LIST_SQL = str(list(SKILLS))
SKILL_MENTIONS_SQL = f"""(
    SELECT * FROM (SELECT *, unnest({SKILL_LIST_SQL}) AS skill FROM processed)
    WHERE contains(lower(job_description), lower(skill)))"""

COUNT_AND_AVG_SALARY_SQL = "count(*) AS job_count, avg(salary_midpoint) AS avg_salary"
MIN_MAX_SALARY_SQL = (
    "min(salary_range_from) AS min_salary, max(salary_range_to) AS max_salary"
)


def build_processed_cte(table_name: str) -> str:
    """Build a WITH clause defining the ``cleaned`` and ``processed`` CTEs over the raw postings in ``table_name``."""
    return f"""
WITH cleaned AS (
    SELECT * FROM (SELECT {CLEANED_COLUMNS_SQL} FROM (SELECT DISTINCT {POSTING_COLUMNS_SQL} FROM {table_name}))
    WHERE salary_range_from > 0 OR salary_range_to > 0),
processed AS (SELECT *, {FEATURE_COLUMNS_SQL} FROM cleaned)"""


def union_all(queries) -> str:
    """Combine ``queries`` into a single UNION ALL statement."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


WITH_PROCESSED = build_processed_cte("job_postings")
WITH_PROCESSED_FEED = build_processed_cte("posting_feed")
