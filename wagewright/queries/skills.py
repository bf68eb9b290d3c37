"""Demand and salary queries by skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.models import skill_regression
from wagewright.operators import skills, terms
from wagewright.operators.features import matched_skills
from wagewright.operators.processing import select_processed_columns
from wagewright.queries.inputs import raw_postings
from wagewright.queries.sql_parts import (
    COUNT_AND_AVG_SALARY_SQL,
    SKILL_LIST_SQL,
    SKILL_MENTIONS_SQL,
    WITH_PROCESSED,
)
from wagewright.schema import SALARY_MIDPOINT
from wagewright.sources.tables import read_table

_WORD_START = r"'(^|[^\pL\p{Nd}])'"
_WORD_END = r"'($|[^\pL\p{Nd}])'"


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the technical skills mentioned in job descriptions by mean salary, highest first."""
    return skills.salary_by_skill(_load_skills_and_salary(spark, data_dir))


SELECT_SALARY_BY_SKILL = f"""
SELECT skill, avg(salary_midpoint) AS avg_salary, count(*) AS job_count FROM {SKILL_MENTIONS_SQL}
GROUP BY 1 HAVING job_count > 5 AND avg_salary <> 0 ORDER BY round(avg_salary, 7) DESC, 1"""
SALARY_BY_SKILL_SQL = WITH_PROCESSED + SELECT_SALARY_BY_SKILL


def skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's salary premium as a percentage over the mean of all postings."""
    return skills.skill_premium(_load_skills_and_salary(spark, data_dir))


SKILL_PREMIUM_SQL = f"""{WITH_PROCESSED}
SELECT skill, job_count, avg_salary, baseline_salary,
       100 * (avg_salary / nullif(baseline_salary, 0) - 1) AS premium_pct
FROM (SELECT *, (SELECT avg(salary_midpoint) FROM processed) AS baseline_salary FROM ({SELECT_SALARY_BY_SKILL}))"""


def adjusted_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's salary premium in dollars, controlling for job category and the other skills."""
    return skill_regression.adjusted_skill_premium(
        _load_skills_and_salary(spark, data_dir, "job_category")
    )


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count, share of postings and mean salary per skill and year."""
    return skills.skill_demand_trend(
        _load_skills_and_salary(spark, data_dir, "posting_year")
    )


SKILL_DEMAND_TREND_SQL = f"""{WITH_PROCESSED},
tested AS (
    SELECT *, contains(lower(job_description), lower(skill)) AS hit
    FROM (SELECT *, unnest({SKILL_LIST_SQL}) AS skill FROM processed WHERE posting_year IS NOT NULL))
SELECT posting_year, skill, count(*) FILTER (hit) AS job_count, 100 * job_count / count(*) AS share_pct,
       avg(salary_midpoint) FILTER (hit) AS avg_salary
FROM tested GROUP BY 1, 2"""


def skill_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how substring-only matches, such as AI in 'maintain', affect each skill's count and mean salary."""
    return skills.skill_match_audit(raw_postings(spark, data_dir))


SKILL_MATCH_AUDIT_SQL = f"""{WITH_PROCESSED}
SELECT skill, {COUNT_AND_AVG_SALARY_SQL}, count(*) FILTER (whole) AS whole_word_count,
       avg(salary_midpoint) FILTER (whole) AS whole_word_salary,
       100 * (job_count - whole_word_count) / job_count AS inside_word_pct
FROM (SELECT *, regexp_matches(lower(job_description), {_WORD_START} || lower(skill) || {_WORD_END}) AS whole
      FROM {SKILL_MENTIONS_SQL})
GROUP BY 1"""


def salary_by_listed_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary per skill in the curated term list, matching whole words to avoid false positives."""
    return terms.salary_by_listed_skill(
        raw_postings(spark, data_dir), read_table(spark, data_dir, "skill_terms")
    )


SALARY_BY_LISTED_SKILL_SQL = f"""{WITH_PROCESSED},
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS posting, lower(job_description) AS text, salary_midpoint FROM processed),
candidates AS MATERIALIZED (
    SELECT * FROM texts JOIN skill_terms ON contains(text, lower(term)) AND trim(term, ' ') <> ''),
matches AS (
    SELECT DISTINCT posting, skill, salary_midpoint FROM candidates
    WHERE regexp_matches(text, {_WORD_START} || regexp_escape(lower(term)) || {_WORD_END}))
SELECT skill, {COUNT_AND_AVG_SALARY_SQL} FROM matches GROUP BY 1 HAVING job_count > 5"""


def _load_skills_and_salary(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    raw_df = raw_postings(spark, data_dir)
    return select_processed_columns(
        raw_df, matched_skills(raw_df), SALARY_MIDPOINT, *columns
    )
