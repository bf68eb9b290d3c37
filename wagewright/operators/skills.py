"""Demand and salary metrics per skill, computed from processed postings.

Skills are matched against the first description, skill or requirement column. To search another, add
``features.matched_skills(postings, text_column=...)`` to the postings first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions.numbers import percent_above, percentage
from wagewright.functions.skills import SKILLS, extract_skills
from wagewright.operators.features import matched_skills, select_text_column
from wagewright.operators.kpis import order_by_salary_desc, get_measures
from wagewright.operators.processing import select_processed_columns
from wagewright.schema import SALARY_MIDPOINT, literal

# A skill is reported only if more postings than this mention it.
RARE_SKILL_POSTINGS = 5


def skill_pay(
    postings: DataFrame, skills: Sequence[str] = SKILLS, whole_words: bool = False
) -> DataFrame:
    """Return the mean salary and posting count of every mentioned skill, unsorted to support streaming queries."""
    return _pay_per_skill(postings, [], skills, whole_words).filter(
        F.col("skill").isNotNull()
    )


def is_reportable_skill(rare: int = RARE_SKILL_POSTINGS) -> Column:
    """Return a predicate for skills with more than ``rare`` postings and a non-zero mean salary."""
    return (F.col("job_count") > rare) & (F.col("avg_salary") != 0)


def filter_reportable_skills(
    skill_pay_df: DataFrame, rare: int = RARE_SKILL_POSTINGS
) -> DataFrame:
    """Keep the skills that are common enough to report, sorted by mean salary descending."""
    return skill_pay_df.filter(is_reportable_skill(rare)).orderBy(
        *order_by_salary_desc("skill")
    )


def salary_by_skill(
    postings: DataFrame,
    skills: Sequence[str] = SKILLS,
    rare: int = RARE_SKILL_POSTINGS,
    whole_words: bool = False,
) -> DataFrame:
    """Return reportable skills by descending mean salary. A posting counts once for each skill it mentions."""
    return filter_reportable_skills(skill_pay(postings, skills, whole_words), rare)


def skill_premium(
    postings: DataFrame,
    skills: Sequence[str] = SKILLS,
    rare: int = RARE_SKILL_POSTINGS,
    whole_words: bool = False,
) -> DataFrame:
    """Compute each skill's percentage salary premium over the mean of all postings."""
    premium_df = _skill_pay_with_totals(postings, [], skills, whole_words).select(
        "skill",
        "job_count",
        "avg_salary",
        "baseline_salary",
        percent_above("avg_salary", "baseline_salary").alias("premium_pct"),
    )
    return filter_reportable_skills(premium_df, rare)


def skill_demand_trend(
    postings: DataFrame, skills: Sequence[str] = SKILLS, whole_words: bool = False
) -> DataFrame:
    """Return each skill's posting count, share and mean salary for every year with postings, including zero counts."""
    dated_df = postings.filter(F.col("posting_year").isNotNull())
    yearly_df = _skill_pay_with_totals(dated_df, ["posting_year"], skills, whole_words)
    share = percentage("job_count", "all_postings").alias("share_pct")
    return yearly_df.select("posting_year", "skill", "job_count", share, "avg_salary")


def skill_match_audit(raw_df: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """Compare each skill's posting count and mean salary under substring and whole-word matching.

    Takes raw postings and cleans them inline, so that text is matched in the stage that reads it.
    """
    text_column = select_text_column(raw_df)
    match_cols = extract_skills(text_column, skills).alias("anywhere"), extract_skills(
        text_column, skills, whole_words=True
    ).alias("as_word")
    mentions_sql = (
        "transform(anywhere, skill -> struct(skill, array_contains(as_word, skill)))"
    )
    postings = select_processed_columns(raw_df, SALARY_MIDPOINT, *match_cols)
    mentions_df = postings.selectExpr(
        SALARY_MIDPOINT, f"inline({mentions_sql}) AS (skill, whole)"
    )
    return mentions_df.groupBy("skill").agg(
        *get_measures("job_count", "avg_salary"),
        F.expr("count_if(whole) AS whole_word_count"),
        F.expr(f"avg({SALARY_MIDPOINT}) FILTER (WHERE whole) AS whole_word_salary"),
        F.expr("100D * count_if(NOT whole) / count(*) AS inside_word_pct"),
    )


def _pay_per_skill(
    postings: DataFrame, keys: list[str], skills: Sequence[str], whole_words: bool
) -> DataFrame:
    """Aggregate mean salary and posting count per group and skill. The null-skill row holds the group total."""
    mentions = F.concat(
        F.array(F.lit(None)), matched_skills(postings, skills, whole_words=whole_words)
    )
    exploded_df = postings.withColumn("skill", F.explode(mentions))
    return exploded_df.groupBy(*keys, "skill").agg(
        *get_measures("avg_salary", "job_count", of=postings)
    )


def _skill_pay_with_totals(
    postings: DataFrame, keys: list[str], skills: Sequence[str], whole_words: bool
) -> DataFrame:
    """Return one row per group and requested skill, with the group's ``all_postings`` and ``baseline_salary``."""
    map_entry_sql = "struct(skill, struct(job_count, avg_salary))"
    group_stats_df = (
        _pay_per_skill(postings, keys, skills, whole_words)
        .groupBy(*keys)
        .agg(
            F.expr("max(job_count) FILTER (WHERE skill IS NULL) AS all_postings"),
            F.expr("max(avg_salary) FILTER (WHERE skill IS NULL) AS baseline_salary"),
            # The map is bounded: at most one entry per requested skill.
            F.expr(
                f"map_from_entries(collect_list({map_entry_sql}) FILTER (WHERE skill IS NOT NULL)) AS found"
            ),
        )
    )
    skill_literals = ", ".join(literal(skill) for skill in dict.fromkeys(skills))
    return group_stats_df.selectExpr(
        "*", f"explode(array({skill_literals})) AS skill"
    ).selectExpr(
        *keys,
        "skill",
        "coalesce(found[skill].job_count, 0) AS job_count",
        "found[skill].avg_salary AS avg_salary",
        "all_postings",
        "baseline_salary",
    )
