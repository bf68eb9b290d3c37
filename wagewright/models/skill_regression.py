"""Estimate each skill's salary premium, controlling for job category and the other skills."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.functions.skills import SKILLS
from wagewright.operators.features import MATCHED_SKILLS, matched_skills
from wagewright.schema import SALARY_MIDPOINT, literal
from wagewright.sources.tables import create_dataframe


def adjusted_skill_premium(
    postings: DataFrame, skills: Sequence[str] = SKILLS, reg_param: float = 1.0
) -> DataFrame:
    """Fit a ridge regression on processed postings and return each skill's posting count and dollar ``premium``.

    The salary midpoint is modelled as a category fixed effect plus a premium for each skill mentioned.
    Only the premiums are penalized. Spark aggregates the normal equations, one per skill, with the fixed
    effects already eliminated, so the size of the linear system does not depend on the data volume.
    """
    if reg_param <= 0:
        raise ValueError(
            "The ridge penalty must be positive for the premiums to be unique"
        )
    skills = list(dict.fromkeys(skills))
    job_counts = [0] * len(skills)
    gram = reg_param * np.eye(len(skills))
    moments = np.zeros(len(skills))
    for equation in _build_normal_equations(postings, skills).collect():
        job_counts[equation.skill] = equation.job_count
        gram[equation.skill] += equation.gram
        moments[equation.skill] = equation.moment
    premiums = np.linalg.solve(gram, moments).tolist()
    schema = "skill string, job_count bigint, premium double"
    return create_dataframe(
        postings.sparkSession, zip(skills, job_counts, premiums), schema
    )


def _build_normal_equations(postings: DataFrame, skills: Sequence[str]) -> DataFrame:
    """Compute the rows of X'X and X'y for skill indicators X and salary y, centred within each category.

    For a group of n postings, let m be the vector of mention counts per skill and p the total salary. Summing
    mm'/n and mp/n over groups with the same skill set gives the uncentred X'X and X'y. The same sums over
    the categories give the centring correction to subtract.
    """
    group_totals = (
        postings.filter(F.col(SALARY_MIDPOINT).isNotNull())
        .groupBy("job_category", matched_skills(postings, skills))
        .agg(F.count("*").alias("postings"), F.sum(SALARY_MIDPOINT).alias("pay"))
    )
    mention_counts_sql = ", ".join(
        f"sum(if(array_contains(mentioned, {literal(skill)}), postings, 0))"
        for skill in skills
    )
    weighted_groups = (
        group_totals.withColumn("mentioned", F.col(MATCHED_SKILLS))
        .groupingSets(
            [[MATCHED_SKILLS], ["job_category"]], MATCHED_SKILLS, "job_category"
        )
        .agg(
            F.expr("if(grouping(job_category) = 1, 1D, -1D) / sum(postings) AS weight"),
            F.expr(f"array({mention_counts_sql}) AS m"),
            F.sum("pay").alias("p"),
        )
    )
    gram_row_sql = ", ".join(
        f"sum(weight * own * m[{index}])" for index in range(len(skills))
    )
    return (
        weighted_groups.selectExpr("*", "posexplode_outer(m) AS (skill, own)")
        .groupBy("skill")
        .agg(
            F.expr("sum(own) FILTER (WHERE weight > 0) AS job_count"),
            F.expr(f"array({gram_row_sql}) AS gram"),
            F.expr("sum(weight * own * p) AS moment"),
        )
    )
