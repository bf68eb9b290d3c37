"""Core KPIs: posting counts, salaries by category and qualification, and top-paying agencies.

Each report takes processed postings. Partial aggregation runs before the shuffle, so a skewed category or
agency emits one row per task. Ties are broken by name, so results do not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions.numbers import round_for_ranking
from wagewright.schema import SALARY_MIDPOINT, SALARY_FROM, SALARY_TO, find_column
from wagewright.sources.folders import checkpoint

PAY_COLUMNS = (SALARY_FROM, SALARY_TO, SALARY_MIDPOINT)
TOP_JOB_COLUMNS = ("business_title", "job_category", *PAY_COLUMNS)

# Default row limits for the top-N reports.
TOP_CATEGORIES = 10
TOP_QUALIFICATIONS = 15
TOP_AGENCIES = 15

# Columns that may hold the qualification text, in order of preference.
QUALIFICATION_COLUMNS = ("minimum_qual_requirements", "preferred_skills")

_MEASURES = {
    "job_count": "count(*)",
    "avg_salary": f"avg({SALARY_MIDPOINT})",
    "min_salary": f"min({SALARY_FROM})",
    "max_salary": f"max({SALARY_TO})",
    "salary_std_dev": f"stddev_samp({SALARY_MIDPOINT})",
}

# Marker column for ``compute_pay_subtotals`` output, and the expressions that roll it up into the same measures.
_SUBTOTAL = "_subtotal"
_SUBTOTAL_MEASURES = {
    "job_count": "coalesce(sum(job_count), 0)",
    "avg_salary": "try_divide(sum(pay), sum(paid))",
    "min_salary": "min(min_salary)",
    "max_salary": "max(max_salary)",
    "salary_std_dev": "if(count(*) = 1, max(salary_std_dev), raise_error('Deviations of subtotals do not add up'))",
}


def get_measures(*names: str, of: DataFrame | None = None) -> list[Column]:
    """Return the shared aggregate expressions for the given output column names.

    A report that passes its input as ``of`` accepts either postings or ``compute_pay_subtotals`` output.
    """
    expressions = (
        _SUBTOTAL_MEASURES if of is not None and _SUBTOTAL in of.columns else _MEASURES
    )
    return [F.expr(f"{expressions[name]} AS {name}") for name in names]


def compute_pay_subtotals(
    postings: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Compute and checkpoint subtotals for all named ``groupings`` in one pass. Groupings must not share columns."""
    keys = [key for grouping in groupings.values() for key in grouping]
    grouping_name = F.coalesce(
        *[
            F.when(F.grouping(grouping[0]) == 0, name)
            for name, grouping in groupings.items()
        ]
    )
    subtotals_df = postings.groupingSets(list(groupings.values()), *keys).agg(
        grouping_name.alias(_SUBTOTAL),
        F.sum(SALARY_MIDPOINT).alias("pay"),
        F.count(SALARY_MIDPOINT).alias("paid"),
        *get_measures("job_count", "min_salary", "max_salary", "salary_std_dev"),
    )
    checkpointed_df = checkpoint(subtotals_df)
    return {
        name: checkpointed_df.filter(F.col(_SUBTOTAL) == name) for name in groupings
    }


def order_by_salary_desc(tiebreaker: str) -> list[Column]:
    """Return the sort order for salary reports: ``avg_salary`` descending, then ``tiebreaker`` ascending."""
    return [round_for_ranking("avg_salary").desc(), F.asc_nulls_last(tiebreaker)]


def top_categories(postings: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Return the ``n`` job categories with the most postings."""
    counts_df = postings.groupBy("job_category").agg(
        *get_measures("job_count", of=postings)
    )
    counts_df = counts_df.withColumnRenamed("job_count", "number_of_postings")
    return counts_df.orderBy(
        F.desc("number_of_postings"), F.asc_nulls_last("job_category")
    ).limit(n)


def category_pay(postings: DataFrame) -> DataFrame:
    """Compute ``salary_by_category`` without the sort, for use in streaming queries."""
    measures = get_measures(
        "avg_salary",
        "min_salary",
        "max_salary",
        "salary_std_dev",
        "job_count",
        of=postings,
    )
    return postings.groupBy("job_category").agg(*measures)


def salary_by_category(postings: DataFrame) -> DataFrame:
    """Return the salary mean, range and standard deviation per job category, highest mean first."""
    return category_pay(postings).orderBy(*order_by_salary_desc("job_category"))


def top_paying_categories(postings: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Return the ``n`` highest-paying categories with their salary ranges, in ascending order for bar charts."""
    top_df = salary_by_category(postings).limit(n).drop("salary_std_dev")
    return top_df.orderBy(
        round_for_ranking("avg_salary"), F.asc_nulls_last("job_category")
    )


def find_qualification_column(postings: DataFrame) -> str:
    """Return the name of the qualification text column. Raises ValueError if there is none."""
    for name in QUALIFICATION_COLUMNS:
        if column := find_column(postings, name):
            return column
    raise ValueError(
        f"The table needs one of the columns: {', '.join(QUALIFICATION_COLUMNS)}"
    )


def salary_by_qualification(
    postings: DataFrame, n: int = TOP_QUALIFICATIONS
) -> DataFrame:
    """Return the ``n`` highest-paying qualification requirements, grouped by their full text."""
    column = find_qualification_column(postings)
    stats_df = postings.groupBy(column).agg(
        *get_measures("avg_salary", "job_count", "min_salary", "max_salary")
    )
    return stats_df.orderBy(*order_by_salary_desc(column)).limit(n)


def qualification_salary_span(
    postings: DataFrame, n: int = TOP_QUALIFICATIONS
) -> DataFrame:
    """Return the minimum and maximum salary across the ``n`` highest-paying qualification requirements."""
    top_df = salary_by_qualification(postings, n)
    return top_df.agg(
        F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary")
    )


def agency_top_jobs(postings: DataFrame) -> DataFrame:
    """Compute ``top_job_per_agency`` without the sort, for use in streaming queries."""
    sort_exprs = (f"-{SALARY_TO}", f"-{SALARY_FROM}", "business_title", "job_category")
    # Structs sort nulls first, so an isnull flag precedes each expression to sort nulls last.
    sort_key = F.expr(
        f"struct({', '.join(f'isnull({expr}), {expr}' for expr in sort_exprs)})"
    )
    top_job = F.min_by(F.struct(*TOP_JOB_COLUMNS), sort_key).alias("best")
    return postings.groupBy("agency").agg(top_job).select("agency", "best.*")


def top_job_per_agency(postings: DataFrame) -> DataFrame:
    """Return each agency's posting with the highest upper salary bound, in descending order of that bound.

    Ties are broken by the highest lower bound, then by title and category in ascending order.
    """
    return agency_top_jobs(postings).orderBy(
        F.desc(SALARY_TO), F.asc_nulls_last("agency")
    )


def top_paying_agencies(postings: DataFrame, n: int = TOP_AGENCIES) -> DataFrame:
    """Return the top ``n`` agencies ranked by their highest-paying posting, along with that posting."""
    return top_job_per_agency(postings).limit(n)
