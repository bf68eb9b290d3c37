"""Outlier-robust salary statistics for processed postings. Rows with a null midpoint are ignored.

Spark's exact ``median`` holds all values of a group in one task's memory. These operators instead build
a histogram of postings per group and midpoint, then locate ranks in it with a running total that
splits large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.operators.joins import lookup_join
from wagewright.operators.running import running_total
from wagewright.schema import SALARY_MIDPOINT, quote
from wagewright.sources.folders import checkpoint

FREQUENCY = "frequency"
BY_CATEGORY = ("job_category",)


def pay_histogram(postings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each midpoint per group, checkpointed for reuse."""
    counts_df = postings.groupBy(*map(quote, by), SALARY_MIDPOINT).agg(
        F.count("*").alias(FREQUENCY)
    )
    return checkpoint(counts_df.filter(F.col(SALARY_MIDPOINT).isNotNull()))


def median_salary(postings: DataFrame, by: Sequence[str] = BY_CATEGORY) -> DataFrame:
    """Compute the exact median midpoint per group, averaging the two middle values for an even count."""
    return histogram_median(pay_histogram(postings, by), by)


def histogram_median(
    histogram_df: DataFrame,
    by: Sequence[str],
    *extra_aggs: Column,
    slices: int | None = None,
) -> DataFrame:
    """Compute ``median_salary`` and any ``extra_aggs`` from an existing ``pay_histogram``.

    Callers that already know the group sizes can pass ``slices``, which is forwarded to ``running_total``.
    """
    median = (
        _value_at("(group_total + 1) DIV 2") + _value_at("group_total DIV 2 + 1")
    ) / 2
    return _aggregate_histogram(
        histogram_df, by, median.alias("median_salary"), *extra_aggs, slices=slices
    )


def trimmed_mean_salary(
    postings: DataFrame, by: Sequence[str] = BY_CATEGORY, fraction: float = 0.1
) -> DataFrame:
    """Compute the mean midpoint per group, trimming ``fraction`` of the rows (rounded down) from each tail."""
    if not 0 <= fraction < 0.5:
        raise ValueError(
            "The fraction cut from each end must be at least 0 and below 0.5"
        )
    # Use decimal arithmetic, because 100 * 0.29 is just below 29 in floating point.
    trim_count = f"bigint(floor(group_total * CAST({fraction} AS DECIMAL(15, 15))))"
    weight = f"greatest(least(total_before + {FREQUENCY}, group_total - {trim_count}) - greatest(total_before, {trim_count}), 0)"
    return _aggregate_histogram(
        pay_histogram(postings, by),
        by,
        F.expr(f"sum({weight}) AS kept_count"),
        F.expr(
            f"sum({SALARY_MIDPOINT} * {weight}) FILTER (WHERE {weight} > 0) / sum({weight}) AS trimmed_mean"
        ),
    )


def salary_quartiles(postings: DataFrame, by: Sequence[str] = BY_CATEGORY) -> DataFrame:
    """Compute ``q1`` and ``q3`` per group as the midpoints at ranks ceil(n/4) and ceil(3n/4)."""
    q1 = _value_at("(group_total + 3) DIV 4")
    q3 = _value_at("(3 * group_total + 3) DIV 4")
    return _aggregate_histogram(
        pay_histogram(postings, by), by, q1.alias("q1"), q3.alias("q3")
    )


def salary_outliers(
    postings: DataFrame, by: Sequence[str] = BY_CATEGORY, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the postings more than ``iqr_multiplier`` interquartile ranges outside their group's quartiles.

    Appends ``q1``, ``q3`` and ``side`` ('low' or 'high'). Reads ``postings`` twice.
    """
    quartiles_df = checkpoint(salary_quartiles(postings, by).drop("job_count"))
    margin = f"{float(iqr_multiplier)}D * (q3 - q1)"
    side = f"CASE WHEN {SALARY_MIDPOINT} < q1 - {margin} THEN 'low' WHEN {SALARY_MIDPOINT} > q3 + {margin} THEN 'high' END"
    return (
        lookup_join(postings, quartiles_df, by)
        .withColumn("side", F.expr(side))
        .filter("side IS NOT NULL")
    )


def approx_salary_quantiles(
    postings: DataFrame,
    by: Sequence[str] = BY_CATEGORY,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles per group with a mergeable sketch. The relative rank error is at most ``1 / accuracy``."""
    sketch = F.percentile_approx(
        SALARY_MIDPOINT, [percentile / 100 for percentile in percentiles], accuracy
    )
    keys = [quote(name) for name in by]
    quantiles_df = postings.groupBy(*keys).agg(
        F.count(SALARY_MIDPOINT).alias("job_count"), sketch.alias("found")
    )
    percentile_exprs = [
        f"found[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    ]
    return quantiles_df.selectExpr(*keys, "job_count", *percentile_exprs)


def _aggregate_histogram(
    histogram_df: DataFrame, by: Sequence[str], *aggs: Column, slices: int | None = None
) -> DataFrame:
    """Add cumulative frequencies in midpoint order, then compute ``job_count`` and ``aggs`` per group."""
    cumulative_df = running_total(
        histogram_df, by, [SALARY_MIDPOINT], F.col(FREQUENCY), slices
    )
    job_count = F.expr(f"coalesce(sum({FREQUENCY}), 0) AS job_count")
    return cumulative_df.groupBy(*map(quote, by)).agg(job_count, *aggs)


def _value_at(rank_sql: str) -> Column:
    """Return the midpoint at a 1-based rank, i.e. the largest one whose ``total_before`` is below that rank."""
    return F.expr(f"max({SALARY_MIDPOINT}) FILTER (WHERE total_before < {rank_sql})")
