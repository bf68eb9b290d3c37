"""Salary comparisons by degree, category, salary level and location, computed from processed postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewright.functions import degrees
from wagewright.functions.defects import missing_salary
from wagewright.functions.identity import FINGERPRINT_COLUMN
from wagewright.functions.numbers import percent_above, percentage
from wagewright.functions.salary import annualization_factor
from wagewright.operators.cleaning import normalize_values
from wagewright.operators.features import add_features
from wagewright.operators.kpis import (
    PAY_COLUMNS,
    get_measures,
    find_qualification_column,
)
from wagewright.operators.processing import fingerprint_valid_salary_rows
from wagewright.operators.robust import FREQUENCY, histogram_median
from wagewright.schema import SALARY_MIDPOINT, SALARY_FROM, SALARY_TO
from wagewright.sources.folders import checkpoint

DEGREE_RANK = "degree_rank"


def required_degree(postings: DataFrame) -> Column:
    """Return the ``degree_rank`` column, deriving it from the qualification text if it does not exist."""
    if DEGREE_RANK in postings.columns:
        return F.col(DEGREE_RANK)
    return degrees.degree_rank(find_qualification_column(postings)).alias(DEGREE_RANK)


def degree_premium(postings: DataFrame, baseline: str = "Bachelor") -> DataFrame:
    """Return the posting count, average salary and percentage premium over ``baseline`` per required degree."""
    stats_df = postings.groupBy(required_degree(postings)).agg(
        *get_measures("job_count", "avg_salary")
    )
    labeled_df = stats_df.select(
        degrees.degree_name(F.col(DEGREE_RANK)).alias("degree"), "*"
    )
    # The unpartitioned window is safe because there is only one row per degree.
    baseline_salary = F.max(
        F.when(F.col("degree") == baseline, F.col("avg_salary"))
    ).over(Window.partitionBy())
    return labeled_df.withColumn(
        "premium_pct", percent_above("avg_salary", baseline_salary)
    ).orderBy(F.desc(DEGREE_RANK))


def degree_correlation(postings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between degree rank and salary.

    Uses the ``n`` postings where both are non-null. The correlation is null if either is constant.
    """
    pairs_df = postings.select(required_degree(postings), SALARY_MIDPOINT).dropna()
    both_vary = (F.min(DEGREE_RANK) < F.max(DEGREE_RANK)) & (
        F.min(SALARY_MIDPOINT) < F.max(SALARY_MIDPOINT)
    )
    r = F.try_divide(
        F.covar_pop(DEGREE_RANK, SALARY_MIDPOINT),
        F.stddev_pop(DEGREE_RANK) * F.stddev_pop(SALARY_MIDPOINT),
    )
    # Clamp to [-1, 1]: floating-point error can push a perfect correlation slightly out of range.
    clamped_r = F.signum(r) * F.least(F.abs(r), F.lit(1.0))
    return pairs_df.agg(
        F.count("*").alias("n"), F.when(both_vary, clamped_r).alias("pearson_r")
    )


def category_comparison(postings: DataFrame) -> DataFrame:
    """Return each category's share of postings and the ratio of its average salary to the lowest category average."""
    stats_df = postings.groupBy("job_category").agg(
        *get_measures("job_count", "avg_salary")
    )
    overall = stats_df.selectExpr(
        "struct(sum(job_count) AS postings, min(avg_salary) AS lowest)"
    ).scalar()
    return stats_df.withColumn("overall", overall).select(
        *stats_df.columns,
        percentage("job_count", "overall.postings").alias("share_pct"),
        F.expr(
            "if(overall.lowest > 0, try_divide(avg_salary, overall.lowest), NULL)"
        ).alias("ratio_to_lowest"),
    )


def annualized_salary_by_category(postings: DataFrame) -> DataFrame:
    """Return each category's average salary, both as posted and with hourly and daily rates annualized."""
    factor = annualization_factor(F.col("salary_frequency"))
    return postings.groupBy("job_category").agg(
        *get_measures("job_count"),
        F.count(factor).alias("converted_count"),
        *get_measures("avg_salary"),
        F.avg(F.col(SALARY_MIDPOINT) * F.coalesce(factor, F.lit(1))).alias(
            "avg_annual_salary"
        ),
    )


def zero_fill_bias(raw_df: DataFrame) -> DataFrame:
    """Measure how much postings with only one salary bound lower each category's average salary.

    Cleaning fills the missing bound with 0, which halves the midpoint. ``avg_stated_salary`` uses the
    stated bound instead, and ``bias_pct`` is the percentage difference of the reported average from it.

    Requires raw postings, because after cleaning an imputed 0 is indistinguishable from a stated 0.
    """
    flagged_df = fingerprint_valid_salary_rows(raw_df).withColumn(
        "_one_bound", missing_salary()
    )
    has_one_bound = F.col("_one_bound")
    cleaned_df = add_features(normalize_values(flagged_df), [SALARY_MIDPOINT])
    postings = cleaned_df.select(
        FINGERPRINT_COLUMN, "job_category", *PAY_COLUMNS, has_one_bound
    ).distinct()
    stated_salary = F.when(has_one_bound, F.greatest(SALARY_FROM, SALARY_TO)).otherwise(
        F.col(SALARY_MIDPOINT)
    )
    stats_df = postings.groupBy("job_category").agg(
        *get_measures("job_count", "avg_salary"),
        F.count_if(has_one_bound).alias("one_bound_count"),
        F.avg(stated_salary).alias("avg_stated_salary"),
    )
    return stats_df.withColumn(
        "bias_pct", percent_above("avg_salary", "avg_stated_salary")
    )


def salary_level_mix(postings: DataFrame) -> DataFrame:
    """Return each category's distribution of salary levels, with high-salary counts and average range widths."""
    levels_df = postings.groupBy("job_category", "salary_level").agg(
        *get_measures("job_count"),
        F.sum("is_high_salary").alias("high_salary_count"),
        F.avg("salary_range_width").alias("avg_range_width"),
    )
    share = percentage(
        "job_count", F.sum("job_count").over(Window.partitionBy("job_category"))
    )
    return levels_df.select(
        "job_category",
        "salary_level",
        "job_count",
        share.alias("share_pct"),
        "high_salary_count",
        "avg_range_width",
    )


def salary_by_location(
    postings: DataFrame, location: str = "work_location"
) -> DataFrame:
    """Return posting and agency counts, mean and median salary, and the most common category per location."""
    facets = ("agency", "job_category", SALARY_MIDPOINT)
    facet = F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in facets]).alias(
        "facet"
    )
    # Grouping sets count each location's postings by agency, by category and by salary in a single pass.
    grouped = postings.groupingSets(
        [(location, name) for name in facets], location, *facets
    )
    counts_df = checkpoint(grouped.agg(facet, F.count("*").alias(FREQUENCY)))

    histogram_df = counts_df.filter(F.col("facet") == SALARY_MIDPOINT).select(
        location, SALARY_MIDPOINT, FREQUENCY
    )
    medians_df = histogram_median(
        histogram_df.filter(F.col(SALARY_MIDPOINT).isNotNull()), [location]
    ).drop("job_count")
    category_sort_key = f"struct(-{FREQUENCY}, job_category)"
    return (
        counts_df.unionByName(medians_df, allowMissingColumns=True)
        .groupBy(location)
        .agg(
            F.expr(f"sum({FREQUENCY}) FILTER (WHERE facet = 'agency') AS job_count"),
            F.expr("count_if(facet = 'agency') AS agency_count"),
            F.expr(
                f"sum({SALARY_MIDPOINT} * {FREQUENCY}) / sum(nvl2({SALARY_MIDPOINT}, {FREQUENCY}, NULL)) AS avg_salary"
            ),
            F.expr("max(median_salary) AS median_salary"),
            F.expr(
                f"min_by(job_category, {category_sort_key}) FILTER (WHERE facet = 'job_category') AS top_category"
            ),
        )
    )
