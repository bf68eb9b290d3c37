"""Hiring and salary trends from processed postings. Rows with a null ``posting_year`` are excluded.

Windows here run over rows already aggregated by year or month. Years have four digits, so window
sizes are bounded regardless of the number of postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewright.functions.dates import parse_mixed_date
from wagewright.functions.numbers import percent_above, percentage
from wagewright.operators.kpis import get_measures
from wagewright.schema import SALARY_MIDPOINT

# Default reference year for the analysis.
CURRENT_YEAR = 2024

LISTED_ON = "listed_on"


def salary_growth(
    postings: DataFrame, current_year: int = CURRENT_YEAR, years: int = 2
) -> DataFrame:
    """Compute the mean salary and its year-over-year growth for each of the last ``years`` years."""
    base_year = current_year - years
    recent_df = postings.filter(F.col("posting_year").between(base_year, current_year))
    yearly_df = recent_df.groupBy("posting_year").agg(
        *get_measures("job_count", "avg_salary", of=postings)
    )
    prior_year_salary = F.first("avg_salary").over(
        Window.orderBy("posting_year").rangeBetween(-1, -1)
    )
    growth_df = yearly_df.withColumn(
        "growth_pct", percent_above("avg_salary", prior_year_salary)
    )
    return growth_df.filter(F.col("posting_year") > base_year).orderBy("posting_year")


def recent_hiring(
    postings: DataFrame,
    by: str = "agency",
    current_year: int = CURRENT_YEAR,
    years: int = 2,
) -> DataFrame:
    """Return posting count and mean salary per group over the last ``years`` years, highest count first."""
    recent_df = postings.filter(
        F.col("posting_year").between(current_year - years + 1, current_year)
    )
    hiring_df = recent_df.groupBy(by).agg(
        *get_measures("job_count", "avg_salary", of=postings)
    )
    return hiring_df.orderBy(F.desc("job_count"), F.asc_nulls_last(by))


def listed_on(postings: DataFrame) -> Column:
    """Return the ``listed_on`` column if present, else parse it from ``posting_date`` in any supported format."""
    if LISTED_ON in postings.columns:
        return F.col(LISTED_ON)
    return parse_mixed_date(F.col("posting_date")).alias(LISTED_ON)


def monthly_salary_trend(postings: DataFrame, rolling_months: int = 12) -> DataFrame:
    """Compute monthly posting counts and mean salary, with a rolling mean and year-over-year growth.

    Monthly samples are small, so month-first dates are parsed here as well as ISO dates.
    """
    listing_date = listed_on(postings)
    monthly_df = (
        postings.groupBy(
            F.year(listing_date).alias("posting_year"),
            F.month(listing_date).alias("posting_month"),
        )
        .agg(
            *get_measures("job_count", "avg_salary"),
            F.sum(SALARY_MIDPOINT).alias("pay"),
            F.count(SALARY_MIDPOINT).alias("paid"),
        )
        .filter(F.col("posting_year").isNotNull())
    )
    month_window = Window.orderBy(F.expr("posting_year * 12 + posting_month"))
    rolling_window = month_window.rangeBetween(1 - rolling_months, 0)
    prior_year_salary = F.first("avg_salary").over(month_window.rangeBetween(-12, -12))
    return monthly_df.select(
        "posting_year",
        "posting_month",
        "job_count",
        "avg_salary",
        F.try_divide(
            F.sum("pay").over(rolling_window), F.sum("paid").over(rolling_window)
        ).alias("rolling_avg_salary"),
        percent_above("avg_salary", prior_year_salary).alias("growth_pct"),
    ).orderBy("posting_year", "posting_month")


def category_share_trend(postings: DataFrame) -> DataFrame:
    """Compute each category's share of postings per year, along with its share in the previous calendar year.

    The previous share is 0 if that year has postings only in other categories, and null if it has none.
    """
    dated_df = postings.filter(F.col("posting_year").isNotNull())
    counts_df = dated_df.groupBy("posting_year", "job_category").agg(
        *get_measures("job_count")
    )
    prior_year_window = Window.orderBy("posting_year").rangeBetween(-1, -1)
    totals_df = counts_df.groupBy("posting_year").agg(F.sum("job_count").alias("total"))
    totals_df = totals_df.withColumn(
        "previous_total", F.first("total").over(prior_year_window)
    )

    previous_count = F.coalesce(
        F.first("job_count").over(prior_year_window.partitionBy("job_category")),
        F.lit(0),
    )
    return counts_df.join(F.broadcast(totals_df), "posting_year").select(
        *counts_df.columns,
        percentage("job_count", "total").alias("share_pct"),
        (previous_count * 100.0 / F.col("previous_total")).alias("previous_share_pct"),
    )


def salary_trend_forecast(
    postings: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Fit a least-squares salary trend per category and return its yearly slope and next year's forecast.

    Years after ``current_year`` are treated as typos and excluded. Both values are null for a category
    with only one year of data.
    """
    # Center on the forecast year so that the intercept is the forecast.
    year_offset = F.col("posting_year") - (current_year + 1)
    has_multiple_years = F.min("posting_year") < F.max("posting_year")
    return (
        postings.filter(F.col("posting_year") <= current_year)
        .groupBy("job_category")
        .agg(
            *get_measures("job_count"),
            F.when(
                has_multiple_years, F.regr_slope(SALARY_MIDPOINT, year_offset)
            ).alias("yearly_change"),
            F.when(
                has_multiple_years, F.regr_intercept(SALARY_MIDPOINT, year_offset)
            ).alias("forecast_salary"),
        )
    )
