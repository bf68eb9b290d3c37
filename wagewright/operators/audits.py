"""Data quality audits that count the rows removed by cleaning and check the assumptions behind the reports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagewright.functions.defects import missing_salary
from wagewright.functions.identity import FINGERPRINT_COLUMN, fingerprint
from wagewright.functions.numbers import percentage
from wagewright.functions.salary import is_salary_missing
from wagewright.functions.text import normalize_spelling
from wagewright.operators.cleaning import tidy_text, normalize_values
from wagewright.operators.processing import COPY_COUNT, count_copies, distinct_rows
from wagewright.operators.profiling import (
    KEY_COLUMNS,
    resolve_key_columns,
    stack_columns,
)
from wagewright.schema import POSTING_KEY, find_column, quote, require_salary_bounds
from wagewright.sources.tables import create_dataframe

_MIN_EXPECTED_JOBS = 5


def cleaning_audit(raw_df: DataFrame, by: Sequence[str] = ("agency",)) -> DataFrame:
    """Count input, duplicate, missing-salary and output rows, grouped by the cleaned values of ``by``.

    If ``by`` is empty, return a single row for the whole table.
    """
    require_salary_bounds(raw_df)
    deduplicated_df = distinct_rows(
        raw_df, *map(tidy_text, by), is_salary_missing().alias("invalid")
    )
    return deduplicated_df.groupBy(*by).agg(
        F.expr(f"coalesce(sum({COPY_COUNT}), 0) AS input_rows"),
        F.expr(f"coalesce(sum({COPY_COUNT} - 1), 0) AS duplicates_removed"),
        F.expr("count_if(invalid) AS invalid_removed"),
        F.expr("count_if(NOT invalid) AS output_rows"),
    )


def repeated_posting_keys(raw_df: DataFrame) -> DataFrame:
    """Return duplicate posting keys with their distinct version counts before and after normalization.

    One raw version means exact duplicates, one clean version means whitespace variants, and more means
    conflicting content. Aggregating in stages avoids skew: even a hot key yields one partial count per task.
    """
    fingerprinted_df = raw_df.filter(F.col("job_id").isNotNull()).withColumn(
        FINGERPRINT_COLUMN, fingerprint(raw_df)
    )
    normalized_df = normalize_values(fingerprinted_df)
    versions = count_copies(
        normalized_df.select(
            *POSTING_KEY,
            fingerprint(normalized_df, raw_df.columns).alias("tidy"),
            FINGERPRINT_COLUMN,
        )
    )
    return (
        versions.groupBy(*POSTING_KEY)
        .agg(
            F.sum(COPY_COUNT).alias("row_count"),
            F.count(FINGERPRINT_COLUMN).alias("raw_versions"),
            F.count_distinct("tidy").alias("clean_versions"),
        )
        .filter(F.col("row_count") > 1)
    )


def missing_salary_pattern(
    raw_df: DataFrame, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Count missing-salary rows per value of each key column, with the count expected under independence."""
    require_salary_bounds(raw_df)
    flagged_df = raw_df.withColumn("_missing", missing_salary())
    overall_rate = flagged_df.selectExpr("avg(int(_missing))").scalar()
    return (
        stack_columns(flagged_df, resolve_key_columns(raw_df, columns), "_missing")
        .groupBy("column_name", tidy_text("column_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("_missing").alias("missing_rows"),
        )
        .withColumns(
            {
                "missing_pct": percentage("missing_rows", "row_count"),
                "expected_rows": F.col("row_count") * overall_rate,
            }
        )
    )


def missing_salary_association(
    raw_df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, significance: float = 0.001
) -> DataFrame:
    """Run Pearson's chi-square test of independence between missing salaries and each key column.

    Duplicates and revisions are not independent observations, so only the latest version of each job is used,
    and rows without a ``job_id`` are excluded. Values with fewer than five expected jobs either with or without
    a salary are pooled. The ``verdict`` is 'dependence' if ``p_value`` is below ``significance``, otherwise
    'no dependence', or 'untestable' if there is nothing to compare. On a large table even a weak association is
    significant, so ``cramers_v`` reports the effect size from 0 to 1, with Bergsma's bias correction.
    """
    keys = resolve_key_columns(raw_df, columns)
    value_counts = missing_salary_pattern(_get_latest_job_versions(raw_df, keys), keys)
    meets_min_expected = (
        F.expr("least(expected_rows, row_count - expected_rows)") >= _MIN_EXPECTED_JOBS
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("row_count", "missing_rows", "expected_rows")
    ]
    contingency_table = value_counts.groupBy(
        "column_name", F.when(meets_min_expected, F.col("column_value"))
    ).agg(*sums)
    chi_square_term = F.expr(
        "try_divide(pow(missing_rows - expected_rows, 2), expected_rows * (1 - expected_rows / row_count))"
    )
    totals = contingency_table.groupBy("column_name").agg(
        F.sum("row_count"),
        F.sum(F.when(meets_min_expected, chi_square_term)),
        F.count_if(meets_min_expected) - 1,
    )

    results = []
    for name, job_count, chi_square, dof in sorted(totals.collect()):
        if dof < 1:
            results.append((name, job_count, None, 0, None, None, "untestable"))
            continue
        p_value = _chi_square_p_value(chi_square, dof)
        effect_size = _cramers_v(chi_square, dof, job_count)
        verdict = "dependence" if p_value < significance else "no dependence"
        results.append(
            (name, job_count, chi_square, dof, p_value, effect_size, verdict)
        )
    stats_ddl = "job_count bigint, chi_square double, degrees_of_freedom bigint, p_value double, cramers_v double"
    return create_dataframe(
        raw_df.sparkSession, results, f"column_name string, {stats_ddl}, verdict string"
    )


def category_spelling_variants(raw_df: DataFrame) -> DataFrame:
    """Return job categories that have multiple spellings, pairing each variant with the most frequent one."""
    agency_counts = raw_df.groupBy("job_category", "agency").agg(
        F.count("*").alias("row_count")
    )
    spellings = (
        agency_counts.groupBy("job_category")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("agency").alias("agency_count"),
        )
        .withColumn("normal_form", normalize_spelling(F.col("job_category")))
        .filter(F.col("normal_form") != "")
    )
    # Each window partition has one row per spelling, regardless of how many postings use it.
    window = Window.partitionBy("normal_form")
    most_frequent_spelling = F.expr(
        "min_by(job_category, struct(-row_count, job_category))"
    ).over(window)
    return (
        spellings.withColumns(
            {
                "usual_spelling": most_frequent_spelling,
                "spellings": F.count("*").over(window),
            }
        )
        .filter(F.col("spellings") > 1)
        .select(
            "job_category", "normal_form", "row_count", "agency_count", "usual_spelling"
        )
    )


def _get_latest_job_versions(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and the salary bounds from the latest row of each job, breaking ties by hash."""
    values = F.struct(*map(quote, [*columns, *require_salary_bounds(raw_df)]))
    date_columns = [
        name
        for name in ("posting_updated", "process_date")
        if find_column(raw_df, name)
    ]
    latest = F.max_by(
        values, F.struct(*date_columns, F.xxhash64("job_id", values))
    ).alias("latest")
    return (
        raw_df.filter(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(latest)
        .select("latest.*")
    )


def _chi_square_p_value(chi_square: float, dof: int) -> float:
    """Compute the chi-square upper-tail probability using the finite series for integer degrees of freedom."""
    half_statistic = chi_square / 2
    if half_statistic == 0:
        return 1.0
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    series = math.fsum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(series + dof % 2 * math.erfc(math.sqrt(half_statistic)), 1.0)


def _cramers_v(chi_square: float, dof: int, job_count: int) -> float:
    corrected_phi_squared = max(chi_square / job_count - dof / (job_count - 1), 0)
    return math.sqrt(corrected_phi_squared / (1 - 1 / (job_count - 1)))
