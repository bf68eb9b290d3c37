"""Data quality checks for raw postings, over a whole table or per delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewright.functions.dates import delivery_date
from wagewright.functions.defects import ROW_QUALITY_CHECKS, build_defect_flags
from wagewright.functions.numbers import percentage
from wagewright.operators.processing import COPY_COUNT, distinct_rows
from wagewright.schema import get_posting_columns

# Maximum percentage of rows allowed to fail each rule.
RULE_THRESHOLDS = {
    "missing_salary": 20.0,
    "zero_salary": 5.0,
    "padded_text": 5.0,
    "duplicate_row": 5.0,
}


def quality_checks(
    raw_df: DataFrame, thresholds: Mapping[str, float] | None = None
) -> DataFrame:
    """Return each rule's failure count and pass/fail status. ``thresholds`` overrides ``RULE_THRESHOLDS``."""
    thresholds = {**RULE_THRESHOLDS, **(thresholds or {})}
    if thresholds.keys() != RULE_THRESHOLDS.keys():
        raise ValueError(
            f"Unknown rule(s): {', '.join(sorted(thresholds.keys() - RULE_THRESHOLDS.keys()))}"
        )
    when_clauses = " ".join(
        f"WHEN '{rule}' THEN {float(value)}D" for rule, value in thresholds.items()
    )
    return (
        _count_rule_failures(raw_df)
        .withColumn("limit_pct", F.expr(f"CASE rule_name {when_clauses} END"))
        .selectExpr(
            "rule_name",
            "failed_rows",
            "failed_pct",
            "limit_pct",
            "100 * failed_rows <= CAST(limit_pct AS DECIMAL(15, 9)) * row_count AS passed",
        )
    )


def quality_anomalies(
    feed_df: DataFrame, baseline_days: int = 7, max_excess_points: float = 20
) -> DataFrame:
    """Count failures per delivery and rule, flagging rates more than ``max_excess_points`` above the baseline.

    The baseline is the pooled failure rate of the ``baseline_days`` calendar days before the delivery.
    If those days have no rows, the baseline is null and no anomaly is flagged.
    """
    # One row per calendar day in each window partition.
    baseline_window = (
        Window.partitionBy("rule_name")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline_df = _count_rule_failures(feed_df, delivery_date()).withColumns(
        {
            "earlier_failed": F.sum("failed_rows").over(baseline_window),
            "earlier_rows": F.sum("row_count").over(baseline_window),
        }
    )
    # Cross-multiply in decimal arithmetic so rounding cannot flag an excess exactly at the threshold.
    rows_sql = "CAST(row_count AS DECIMAL(14))"
    baseline_rows_sql = "CAST(earlier_rows AS DECIMAL(14))"
    excess_sql = (
        f"100 * (failed_rows * {baseline_rows_sql} - earlier_failed * {rows_sql})"
    )
    threshold_sql = f"{max_excess_points}BD * {rows_sql} * {baseline_rows_sql}"
    return with_baseline_df.selectExpr(
        "delivery_date",
        "rule_name",
        "row_count",
        "failed_rows",
        "failed_pct",
        "100D * earlier_failed / earlier_rows AS baseline_pct",
        f"coalesce({excess_sql} > {threshold_sql}, false) AS is_anomaly",
    )


def _count_rule_failures(raw_df: DataFrame, *group_cols: Column) -> DataFrame:
    """Count failures per group and rule in a single pass. Duplicates are counted within each group."""
    distinct_df = distinct_rows(
        raw_df,
        *group_cols,
        *build_defect_flags(raw_df),
        compare=get_posting_columns(raw_df),
    )
    keys = raw_df.select(*group_cols).columns
    failure_exprs = {
        rule: f"if({rule}, {COPY_COUNT}, 0)" for rule in ROW_QUALITY_CHECKS
    } | {"duplicate_row": f"{COPY_COUNT} - 1"}
    sum_exprs = {"row_count": COPY_COUNT} | failure_exprs
    totals_df = distinct_df.groupBy(*keys).agg(
        *[
            F.expr(f"coalesce(sum({sql}), 0) AS {name}")
            for name, sql in sum_exprs.items()
        ]
    )
    per_rule_df = totals_df.unpivot(
        [*keys, "row_count"], list(failure_exprs), "rule_name", "failed_rows"
    )
    return per_rule_df.withColumn("failed_pct", percentage("failed_rows", "row_count"))
