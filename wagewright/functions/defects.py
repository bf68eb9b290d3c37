"""Row-level data quality checks for raw postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.schema import (
    SALARY_FROM,
    SALARY_TO,
    quote,
    require_salary_bounds,
    get_string_columns,
)

ROW_QUALITY_CHECKS = ("missing_salary", "zero_salary", "padded_text")


def missing_salary() -> Column:
    """Check whether either salary bound is null or NaN."""
    return F.expr(
        " OR ".join(
            f"isnull({bound}) OR isnan({bound})" for bound in (SALARY_FROM, SALARY_TO)
        )
    )


def zero_salary() -> Column:
    """Check whether either salary bound is 0."""
    return F.expr(f"{SALARY_FROM} <=> 0 OR {SALARY_TO} <=> 0")


def padded_text(df: DataFrame) -> Column:
    """Check whether any string column of ``df`` has a leading or trailing space."""
    string_columns = [quote(name) for name in get_string_columns(df)]
    conditions = [
        f"startswith({name}, ' ') OR endswith({name}, ' ')" for name in string_columns
    ]
    return F.expr(f"({' OR '.join(conditions) or 'false'}) <=> true")


def build_defect_flags(df: DataFrame) -> list[Column]:
    """Return a non-null boolean column for each check in ``ROW_QUALITY_CHECKS``."""
    require_salary_bounds(df)
    checks = (missing_salary(), zero_salary(), padded_text(df))
    return [check.alias(name) for name, check in zip(ROW_QUALITY_CHECKS, checks)]
