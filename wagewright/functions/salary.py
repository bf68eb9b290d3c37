"""Column expressions for the salary bounds and their midpoint."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagewright.schema import SALARY_FROM, SALARY_TO

# Exclusive upper bounds of the salary levels, in dollars. The last label has no upper bound.
LEVEL_BOUNDARIES = (50000, 80000, 120000)
LEVEL_LABELS = ("Entry-Level", "Mid-Level", "Senior-Level", "Executive-Level")
HIGH_SALARY_THRESHOLD = 100000

# Paid hours and days in a full-time year, by salary_frequency.
PERIODS_PER_YEAR = {"Hourly": 2080, "Daily": 260}


def midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of a salary range, computed as a double to avoid integer overflow."""
    return (low.cast("double") + high) / 2


def range_width(low: Column, high: Column) -> Column:
    """Return the upper bound minus the lower bound; negative if they are swapped or the upper is a fill value."""
    return high - low


def salary_level(
    salary: Column,
    boundaries: Sequence[float] = LEVEL_BOUNDARIES,
    labels: Sequence[str] = LEVEL_LABELS,
    missing_label: str | None = None,
) -> Column:
    """Return the label of the band that contains ``salary``.

    A null salary falls through to the last label unless ``missing_label`` is given.
    """
    if (
        not boundaries
        or len(labels) != len(boundaries) + 1
        or list(boundaries) != sorted(boundaries)
    ):
        raise ValueError(
            "Salary levels need ascending edges, and one more label than edges"
        )
    level = F.when(salary < boundaries[0], labels[0])
    for boundary, label in zip(boundaries[1:], labels[1:]):
        level = level.when(salary < boundary, label)
    if missing_label is not None:
        level = level.when(salary.isNull(), missing_label)
    return level.otherwise(labels[-1])


def is_high_salary(salary: Column, threshold: float = HIGH_SALARY_THRESHOLD) -> Column:
    """Return 1 if ``salary`` is at least ``threshold``, and 0 if it is lower or null."""
    return F.when(salary >= threshold, 1).otherwise(0)


def has_salary() -> Column:
    """Check whether at least one salary bound is a positive number. May be null if a bound is missing.

    Spark orders NaN above infinity. Excluding it with a comparison preserves Parquet predicate pushdown.
    """
    conditions = [
        f"{bound} > 0 AND {bound} <= double('Infinity')"
        for bound in (SALARY_FROM, SALARY_TO)
    ]
    return F.expr(" OR ".join(conditions))


def is_salary_missing() -> Column:
    """Return the null-safe negation of ``has_salary``. The result is never null."""
    return ~has_salary().eqNullSafe(True)


def annualization_factor(
    frequency: Column, periods: Mapping[str, int] = PERIODS_PER_YEAR
) -> Column:
    """Return the multiplier that converts a pay rate to an annual salary, or null if no conversion is needed."""
    return F.coalesce(
        *[F.when(frequency == name, factor) for name, factor in periods.items()]
    )
