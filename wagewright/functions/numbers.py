"""Ratios that handle empty groups, and sort keys that are deterministic under any partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0."""
    part = F.col(part) if isinstance(part, str) else part
    return F.coalesce(F.try_divide(part * 100.0, total), F.lit(0.0))


def percent_above(value: Column | str, base: Column | str) -> Column:
    """Return the percentage by which ``value`` exceeds ``base``, or null if ``base`` is null or 0."""
    return (F.try_divide(value, base) - 1) * 100


def round_for_ranking(mean: Column | str) -> Column:
    """Round a mean in dollars, for use in ranking only.

    The low-order bits of a floating-point sum depend on summation order. Without rounding, the order of
    equal means would depend on partitioning instead of on their tie-breaker.
    """
    return F.round(mean, 7)
