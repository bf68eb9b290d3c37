"""Joins that broadcast only after a size check and keep a dominant key out of any single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.schema import quote

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on equally named ``keys`` with null matching null, as in a grouping. The left keys are kept."""
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    matches = [
        F.col(quote(key)).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), reduce(and_, matches), how
    ).drop(*aliases.values())


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure ``df`` and tell whether it is small enough to send to every executor. Runs a job."""
    (size,) = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    return (size or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast if it measures at most ``max_bytes``. Runs a job, so store a costly one first.

    A larger one is joined by a shuffle, whose skewed partitions adaptive execution splits.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join many, possibly skewed ``rows`` to a stored ``lookup``, computing the rows once.

    A lookup that measures small is broadcast. With a larger one both sides are shuffled, and adaptive
    execution splits the rows of a dominant key among several tasks.
    """
    return null_safe_join(rows, broadcast_if_small(lookup, max_broadcast_bytes), keys)
