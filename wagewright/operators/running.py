"""Skew-tolerant running totals, maxima and ranks.

A window function sorts each group in one task. These operators check group sizes first and use a
plain window only if all groups are small. Otherwise the rows are range-partitioned into slices, each
slice is windowed independently, and per-slice subtotals carry the result across slice boundaries.

The size check scans the input, so checkpoint it if it is expensive to compute, or pass ``slices`` from
calling ``slices_needed`` on a cheaper table with the same groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagewright.operators.joins import null_safe_join
from wagewright.schema import quote
from wagewright.sources.folders import checkpoint

MAX_GROUP_ROWS = 250_000

_MAX_SLICE_ROWS = 2_000_000
_SLICE = "_slice"


def slices_needed(
    df: DataFrame, keys: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> int:
    """Return 1 if no group exceeds ``max_group_rows``, else enough slices to use the whole cluster. Triggers a job."""
    row_count = df.count()
    group_sizes_df = df.groupBy(*map(quote, keys)).agg(F.expr("count(*) AS _rows"))
    if (
        row_count <= max_group_rows
        or group_sizes_df.filter(f"_rows > {max_group_rows}").isEmpty()
    ):
        return 1
    return max(
        math.ceil(row_count / _MAX_SLICE_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
        2,
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weight: Column,
    slices: int | None = None,
) -> DataFrame:
    """Append ``total_before``, the sum of ``weight`` over the group's preceding rows, and ``group_total``."""

    def null_safe_sum(*partials: Column) -> Column:
        return sum(F.coalesce(partial, F.lit(0)) for partial in partials)

    totals_df = _running_aggregate(
        df,
        keys,
        order_by,
        weight,
        F.sum,
        null_safe_sum,
        slices or slices_needed(df, keys),
    )
    return totals_df.withColumnsRenamed(
        {"_before": "total_before", "_whole": "group_total"}
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    slices: int | None = None,
) -> DataFrame:
    """Append ``max_before``, the maximum ``value`` over the group's preceding rows (null for the first row)."""

    def greatest(*partials: Column) -> Column:
        return F.greatest(*partials, F.lit(None))

    maxima_df = _running_aggregate(
        df, keys, order_by, value, F.max, greatest, slices or slices_needed(df, keys)
    )
    return maxima_df.withColumnRenamed("_before", "max_before").drop("_whole")


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Append column ``name`` with the 1-based row number within each group."""
    counts_df = running_total(df, keys, order_by, F.lit(1), slices)
    return counts_df.selectExpr(
        *map(quote, df.columns), f"total_before + 1 AS {quote(name)}"
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[..., Column],
    slices: int,
) -> DataFrame:
    """Append ``_before`` and ``_whole``: ``agg_func(value)`` over the preceding rows and over the whole group.

    ``merge_func`` merges partial aggregates, any of which may be null.
    """
    group_cols = [quote(key) for key in keys]
    if slices == 1:
        preceding_agg = agg_func(value).over(
            _preceding_rows_window(group_cols, order_by)
        )
        partition_agg = agg_func(value).over(Window.partitionBy(*group_cols))
        return df.withColumns(
            {"_before": merge_func(preceding_agg), "_whole": partition_agg}
        )

    # Range boundaries are sampled, so checkpoint to give both reads the same slice assignment.
    sliced_df = checkpoint(
        df.repartitionByRange(slices, *group_cols, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    subtotals_df = sliced_df.groupBy(*group_cols, _SLICE).agg(
        agg_func(value).alias("_subtotal")
    )
    offsets_df = subtotals_df.select(
        *group_cols,
        _SLICE,
        agg_func("_subtotal")
        .over(_preceding_rows_window(group_cols, [F.asc(_SLICE)]))
        .alias("_earlier"),
        agg_func("_subtotal")
        .over(_preceding_rows_window(group_cols, [F.desc(_SLICE)]))
        .alias("_later"),
    )
    # Only a slice's first and last groups can cross its boundaries, so at most two rows per slice are broadcast.
    offsets_df = F.broadcast(
        offsets_df.filter("_earlier IS NOT NULL OR _later IS NOT NULL")
    )

    preceding_agg = agg_func(value).over(
        _preceding_rows_window([*group_cols, _SLICE], order_by)
    )
    partition_agg = agg_func(value).over(Window.partitionBy(*group_cols, _SLICE))
    earlier = F.col("_earlier")
    later = F.col("_later")
    return (
        null_safe_join(sliced_df, offsets_df, [*keys, _SLICE], "left")
        .withColumns(
            {
                "_before": merge_func(earlier, preceding_agg),
                "_whole": merge_func(earlier, partition_agg, later),
            }
        )
        .drop(_SLICE, "_earlier", "_later")
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
