"""Exploration job that profiles a raw table with any schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import profiling
from wagewright.sources.folders import checkpoint
from wagewright.sources.tables import scan_table


class TableProfile(NamedTuple):
    """The DataFrames that make up a table profile. Each is evaluated lazily."""

    columns: DataFrame
    preview: DataFrame
    statistics: DataFrame
    frequent_values: DataFrame


def explore_table(
    spark: SparkSession,
    table: str,
    counted: DataFrame | None = None,
    share_passes: bool = False,
) -> TableProfile:
    """Profile a catalog table: its shape, types, nulls, duplicates, statistics and key columns.

    ``counted`` optionally supplies the table's precomputed distinct rows; see ``profiling.column_profile``.
    Callers that also use every part of the profile should set ``share_passes``, which aggregates the table
    eagerly in two passes instead of four.
    """
    raw_df = scan_table(spark, table)
    totals_df = checkpoint(profiling.column_totals(raw_df)) if share_passes else None
    value_counts_df = (
        checkpoint(profiling.value_counts(raw_df)) if share_passes else None
    )
    return TableProfile(
        columns=profiling.column_profile(
            raw_df, counted=counted, totals=totals_df, values=value_counts_df
        ),
        preview=profiling.preview_rows(raw_df),
        statistics=profiling.describe_columns(raw_df, totals_df),
        frequent_values=profiling.value_frequencies(raw_df, values=value_counts_df),
    )
