"""Column pruning job that saves the processed postings without sparse, constant and duplicate columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators.cleaning import standardize_names
from wagewright.operators.processing import process_postings, process_with_duplicates
from wagewright.operators.profiling import null_profile
from wagewright.operators.pruning import (
    MAX_NULL_PCT,
    drop_redundant_columns,
    drop_columns,
)
from wagewright.plans.process import measure_processing
from wagewright.sources.tables import create_dataframe, save_table, scan_table
from wagewright.together import run_concurrently


def prune_processed_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    max_null_pct: float = MAX_NULL_PCT,
) -> DataFrame:
    """Create or overwrite the managed ``target_table`` with all processed rows and only the informative columns.

    Returns one row per processed column with its ``verdict`` ('sparse', 'constant', 'copy' or 'kept') and the
    column it duplicates (``copy_of``). Kept columns also have their position and non-null count in the saved table.
    """
    raw_df = standardize_names(scan_table(spark, source_table))
    # Duplicate rows affect the null percentage, but not whether a column is constant or equals another.
    report, prune_result = run_concurrently(
        spark,
        lambda: measure_processing(raw_df, max_null_pct),
        lambda: drop_redundant_columns(process_with_duplicates(raw_df)),
    )
    decisions = {
        name: (verdict, copy_of)
        for name, verdict, copy_of in prune_result.decisions.collect()
    }
    decisions |= dict.fromkeys(report.dropped_columns, ("sparse", None))
    dropped_columns = [
        name for name, (verdict, _) in decisions.items() if verdict != "kept"
    ]
    save_table(drop_columns(process_postings(raw_df), dropped_columns), target_table)

    profile_rows = enumerate(
        null_profile(scan_table(spark, target_table)).collect(), start=1
    )
    saved_stats = {
        row.column_name: (position, row.row_count - row.null_count)
        for position, row in profile_rows
    }
    report_rows = [
        (name, *decision, *saved_stats.get(name, (None, None)))
        for name, decision in decisions.items()
    ]
    schema = "column_name string, verdict string, copy_of string, saved_position int, saved_count bigint"
    return create_dataframe(spark, report_rows, schema)
