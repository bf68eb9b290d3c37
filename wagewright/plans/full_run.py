"""End-to-end analysis pipeline: profile, process, report, save and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.operators.cleaning import standardize_names
from wagewright.operators.copies import (
    repeated_hashes,
    split_duplicate_candidates,
    with_row_hash,
)
from wagewright.operators.processing import (
    COPY_COUNT,
    count_copies,
    process_with_duplicates,
)
from wagewright.operators.pruning import drop_columns
from wagewright.plans.explore import explore_table
from wagewright.plans.kpi_report import KpiJob
from wagewright.plans.process import ProcessingReport, measure_processing
from wagewright.schema import quote, require_salary_bounds
from wagewright.sources.exports import write_csv, write_parquet, write_results
from wagewright.sources.folders import join_path, stage
from wagewright.sources.tables import catalog_view, save_table, scan_table
from wagewright.together import run_concurrently

# The run writes the postings as Parquet three times, so a high-compression codec is worth the cost.
_CODEC = "zstd"


def run_full_analysis(
    spark: SparkSession, source_table: str, target_table: str, output: str
) -> ProcessingReport:
    """Analyse ``source_table``, overwrite the managed ``target_table``, and return the processing summary.

    Under ``output`` it writes ``profile/<part>`` for the raw table, ``kpis/<name>`` for the processed rows
    before sparse columns are dropped, the final rows as ``postings_parquet`` and ``postings_csv``, and
    finally the ``summary``. A rerun overwrites each output, including after an interrupted run.

    The source is scanned once, to stage its rows and count duplicates. All later steps read the staged
    data, so deduplication runs only once.
    """
    source_df = scan_table(spark, source_table)
    raw_df = standardize_names(source_df)
    # Fail fast on an invalid schema, before any existing output is overwritten.
    require_salary_bounds(raw_df)
    hashed_df = stage(with_row_hash(raw_df), "hashed-postings", _CODEC)
    counted_df = _stage_duplicate_counts(hashed_df)
    # The empty union adds no rows, but keeps the source in the plan so Spark refuses to overwrite it as the target.
    distinct_df = counted_df.drop(COPY_COUNT).union(raw_df.filter("false"))
    processed_df = process_with_duplicates(distinct_df)

    def save_and_export() -> ProcessingReport:
        report = measure_processing(raw_df, counted=counted_df)
        save_table(
            drop_columns(processed_df, report.dropped_columns), target_table, _CODEC
        )
        # Export from the saved table so that cleaning runs once and all three outputs have the same rows.
        final_df = scan_table(spark, target_table)
        run_concurrently(
            spark,
            lambda: write_parquet(
                final_df, join_path(output, "postings_parquet"), compression=_CODEC
            ),
            lambda: write_csv(final_df, join_path(output, "postings_csv")),
        )
        return report

    def write_profile() -> None:
        with catalog_view(
            hashed_df.select(*map(quote, raw_df.columns)).toDF(*source_df.columns)
        ) as staged_view:
            profile = explore_table(
                spark,
                staged_view,
                counted_df.toDF(*source_df.columns, COPY_COUNT),
                share_passes=True,
            )
        write_results(spark, profile._asdict(), join_path(output, "profile"))

    def write_kpis() -> None:
        write_results(
            spark,
            KpiJob.from_processed(processed_df).all_results(),
            join_path(output, "kpis"),
        )

    summary, *_ = run_concurrently(spark, save_and_export, write_profile, write_kpis)
    write_parquet(summary.as_table(spark), join_path(output, "summary"))
    return summary


def _stage_duplicate_counts(hashed_df: DataFrame) -> DataFrame:
    """Compute ``count_copies`` of the staged rows for reuse, shuffling only the duplicate candidates."""
    unique_df, candidates_df = split_duplicate_candidates(
        hashed_df, stage(repeated_hashes(hashed_df), "repeated-hashes")
    )
    counted_df = stage(count_copies(candidates_df), "repeated-postings", _CODEC)
    return unique_df.withColumn(COPY_COUNT, F.lit(1).cast("bigint")).union(counted_df)
