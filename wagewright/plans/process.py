"""Main batch job that cleans and enriches the raw postings table and drops its sparse columns."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagewright.functions.identity import FINGERPRINT_COLUMN, fingerprint
from wagewright.functions.salary import has_salary
from wagewright.operators.cleaning import standardize_names, normalize_values
from wagewright.operators.features import add_features
from wagewright.operators.processing import COPY_COUNT, count_copies, process_postings
from wagewright.operators.pruning import MAX_NULL_PCT, is_sparse, drop_columns
from wagewright.schema import quote
from wagewright.sources.tables import create_dataframe, save_table, scan_table

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class ProcessingReport:
    """Row and column counts before and after processing. ``raw_rows`` equals ``final_rows`` plus both removal counts."""

    raw_rows: int
    raw_columns: int
    duplicates_removed: int
    invalid_removed: int
    final_rows: int
    final_columns: int
    dropped_columns: tuple[str, ...]
    unpruned_schema: StructType = dataclasses.field(repr=False)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame, with the dropped columns comma-separated."""
        raw_metrics = (
            self.raw_rows,
            self.raw_columns,
            self.duplicates_removed,
            self.invalid_removed,
        )
        final_metrics = (
            self.final_rows,
            self.final_columns,
            ",".join(self.dropped_columns),
        )
        schema = (
            "raw_rows bigint, raw_columns int, duplicates_removed bigint, invalid_removed bigint,"
            " final_rows bigint, final_columns int, dropped_columns string"
        )
        return create_dataframe(spark, [raw_metrics + final_metrics], schema)


def process_postings_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    max_null_pct: float = MAX_NULL_PCT,
) -> ProcessingReport:
    """Create or overwrite the managed ``target_table`` with the processed rows of ``source_table``.

    Raises ValueError, before anything is written, if a salary column is missing or two column names collide.
    The source is never cached. It is read once to find the sparse columns, shuffling only fingerprints,
    and again by ``drop_duplicate_rows`` for the write.
    """
    raw_df = standardize_names(scan_table(spark, source_table))
    report = measure_processing(raw_df, max_null_pct)
    save_table(
        drop_columns(process_postings(raw_df), report.dropped_columns), target_table
    )
    log.info("Saved %s: %s", target_table, report)
    return report


def measure_processing(
    raw_df: DataFrame,
    max_null_pct: float = MAX_NULL_PCT,
    counted: DataFrame | None = None,
) -> ProcessingReport:
    """Count the rows that cleaning removes and find the sparse columns of the remaining rows, in one pass.

    If ``counted`` supplies the distinct raw rows with their occurrence counts, only a few of its columns are
    read and the deduplication shuffle is skipped.
    """
    enriched_df = add_features(
        normalize_values(
            raw_df.withColumn(FINGERPRINT_COLUMN, fingerprint(raw_df))
            if counted is None
            else counted
        )
    )
    fields = [
        field
        for field in enriched_df.schema
        if field.name not in (FINGERPRINT_COLUMN, COPY_COUNT)
    ]
    nullable_columns = [field.name for field in fields if field.nullable]
    null_flags = [
        f"isnull({quote(name)}) AS null_{i}" for i, name in enumerate(nullable_columns)
    ]
    flagged_df = enriched_df.withColumn("_kept", has_salary())
    if counted is None:
        distinct_df = count_copies(
            flagged_df.selectExpr(FINGERPRINT_COLUMN, "_kept", *null_flags)
        )
    else:
        distinct_df = flagged_df.selectExpr(COPY_COUNT, "_kept", *null_flags)

    raw_count, distinct_count, valid_count, *null_counts = distinct_df.agg(
        F.expr(f"coalesce(sum({COPY_COUNT}), 0)"),
        F.count("*"),
        F.count_if("_kept"),
        *[
            F.expr(f"count_if(_kept AND null_{i})")
            for i in range(len(nullable_columns))
        ],
    ).first()
    sparse_columns = sorted(
        name
        for name, count in zip(nullable_columns, null_counts)
        if is_sparse(count, valid_count, max_null_pct)
    )
    return ProcessingReport(
        raw_rows=raw_count,
        raw_columns=len(raw_df.columns),
        duplicates_removed=raw_count - distinct_count,
        invalid_removed=distinct_count - valid_count,
        final_rows=valid_count,
        final_columns=len(fields) - len(sparse_columns),
        dropped_columns=tuple(sparse_columns),
        unpruned_schema=StructType(fields).toNullable(),
    )
