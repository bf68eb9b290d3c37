"""Jobs that save or export postings. Each reads back and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators.processing import process_postings
from wagewright.plans import process
from wagewright.plans.full_run import run_full_analysis
from wagewright.queries.inputs import raw_postings
from wagewright.queries.sql_parts import (
    SALARY_BOUND_COLUMNS,
    POSTING_COLUMNS,
    STRING_COLUMNS,
    WITH_PROCESSED,
)
from wagewright.sources import exports, tables
from wagewright.sources.folders import new_work_folder

# Columns that can still be null after processing.
_NULLABLE_COLUMNS = [
    name
    for name in POSTING_COLUMNS
    if name not in (*STRING_COLUMNS, *SALARY_BOUND_COLUMNS)
] + ["posting_year", "posting_month"]
_SPARSE_COLUMN_NAMES_SQL = ", ".join(
    f"CASE WHEN 2 * count({name}) < count(*) THEN '{name}' END"
    for name in _NULLABLE_COLUMNS
)
_WITH_SPARSE_COLUMNS = f"""{WITH_PROCESSED},
sparse AS (SELECT count(*) AS final_rows, list_sort(list_distinct([{_SPARSE_COLUMN_NAMES_SQL}])) AS names FROM processed)"""


def process_postings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job and return its output table, with dropped columns restored as all-null columns."""
    raw_df = tables.read_table(spark, data_dir, "job_postings")
    target_table = f"{tables.create_work_database(spark)}.processed_postings"
    with tables.catalog_view(raw_df) as source_view:
        report = process.process_postings_table(spark, source_view, target_table)
    return tables.scan_table(spark, target_table).to(report.unpruned_schema)


_NULL_IF_SPARSE_SQL = ", ".join(
    f"CASE WHEN NOT (SELECT list_contains(names, '{name}') FROM sparse) THEN {name} END AS {name}"
    for name in _NULLABLE_COLUMNS
)
PROCESS_POSTINGS_TABLE_SQL = (
    f"{_WITH_SPARSE_COLUMNS} SELECT * REPLACE ({_NULL_IF_SPARSE_SQL}) FROM processed"
)


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (profile, process, report, save and export) and return the run summary."""
    target_table = f"{tables.create_work_database(spark)}.processed_postings"
    with tables.catalog_view(
        tables.read_table(spark, data_dir, "job_postings")
    ) as source_view:
        return run_full_analysis(
            spark, source_view, target_table, new_work_folder(spark, "analysis")
        ).as_table(spark)


FULL_ANALYSIS_RUN_SQL = f"""{_WITH_SPARSE_COLUMNS}
SELECT raw_rows, {len(POSTING_COLUMNS)} AS raw_columns, raw_rows - distinct_rows AS duplicates_removed,
       distinct_rows - final_rows AS invalid_removed, final_rows, ({len(POSTING_COLUMNS)} + 7 - len(names))::INT AS final_columns,
       coalesce(array_to_string(names, ','), '') AS dropped_columns
FROM (SELECT *, (SELECT count(*) FROM job_postings) AS raw_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM job_postings)) AS distinct_rows
      FROM sparse)"""


def export_processed_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed postings as Parquet, partitioned by posting year."""
    postings_df = process_postings(raw_postings(spark, data_dir))
    output_dir = new_work_folder(spark, "parquet-export")
    exports.write_parquet(postings_df, output_dir, partition_by=["posting_year"])
    return exports.read_parquet(spark, output_dir, postings_df.schema)


def export_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed postings as CSV files that round-trip losslessly."""
    postings_df = process_postings(raw_postings(spark, data_dir))
    output_dir = new_work_folder(spark, "csv-export")
    exports.write_csv(postings_df, output_dir)
    return exports.read_csv(spark, output_dir, postings_df.schema)


PROCESSED_POSTINGS_SQL = f"{WITH_PROCESSED} SELECT * FROM processed"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw postings as an external table and read it by name."""
    table_name = f"{tables.create_work_database(spark)}.job_postings"
    tables.register_table(
        spark, table_name, tables.get_table_path(data_dir, "job_postings")
    )
    return tables.scan_table(spark, table_name)


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw postings into a managed table."""
    table_name = f"{tables.create_work_database(spark)}.job_postings"
    tables.save_table(raw_postings(spark, data_dir), table_name)
    return tables.scan_table(spark, table_name)


RAW_POSTINGS_SQL = "SELECT * FROM job_postings"
