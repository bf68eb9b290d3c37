"""Cleaning queries for the raw postings: the full pipeline, its individual steps, and column pruning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import cleaning, pruning
from wagewright.operators.features import FEATURES
from wagewright.plans import prune
from wagewright.queries.inputs import raw_postings
from wagewright.queries.profiles import NULL_PROFILE_SQL
from wagewright.queries.sql_parts import (
    FILL_SALARY_BOUNDS_SQL,
    HAS_SALARY_SQL,
    STRING_COLUMNS,
    WITH_PROCESSED,
    union_all,
)
from wagewright.schema import POSTING_SCHEMA
from wagewright.sources.exports import write_parquet
from wagewright.sources.folders import new_work_folder
from wagewright.sources.tables import catalog_view, create_work_database, read_table

log = logging.getLogger(__name__)


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the postings, drop rows without a valid salary, fill nulls and trim strings."""
    return cleaning.clean_postings(raw_postings(spark, data_dir))


CLEAN_POSTINGS_SQL = f"{WITH_PROCESSED} SELECT * FROM cleaned"


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings with exact duplicates removed."""
    return cleaning.drop_duplicate_rows(raw_postings(spark, data_dir))


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM job_postings"


def fill_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings with null salary bounds filled with 0."""
    return cleaning.fill_salaries(raw_postings(spark, data_dir))


FILL_SALARIES_SQL = f"SELECT * REPLACE ({FILL_SALARY_BOUNDS_SQL}) FROM job_postings"


def filter_valid_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings that have a positive salary bound."""
    return cleaning.filter_valid_salary(raw_postings(spark, data_dir))


FILTER_VALID_SALARY_SQL = f"SELECT * FROM job_postings WHERE {HAS_SALARY_SQL}"


def fill_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings with null strings filled with 'Unknown'."""
    return cleaning.fill_strings(raw_postings(spark, data_dir))


_FILLED_TEXTS = ", ".join(
    f"coalesce({name}, 'Unknown') AS {name}" for name in STRING_COLUMNS
)
FILL_STRINGS_SQL = f"SELECT * REPLACE ({_FILLED_TEXTS}) FROM job_postings"


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw postings with leading and trailing spaces trimmed from all string columns."""
    return cleaning.trim_strings(raw_postings(spark, data_dir))


_TRIMMED_TEXTS = ", ".join(f"trim({name}, ' ') AS {name}" for name in STRING_COLUMNS)
TRIM_STRINGS_SQL = f"SELECT * REPLACE ({_TRIMMED_TEXTS}) FROM job_postings"


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table without its mostly null columns, measured before filling, and return the decision per column."""
    return _get_stored_decisions(
        pruning.drop_sparse_columns(raw_postings(spark, data_dir)),
        "without-sparse-columns",
    )


DROP_SPARSE_COLUMNS_SQL = f"""
SELECT column_name, null_count, null_pct, 2 * null_count > row_count AS dropped FROM ({NULL_PROFILE_SQL})"""


def drop_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table without its constant and duplicate columns, and return the decision per column."""
    return _get_stored_decisions(
        pruning.drop_redundant_columns(raw_postings(spark, data_dir)),
        "without-redundant-columns",
    )


def _column_checks_sql(table: str, column_types: dict[str, str]) -> str:
    """Build SQL for each column's position, non-null count, sparse and constant flags, and first identical earlier column."""
    selects = []
    for position, name in enumerate(column_types):
        candidate_columns = [
            other
            for other in list(column_types)[:position]
            if column_types[other] == column_types[name]
        ]
        equality_checks = [
            f"CASE WHEN bool_and({other} IS NOT DISTINCT FROM {name}) THEN '{other}' END"
            for other in candidate_columns
        ]
        selects.append(
            f"""SELECT '{name}' AS column_name, {position} AS position, count({name}) AS filled,
                       2 * filled < count(*) AS sparse, count(DISTINCT [{name}]) = 1 AS constant,
                       coalesce({', '.join([*equality_checks, 'NULL::VARCHAR'])}) AS equals
                FROM {table}"""
        )
    return union_all(selects)


_RAW_TYPES = {field.name: field.dataType.simpleString() for field in POSTING_SCHEMA}
DROP_REDUNDANT_COLUMNS_SQL = f"""
SELECT column_name, CASE WHEN constant THEN 'constant' WHEN equals IS NULL THEN 'kept' ELSE 'copy' END AS verdict,
       CASE WHEN NOT constant THEN equals END AS copy_of
FROM ({_column_checks_sql("job_postings", _RAW_TYPES)})"""


def prune_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the processed postings without sparse, constant and duplicate columns, and return the decision per column."""
    with catalog_view(read_table(spark, data_dir, "job_postings")) as source_view:
        return prune.prune_processed_table(
            spark, source_view, f"{create_work_database(spark)}.pruned_postings"
        )


_FEATURE_TYPES = dict(
    zip(FEATURES, ["double", "double", "string", "int", "int", "int", "int"])
)
PRUNE_PROCESSED_TABLE_SQL = f"""{WITH_PROCESSED},
judged AS (
    SELECT *, CASE WHEN sparse THEN 'sparse' WHEN constant THEN 'constant' WHEN equals IS NULL THEN 'kept'
                   ELSE 'copy' END AS verdict
    FROM ({_column_checks_sql("processed", _RAW_TYPES | _FEATURE_TYPES)}))
SELECT column_name, verdict, if(verdict = 'copy', equals, NULL) AS copy_of,
       if(verdict = 'kept', row_number() OVER (PARTITION BY verdict ORDER BY position), NULL)::INT AS saved_position,
       if(verdict = 'kept', filled, NULL) AS saved_count
FROM judged"""


def _get_stored_decisions(prune_result: pruning.PruneResult, label: str) -> DataFrame:
    folder = new_work_folder(prune_result.table.sparkSession, label)
    write_parquet(prune_result.table, folder)
    log.info(
        "Stored the remaining %d columns in %s", len(prune_result.table.columns), folder
    )
    return prune_result.decisions
