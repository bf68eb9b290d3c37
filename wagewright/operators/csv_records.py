"""Validation of delivered CSV files, represented as rows of ``file_id`` and ``csv_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wagewright.functions import csv_text
from wagewright.functions.text import standard_name
from wagewright.schema import POSTING_SCHEMA, SALARY_FROM, SALARY_TO, literal, quote

FILE_PROBLEMS = ("empty", "bad_header")
RECORD_PROBLEMS = ("wrong_length", "bad_value")

_IS_GOOD_RECORD = "record_number > 0 AND problem IS NULL"
_HEADER_MISMATCH_COLUMNS = ("unknown_columns", "absent_columns")


def parse_header_names(files_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its standardized name and a name collision flag."""
    header = csv_text.extract_header(F.col("csv_text"))
    raw_names_df = files_df.select(
        "file_id",
        F.posexplode(F.when(header != "", csv_text.fields(header))).alias(
            "at", "raw_name"
        ),
    )
    standardized_df = raw_names_df.select(
        "file_id",
        (F.col("at") + 1).alias("column_position"),
        "raw_name",
        standard_name(F.col("raw_name")).alias("standard_name"),
    )
    name_window = Window.partitionBy("file_id", F.lower("standard_name"))
    return standardized_df.withColumn("collides", F.count("*").over(name_window) > 1)


def validate_records(
    files_df: DataFrame, schema: StructType = POSTING_SCHEMA, by_name: bool = False
) -> DataFrame:
    """Split files into records and validate each against ``schema``. Malformed input never fails the load.

    Every file produces a header row with ``record_number`` 0, ``unknown_columns``, ``absent_columns`` and a
    ``problem`` of 'empty', 'bad_header' or null. A valid header lists the schema's column names in order.
    With ``by_name``, it may list any columns in any order, and a non-empty header is rejected only for
    'colliding_names' or 'no_salary_bound'.

    An accepted file also produces one row per record, whose ``problem`` is 'wrong_length', 'bad_value' (see
    ``bad_columns``) or null. Invalid rows keep their raw text in ``record``, and valid records have their
    parsed values in ``typed``.

    An input row with a non-zero ``records_before`` is a continuation chunk of its file. Other columns of
    ``files_df`` are passed through. The files are scanned once, without a shuffle.
    """
    passthrough_columns = [
        quote(name)
        for name in files_df.columns
        if name not in ("csv_text", "records_before")
    ]
    if "records_before" not in files_df.columns:
        files_df = files_df.withColumn("records_before", F.lit(0))
    records_df = _split_into_records(files_df, schema, by_name).filter(
        "position > 0 OR records_before = 0"
    )
    parsed_df = _with_non_inlined_column(
        records_df, "given", csv_text.fields(F.col("record"))
    )
    reordered_fields = F.expr(
        "transform(places, place -> coalesce(get(given, int(place) - 1), ''))"
    )
    parsed_df = (
        _with_non_inlined_column(parsed_df, "fields", reordered_fields)
        if by_name
        else parsed_df.withColumn("fields", F.col("given"))
    )
    parsed_df = parsed_df.withColumn("is_complete", F.size("given") == F.size("names"))

    problem_sql = (
        "CASE WHEN position = 0 THEN file_problem WHEN NOT is_complete THEN 'wrong_length'"
        " WHEN bad_columns != '' THEN 'bad_value' END AS problem"
    )
    casts_sql = ", ".join(
        f"{_cast_field_sql(schema, index)} AS {quote(name)}"
        for index, name in enumerate(schema.names)
    )
    validated_df = parsed_df.withColumn("bad_columns", _find_invalid_columns(schema))
    return validated_df.selectExpr(
        "*", "records_before + position AS record_number", problem_sql
    ).selectExpr(
        *passthrough_columns,
        "record_number",
        "problem",
        "bad_columns",
        "if(problem IS NULL, NULL, record) AS record",
        f"if({_IS_GOOD_RECORD}, struct({casts_sql}), NULL) AS typed",
        f"if(position = 0, array_except(names, {_expected_names(schema)}), NULL) AS unknown_columns",
        f"if(position = 0, array_except({_expected_names(schema)}, names), NULL) AS absent_columns",
    )


def good_records(validated_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and the typed columns of valid records. Empty fields are null."""
    return validated_df.filter(_IS_GOOD_RECORD).select("file_id", "typed.*")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return invalid records and the header rows of rejected files, with their raw text and ``problem``."""
    return validated_df.filter("problem IS NOT NULL").drop(
        "typed", *_HEADER_MISMATCH_COLUMNS
    )


def get_file_statuses(validated_df: DataFrame) -> DataFrame:
    """Return each landed file's ``status`` ('loaded' or 'refused'), ``problem``, and unknown and missing columns."""
    status_sql = "if(problem IS NULL, 'loaded', 'refused') AS status"
    return validated_df.filter("record_number = 0").selectExpr(
        "file_id", "file_name", status_sql, "problem", *_HEADER_MISMATCH_COLUMNS
    )


def build_load_audit(validated_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` and its counts of valid and malformed records."""
    status_cases = " ".join(
        f"WHEN bool_or(problem = '{name}') THEN '{name}'" for name in FILE_PROBLEMS
    )
    return validated_df.groupBy("file_id").agg(
        F.expr(f"CASE {status_cases} ELSE 'accepted' END AS status"),
        F.expr("count_if(record_number > 0) AS record_count"),
        *[
            F.expr(f"count_if(problem = '{name}') AS {name}")
            for name in RECORD_PROBLEMS
        ],
        F.expr(f"count_if({_IS_GOOD_RECORD}) AS good_records"),
    )


def _split_into_records(
    files_df: DataFrame, schema: StructType, by_name: bool
) -> DataFrame:
    """Explode accepted files into one row per raw record, keeping only the header row of rejected files.

    Each row has its ``position`` in the text, the header's column ``names``, and ``places``, the 1-based
    position of each schema column in the header (0 if missing).
    """
    text, header = F.col("csv_text"), F.col("header")
    names = F.transform(
        csv_text.fields(header), lambda name: F.lower(standard_name(name))
    )
    headers_df = files_df.withColumn("header", csv_text.extract_header(text))
    headers_df = _with_non_inlined_column(
        headers_df, "names", F.when(header != "", names).otherwise(F.array())
    )
    column_positions = F.expr(
        f"transform({_expected_names(schema)}, name -> array_position(names, name))"
    )
    validated_df = headers_df.withColumns(
        {"file_problem": _validate_header(schema, by_name), "places": column_positions}
    )
    records = F.when(F.col("file_problem").isNull(), csv_text.records(text)).otherwise(
        F.array(header)
    )
    return validated_df.select("*", F.posexplode(records).alias("position", "record"))


def _validate_header(schema: StructType, by_name: bool) -> Column:
    names = F.col("names")
    problem = F.when(F.size(names) == 0, "empty")
    if not by_name:
        return problem.when(names != F.expr(_expected_names(schema)), "bad_header")
    has_bounds = F.array_contains(names, SALARY_FROM) & F.array_contains(
        names, SALARY_TO
    )
    return problem.when(F.array_distinct(names) != names, "colliding_names").when(
        ~has_bounds, "no_salary_bound"
    )


def _expected_names(schema: StructType) -> str:
    return f"array({', '.join(literal(name.lower()) for name in schema.names)})"


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via ``explode`` so Spark does not inline and recompute it in every filter."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _find_invalid_columns(schema: StructType) -> Column:
    """Return the comma-separated names of columns whose non-empty value cannot be cast to the declared type."""
    cast_checks = [
        f"if(fields[{index}] != '' AND isnull({_cast_field_sql(schema, index)}), {literal(column.name)}, NULL)"
        for index, column in enumerate(schema)
        if not isinstance(column.dataType, StringType)
    ]
    return F.expr(
        f"if(position > 0 AND is_complete, concat_ws(',', {', '.join(cast_checks) or 'NULL'}), '')"
    )


def _cast_field_sql(schema: StructType, index: int) -> str:
    return csv_text.cast_field_sql(f"fields[{index}]", schema[index].dataType)
