"""Exact data profiling for any table. The number of passes is independent of the number of columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from wagewright.functions.numbers import percentage
from wagewright.operators.processing import COPY_COUNT, distinct_rows
from wagewright.schema import literal, quote
from wagewright.sources.tables import create_dataframe

# Categorical columns profiled for cardinality and value frequencies by default.
KEY_COLUMNS = (
    "job_category",
    "full_time_part_time_indicator",
    "career_level",
    "agency",
)


def resolve_key_columns(
    df: DataFrame, columns: Sequence[str] = KEY_COLUMNS
) -> list[str]:
    """Resolve ``columns`` to their actual names in ``df``, skipping any that are missing.

    Raw tables are profiled before their names are standardized, so spaces and dashes match underscores.
    """

    def normalize(name: str) -> str:
        return name.strip().lower().replace(" ", "_").replace("-", "_")

    return [
        name
        for key in dict.fromkeys(map(normalize, columns))
        for name in df.columns
        if normalize(name) == key
    ]


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def column_kind(data_type: DataType) -> str:
    """Return 'categorical' for strings, 'numerical' for int, bigint, float and double, else 'other'."""
    if isinstance(data_type, StringType):
        return "categorical"
    return (
        "numerical"
        if isinstance(data_type, (IntegerType, LongType, FloatType, DoubleType))
        else "other"
    )


def column_catalog(df: DataFrame) -> DataFrame:
    """Return each column's position, type and kind, using only the schema."""
    rows = [
        (
            position,
            field.name,
            field.dataType.simpleString(),
            field.nullable,
            column_kind(field.dataType),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "column_position int, column_name string, data_type string, nullable boolean, kind string"
    return create_dataframe(df.sparkSession, rows, schema)


def preview_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    n: int = 10,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no order is given."""
    source_df = df.orderBy(*order_by) if order_by else df
    return source_df.limit(n).select(*map(quote, columns or df.columns))


def null_counts(df: DataFrame) -> DataFrame:
    """Return a single row with each column's null count. NaN and empty strings do not count as null."""
    return df.selectExpr(
        *[f"count_if(isnull({quote(name)})) AS {quote(name)}" for name in df.columns]
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``null_count``, the table's ``row_count``, and ``null_pct`` (0 for an empty table)."""
    null_counts_sql = ", ".join(
        f"count_if(isnull({quote(name)}))" for name in df.columns
    )
    per_column = _explode_records(
        {
            "column_name": literal(name),
            "null_count": f"nulls[{position}]",
            "row_count": "row_count",
        }
        for position, name in enumerate(df.columns)
    )
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"array({null_counts_sql}) AS nulls"
    ).select(per_column)
    return counts_df.withColumn("null_pct", percentage("null_count", "row_count"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return the total, distinct and duplicate (total minus distinct) row counts."""
    return distinct_rows(df).selectExpr(
        f"coalesce(sum({COPY_COUNT}), 0) AS total_rows",
        "count(*) AS distinct_rows",
        f"coalesce(sum({COPY_COUNT} - 1), 0) AS duplicate_rows",
    )


def column_totals(df: DataFrame) -> DataFrame:
    """Aggregate ``row_count``, per-column ``nulls``, and numeric and string ``summaries`` into one row in one pass."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quote(name)})" for name in df.columns
    )
    summaries_sql = ", ".join(map(_summary_sql, _describable_fields(df)))
    return df.selectExpr(
        "count(*) AS row_count",
        f"array({null_counts_sql}) AS nulls",
        f"array({summaries_sql}) AS summaries",
    )


def describe_columns(df: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Return count, min and max for numeric and string columns, plus mean and sample stddev for numeric ones.

    Pass materialized ``column_totals`` output as ``totals`` to avoid scanning ``df``.
    """
    if not _describable_fields(df):
        # Return an empty DataFrame with the expected schema.
        return describe_columns(df.select(F.lit(0))).filter("false")
    return (column_totals(df) if totals is None else totals).select(
        F.inline_outer("summaries")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the exact distinct count for each of ``columns`` present in ``df`` (all columns by default).

    Null counts as a value.
    """
    names = df.columns if columns is None else resolve_key_columns(df, columns)
    per_column = f"explode(CAST(array({', '.join(map(literal, names))}) AS ARRAY<STRING>)) AS column_name"
    counts_df = _distinct_count_map(df, names).selectExpr(per_column, "unique_counts")
    return counts_df.selectExpr(
        "column_name", "coalesce(unique_counts[column_name], 0) AS unique_count"
    )


def value_counts(df: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Return the ``row_count`` per value (as a string, including null) for each of ``columns`` present in ``df``."""
    unpivoted_df = stack_columns(df, resolve_key_columns(df, columns))
    return unpivoted_df.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count")
    )


def value_frequencies(
    df: DataFrame,
    columns: Sequence[str] = KEY_COLUMNS,
    n: int = 10,
    values: DataFrame | None = None,
) -> DataFrame:
    """Return the ``n`` most frequent values, including null, for each of ``columns`` present in ``df``.

    Spark keeps only each task's top ``n`` before the window shuffle, so this scales to high-cardinality columns.
    Pass materialized ``value_counts`` output for the same columns as ``values`` to avoid scanning ``df``.
    """
    counts_df = value_counts(df, columns) if values is None else values
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), F.asc_nulls_last("column_value")
    )
    ranked_df = counts_df.withColumn(
        "value_rank", F.row_number().over(rank_window)
    ).filter(F.col("value_rank") <= n)
    return ranked_df.select("column_name", "value_rank", "column_value", "row_count")


def column_profile(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    counted: DataFrame | None = None,
    totals: DataFrame | None = None,
    values: DataFrame | None = None,
) -> DataFrame:
    """Return one row per column with its type, null count and, for key columns, distinct count.

    The table's row, column and duplicate counts repeat on every row. One pass over all columns counts nulls
    and duplicates; a second reads only the key columns. Pass materialized distinct rows with their
    ``COPY_COUNT`` as ``counted`` to avoid the first pass's shuffle, and also pass ``column_totals`` output as
    ``totals`` to skip that pass entirely. Pass the ``value_counts`` of ``keys`` as ``values`` to skip the second.
    """
    keys = resolve_key_columns(df, keys)
    if counted is None:
        stats_df = _count_nulls_and_duplicates(df)
    else:
        duplicate_count_df = counted.filter(f"{COPY_COUNT} > 1").selectExpr(
            f"coalesce(sum({COPY_COUNT} - 1), 0)"
        )
        stats_df = (column_totals(df) if totals is None else totals).withColumn(
            "duplicate_rows", duplicate_count_df.scalar()
        )
    stats_df = stats_df.withColumn(
        "unique_counts", _distinct_count_map(df, keys, values).scalar()
    )

    per_column = _explode_records(
        {
            "column_name": literal(field.name),
            "column_position": position,
            "data_type": literal(field.dataType.simpleString()),
            "kind": literal(column_kind(field.dataType)),
            "null_count": f"coalesce(element_at(nulls, {position}), 0)",
            "is_key": field.name in keys,
        }
        for position, field in enumerate(df.schema, start=1)
    )
    return stats_df.select(per_column, "*").select(
        "column_name",
        "column_position",
        "data_type",
        "kind",
        "null_count",
        percentage("null_count", "row_count").alias("null_pct"),
        F.expr(
            "if(is_key, coalesce(unique_counts[column_name], 0), NULL) AS unique_count"
        ),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "duplicate_rows",
    )


def stack_columns(
    df: DataFrame, names: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot the named columns into rows of ``column_name`` and ``column_value``, casting values to string."""
    if not names:
        return df.selectExpr(
            "'' AS column_name", "'' AS column_value", *passthrough_columns
        ).filter("false")
    stack_args = ", ".join(f"{literal(name)}, string({quote(name)})" for name in names)
    return df.selectExpr(
        f"stack({len(names)}, {stack_args}) AS (column_name, column_value)",
        *passthrough_columns,
    )


def _explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode a wide row into one row per record. Each record maps output column names to SQL expressions."""
    structs = [
        ", ".join(f"{literal(name)}, {sql}" for name, sql in record.items())
        for record in records
    ]
    return F.expr(
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def _count_nulls_and_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with per-column ``nulls``, ``row_count`` and ``duplicate_rows``."""
    null_flags_sql = ", ".join(
        f"if(isnull({quote(name)}), '1', '0')" for name in df.columns
    )
    distinct_df = distinct_rows(df, F.expr(f"concat({null_flags_sql}) AS null_pattern"))
    patterns_df = distinct_df.groupBy("null_pattern").agg(
        F.sum(COPY_COUNT).alias("all_rows"), F.count("*").alias("distinct_rows")
    )
    positions = range(1, len(df.columns) + 1)
    null_counts_sql = ", ".join(
        f"sum(int(substr(null_pattern, {position}, 1)) * all_rows)"
        for position in positions
    )
    return patterns_df.selectExpr(
        f"array({null_counts_sql}) AS nulls",
        "coalesce(sum(all_rows), 0) AS row_count",
        "coalesce(sum(all_rows - distinct_rows), 0) AS duplicate_rows",
    )


def _distinct_count_map(
    df: DataFrame, names: Sequence[str], values: DataFrame | None = None
) -> DataFrame:
    """Return a single row with a map of column name to distinct count. The map is empty for an empty table."""
    if not names:
        return df.sparkSession.range(1).selectExpr(
            "CAST(map() AS MAP<STRING, BIGINT>) AS unique_counts"
        )
    data_types = list(dict.fromkeys(df.schema[name].dataType for name in names))
    # Reuse value counts only for string columns: equal values of other types can differ as strings (0.0 and -0.0).
    if values is not None and data_types == [StringType()]:
        counts_df = values.groupBy("column_name").count()
        return counts_df.selectExpr(
            "map_from_entries(collect_list(struct(column_name, count))) AS unique_counts"
        )
    # Unpivot all columns so they share one shuffle, with one value column per data type to avoid casts.
    stack_args = [
        ", ".join(
            [
                str(index),
                *[
                    quote(name) if df.schema[name].dataType == dtype else "NULL"
                    for dtype in data_types
                ],
            ]
        )
        for index, name in enumerate(names)
    ]
    counts_df = (
        df.selectExpr(f"stack({len(names)}, {', '.join(stack_args)})")
        .distinct()
        .groupBy("col0")
        .count()
    )
    entry_sql = f"struct(array({', '.join(map(literal, names))})[col0], count)"
    return counts_df.selectExpr(
        f"map_from_entries(collect_list({entry_sql})) AS unique_counts"
    )


def _describable_fields(df: DataFrame) -> list[StructField]:
    return [
        field
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType))
    ]


def _summary_sql(field: StructField) -> str:
    name = quote(field.name)
    numeric_stats = [
        f"double({function}({name}))"
        for function in ("avg", "stddev_samp", "min", "max")
    ]
    string_stats = [f"min({name})", f"max({name})"]
    if isinstance(field.dataType, StringType):
        numeric_stats = ["double(NULL)"] * len(numeric_stats)
    else:
        string_stats = ["string(NULL)"] * len(string_stats)
    aliases = (
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_number",
        "max_number",
        "min_text",
        "max_text",
    )
    expressions = (literal(field.name), f"count({name})", *numeric_stats, *string_stats)
    return f"struct({', '.join(f'{expr} AS {alias}' for expr, alias in zip(expressions, aliases))})"
