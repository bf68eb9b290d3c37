"""Read the feed as a stream and run queries until all available data is processed.

Each run processes the files not yet recorded in its checkpoint, in size-limited micro-batches, and then stops.
Schedule it as often as needed: a run without new files is a no-op, and an interrupted run is resumed by
the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wagewright.operators.cleaning import standardize_names
from wagewright.schema import (
    ARRIVAL_COLUMNS,
    FEED_SCHEMA,
    SALARY_FROM,
    SALARY_TO,
    literal,
    quote,
)
from wagewright.sources.folders import escape_glob
from wagewright.sources.versioned import VersionedTable

MAX_BATCH_BYTES = 256 * 1024**3

# Read-time default for a salary column missing from a file, to distinguish that case from a null salary.
_MISSING_COLUMN_SENTINEL = -(2**31)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType = FEED_SCHEMA,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet directory or single file with an explicit schema and standardized column names.

    Column names match case-insensitively, as declared in ``schema``, with underscores, or with spaces. Missing
    columns are null, but a missing salary bound column fails the run, since cleaning would silently drop those rows.
    Files are processed oldest first, at least one per batch.
    """
    aliases_by_column = {field.name: _get_field_aliases(field) for field in schema}
    reader = spark.readStream.schema(
        StructType(
            [field for aliases in aliases_by_column.values() for field in aliases]
        )
    )
    # Spark can only stream a single file through a glob pattern, so wrap the file name in braces.
    parent, separator, basename = escape_glob(str(path).rstrip("/")).rpartition("/")
    pattern = (
        f"{parent}{separator}{{{basename}}}"
        if basename.endswith(".parquet")
        else str(path)
    )
    raw_df = reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)
    select_exprs = [
        f"{_coalesce_aliases_sql(aliases)} AS {quote(column_name)}"
        for column_name, aliases in aliases_by_column.items()
    ]
    return standardize_names(raw_df.selectExpr(*select_exprs))


def drop_arrival_columns(feed: DataFrame) -> DataFrame:
    """Drop the arrival metadata columns so that a resent posting is identical to the original."""
    return feed.drop(*ARRIVAL_COLUMNS)


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Pass each micro-batch of new or updated rows to ``batch_handler``. An interrupted batch replays on restart."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_handler)
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_table(
    aggregate_df: DataFrame, table: VersionedTable, checkpoint_path: str
) -> DataFrame:
    """Sync ``table`` with a streaming aggregate by upserting only the changed groups, and return its rows."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # The batch was committed just before an interruption. It must still be evaluated to rebuild Spark's state.
            batch_df.write.format("noop").mode("append").save()

    for_each_batch(aggregate_df, upsert_batch, checkpoint_path)
    return (
        table.read()
        if table.latest_version() >= 0
        else aggregate_df.sparkSession.createDataFrame([], aggregate_df.schema)
    )


def _get_field_aliases(field: StructField) -> list[StructField]:
    """Return one field for each name the column may have in a source file."""
    standard_name = field.name.strip().replace(" ", "_").lower()
    names = dict.fromkeys(
        [standard_name, standard_name.replace("_", " "), field.name.lower()]
    )
    metadata = (
        {"EXISTS_DEFAULT": str(_MISSING_COLUMN_SENTINEL)}
        if standard_name in (SALARY_FROM, SALARY_TO)
        else None
    )
    return [StructField(name, field.dataType, metadata=metadata) for name in names]


def _coalesce_aliases_sql(aliases: list[StructField]) -> str:
    """Build SQL that reads a column from whichever alias is present in the row's source file."""
    names = [quote(field.name) for field in aliases]
    if not aliases[0].metadata:
        return f"coalesce({', '.join(names)})"
    when_clauses = " ".join(
        f"WHEN NOT {name} <=> {_MISSING_COLUMN_SENTINEL} THEN {name}" for name in names
    )
    error_message = literal(f" lacks the required column {aliases[0].name}")
    return f"CASE {when_clauses} ELSE raise_error(_metadata.file_path || {error_message}) END"
