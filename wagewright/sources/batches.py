"""An append-only Parquet store with exactly-once batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagewright.sources.exports import read_parquet, write_parquet
from wagewright.sources.folders import list_committed_subfolders, join_path, path_exists
from wagewright.sources.tables import create_dataframe


class BatchStore:
    """Stores each batch in its own subfolder. A batch is committed once its ``_SUCCESS`` marker exists."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def append(self, df: DataFrame, batch_id: int | str) -> DataFrame:
        """Write ``df`` as ``batch_id`` unless an earlier attempt already committed it, and return the stored rows."""
        folder = join_path(self._folder, f"batch-{batch_id:0>10}")
        if not path_exists(self._spark, join_path(folder, "_SUCCESS")):
            write_parquet(df, folder)
        return read_parquet(self._spark, folder, df.schema)

    def read(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema`` from all committed batches."""
        folders = [
            join_path(self._folder, name)
            for name in list_committed_subfolders(self._spark, self._folder)
        ]
        return (
            self._spark.read.schema(schema).parquet(*folders)
            if folders
            else create_dataframe(self._spark, [], schema)
        )
