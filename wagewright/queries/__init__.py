"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet file or folder per table, such as ``job_postings.parquet``. Queries that
write data use a new folder under ``spark.checkpoint.dir``; call the jobs in
``wagewright.plans`` and ``wagewright.streaming`` to choose the output locations yourself.

Each constant ending in ``_SQL`` is the DuckDB reference implementation of the adjacent query. The tests
check that both return the same result.
"""

# Modules that define queries.
TOPICS = (
    "profiles",
    "quality",
    "cleaning",
    "features",
    "kpis",
    "skills",
    "trends",
    "robust",
    "comparisons",
    "models",
    "stores",
    "csv_files",
    "refreshes",
    "streams",
)
