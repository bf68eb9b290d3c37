"""Wagewright: profile, clean, enrich and analyse job postings with PySpark.

``functions`` contains column expressions, ``operators`` and ``models`` DataFrame transformations,
``sources`` readers and writers, ``plans`` batch jobs, ``streaming`` incremental jobs and ``queries``
high-level entry points that run on a directory of Parquet tables.
"""

__version__ = "0.1.0"
