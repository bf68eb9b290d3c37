"""Operators that prepare text corpora for training language models.

Each operator reads only the specified columns, so other columns may have any name. IDs are integers. Null
text is treated as an empty string. Intermediate results are written under ``spark.checkpoint.dir``, so losing
an executor only requires rerunning its active tasks.

Nothing else in the library imports this package.
"""
