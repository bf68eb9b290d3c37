"""Train/holdout split by job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One in every HOLDOUT_MODULUS jobs is held out for evaluation.
HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a row is in the holdout set. Splitting by job keeps all of a job's revisions in the same set."""
    return (F.col("job_id") % HOLDOUT_MODULUS).eqNullSafe(0)
