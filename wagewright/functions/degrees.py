"""Extract the required degree from qualification text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagewright.schema import literal, quote

# Rank, name and keywords of each degree, highest first.
DEGREES = (
    (5, "Doctorate", ("phd", "doctora")),
    (4, "Master", ("master",)),
    (3, "Bachelor", ("bachelor", "baccalaureate")),
    (2, "Associate", ("associate",)),
    (1, "High school", ("high school",)),
)
NO_DEGREE = "None"


def degree_rank(text_column: str) -> Column:
    """Return the rank of the highest degree mentioned in the text (case-insensitive), or null if there is none."""
    text = f"lower({quote(text_column)})"
    branches = [
        f"WHEN contains({text}, {literal(word)}) THEN {rank}"
        for rank, _, keywords in DEGREES
        for word in keywords
    ]
    return F.expr(f"CASE {' '.join(branches)} END")


def degree_name(rank: Column) -> Column:
    """Map a degree rank to its name."""
    return F.coalesce(
        *[F.when(rank == known_rank, name) for known_rank, name, _ in DEGREES],
        F.lit(NO_DEGREE),
    )
