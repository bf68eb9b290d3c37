"""Dropping columns that carry no information.

Which columns are left depends on the data, so these operators run a job when they are called. They
fetch a few figures per column, never rows.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations, compress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from wagewright.functions.identity import hash_input_sql
from wagewright.operators.profiling import null_profile
from wagewright.schema import quote
from wagewright.sources.tables import create_dataframe

# A column is sparse if more than this percentage of its values is null.
MAX_NULL_PCT = 50


class PruneResult(NamedTuple):
    """A table without its dropped columns, and one row of ``decisions`` per original column."""

    table: DataFrame
    decisions: DataFrame


class _RedundancyCheck(NamedTuple):
    """A verdict on a column that holds if the SQL aggregate ``proof`` is true."""

    column: str
    verdict: str
    copy_of: str | None
    proof: str


def is_sparse(
    null_count: int, row_count: int, max_null_pct: float = MAX_NULL_PCT
) -> bool:
    """Whether strictly more than ``max_null_pct`` percent of the rows are null; never for no rows."""
    return null_count * 100 > max_null_pct * row_count


def drop_columns(df: DataFrame, dropped: Collection[str]) -> DataFrame:
    """All other columns, in their order."""
    return df.selectExpr(*[quote(name) for name in df.columns if name not in dropped])


def drop_sparse_columns(
    df: DataFrame, max_null_pct: float = MAX_NULL_PCT
) -> PruneResult:
    """Drop the mostly null columns. Text columns can only be found sparse before cleaning fills them."""
    decisions = [
        (
            row.column_name,
            row.null_count,
            row.null_pct,
            is_sparse(row.null_count, row.row_count, max_null_pct),
        )
        for row in null_profile(df).collect()
    ]
    sparse = {name for name, _, _, dropped in decisions if dropped}
    schema = "column_name string, null_count bigint, null_pct double, dropped boolean"
    return PruneResult(
        drop_columns(df, sparse), create_dataframe(df.sparkSession, decisions, schema)
    )


def drop_redundant_columns(df: DataFrame) -> PruneResult:
    """Drop the columns that are 'constant', or a 'copy' of an earlier column of the same type.

    A first pass takes a cheap signature of every column, which rules out nearly all of them. A second
    reads only the remaining suspects and compares their values exactly, null equal to null.
    """
    suspicions = _find_redundancy_candidates(df)
    proofs = (
        df.selectExpr(*[suspicion.proof for suspicion in suspicions]).first()
        if suspicions
        else ()
    )
    redundant = {}
    for suspicion in compress(suspicions, proofs):
        redundant.setdefault(suspicion.column, (suspicion.verdict, suspicion.copy_of))

    decisions = [(name, *redundant.get(name, ("kept", None))) for name in df.columns]
    schema = "column_name string, verdict string, copy_of string"
    return PruneResult(
        drop_columns(df, redundant),
        create_dataframe(df.sparkSession, decisions, schema),
    )


def _find_redundancy_candidates(df: DataFrame) -> list[_RedundancyCheck]:
    """What the signatures cannot rule out: first the constants, then copies of the earliest columns."""
    row_count, *signatures = df.selectExpr(
        "count(*)", *map(_signature_sql, df.schema)
    ).first()
    if row_count == 0:
        return []
    signed = list(zip(df.schema, signatures))
    constants = [
        _RedundancyCheck(field.name, "constant", None, _is_constant_sql(field))
        for field, signature in signed
        if signature.low == signature.high
    ]
    copies = [
        _RedundancyCheck(
            later.name,
            "copy",
            earlier.name,
            f"bool_and({hash_input_sql(earlier)} <=> {hash_input_sql(later)})",
        )
        for (earlier, signature), (later, later_signature) in combinations(signed, 2)
        # Columns of nulls are constant for sure, and need not be compared with each other.
        if earlier.dataType == later.dataType
        and signature == later_signature
        and signature.filled
    ]
    return constants + copies


def _signature_sql(field: StructField) -> str:
    """SQL for figures that agree for columns with the same values, in whatever order."""
    digest = f"xxhash64({hash_input_sql(field)})"
    # Summing only the top bits of each digest cannot overflow.
    figures = f"min({digest}) AS low, max({digest}) AS high, sum(shiftright({digest}, 44)) AS total"
    return f"struct(count({quote(field.name)}) AS filled, {figures})"


def _is_constant_sql(field: StructField) -> str:
    value = hash_input_sql(field)
    return f"count({value}) = 0 OR (count({value}) = count(*) AND min({value}) = max({value}))"
