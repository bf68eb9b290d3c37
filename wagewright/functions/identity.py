"""Row fingerprints: compact hashes used in place of full rows in shuffles and streaming state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from wagewright.schema import quote

FINGERPRINT_COLUMN = "row_fingerprint"

_MASK_BITS = 63


def fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Compute a 128-bit fingerprint of ``columns`` (all by default) as a struct of two longs.

    Rows that Spark would group together get the same fingerprint: null equals null, NaN equals NaN
    and strings compare exactly. Among 10^11 distinct rows, the probability of any collision is about
    10^-17. The hash is not cryptographic and does not protect against deliberately crafted collisions.
    """
    fields = (
        df.schema.fields if columns is None else [df.schema[name] for name in columns]
    )
    # Spark's hash functions skip nulls, so (null, 'a') and ('a', null) would collide without the bitmasks.
    hash_inputs = _null_bitmasks_sql(fields) + [
        hash_input_sql(field) for field in fields
    ]
    forward_args = ", ".join(hash_inputs)
    reversed_args = ", ".join(reversed(hash_inputs))
    return F.expr(
        f"named_struct('high', xxhash64({forward_args}), 'low', xxhash64(1, {reversed_args}))"
    )


def _null_bitmasks_sql(fields: Sequence[StructField]) -> list[str]:
    """Build SQL for bigint bitmasks with one bit per column, set when the column is null."""
    bits = [
        f"shiftleft(bigint(isnull({quote(field.name)})), {position % _MASK_BITS})"
        for position, field in enumerate(fields)
    ]
    return [
        " | ".join(bits[start : start + _MASK_BITS])
        for start in range(0, len(bits), _MASK_BITS)
    ]


def hash_input_sql(field: StructField) -> str:
    """Build SQL that prepares a column for hashing. Nested values are serialized to JSON to keep null positions."""
    is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
    return f"to_json({quote(field.name)})" if is_nested else quote(field.name)
