"""Exact duplicate detection for wide rows that avoids shuffling unique rows or holding them in memory.

A row whose hash occurs once is unique and stays in its input partition. Only the remaining duplicate
candidates are compared, by value, so a hash collision adds a little work but never drops a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wagewright.schema import quote

_ROW_HASH = "_row_hash"
# Maximum Bloom filter size in 64-bit words, so it can always be broadcast. Saturation only adds false positives.
_FILTER_WORDS = 2**20
_PLAIN_TYPES = (
    NumericType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a row hash, excluding nested and collated columns because their equal values can hash differently."""
    hash_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, _PLAIN_TYPES) or field.dataType == StringType()
    ]
    return df.withColumn(
        _ROW_HASH, F.xxhash64(F.lit(0), *[quote(field.name) for field in hash_fields])
    )


def repeated_hashes(hashed_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of duplicate hashes, with one row per non-zero word. Only hashes are shuffled."""
    duplicates_df = hashed_df.groupBy(_ROW_HASH).count().filter("count > 1")
    return duplicates_df.groupBy(_bloom_word_index().alias("_filter_word")).agg(
        F.bit_or(_bloom_bit_mask()).alias("_filter_bits")
    )


def split_duplicate_candidates(
    hashed_df: DataFrame, bloom_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into unique rows and duplicate candidates using ``bloom_df``, dropping the hash column.

    Candidates are rebalanced by hash into partitions of Spark's advisory size, which splits a skewed hash
    across several partitions. This keeps per-task memory low when grouping them, even if every row is duplicated.
    """
    in_filter = (_bloom_word_index() == F.col("_filter_word")) & (
        _bloom_bit_mask().bitwiseAND(F.col("_filter_bits")) == _bloom_bit_mask()
    )
    unique_df, candidates_df = (
        hashed_df.join(F.broadcast(bloom_df), in_filter, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.drop(_ROW_HASH), candidates_df.hint("rebalance", _ROW_HASH).drop(
        _ROW_HASH
    )


def _bloom_word_index() -> Column:
    return F.pmod(_ROW_HASH, F.lit(_FILTER_WORDS))


def _bloom_bit_mask() -> Column:
    """Return a mask of up to three bits, derived from hash bits that are not used for the word index."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_ROW_HASH}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
