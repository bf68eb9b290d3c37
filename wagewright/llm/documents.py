"""Helpers for selecting document ids and text, and joining results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.operators.joins import broadcast_if_small
from wagewright.schema import quote

# Composite join key that distinguishes documents even when ids are duplicated or null.
ROW_KEY = ("doc_id", "text_hash")


def get_clean_text(docs: DataFrame, text_column: str) -> Column:
    """Return the text column with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(docs[quote(text_column)].cast("string"), F.lit(""))
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only the id and cleaned text, as ``doc_id`` and ``text``."""
    return docs.select(
        docs[quote(id_column)].cast("bigint").alias("doc_id"),
        get_clean_text(docs, text_column).alias("text"),
    )


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``. The first two form the join key for ``join_results``."""
    return select_id_and_text(docs, id_column, text_column).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )


def join_results(
    docs: DataFrame, results: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Join materialized ``results`` to their source rows. Small results are broadcast to avoid shuffling the text."""
    same_id = docs[quote(id_column)].cast("bigint").eqNullSafe(results["doc_id"])
    same_text = F.xxhash64(get_clean_text(docs, text_column)) == results["text_hash"]
    return docs.join(broadcast_if_small(results), same_id & same_text, how)
