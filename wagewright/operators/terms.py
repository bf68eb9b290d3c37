"""Whole-word matching of descriptions against a lookup table of terms and aliases.

Testing every term against every text would require a cross join. However, a term can only match as
whole words if each of its words is a token of the text. Texts are therefore tokenized and joined to
the terms with the term's longest word as the join key, and only those few candidates are checked in
full. A term with no word characters, such as '++', is joined on its first symbol instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions.identity import FINGERPRINT_COLUMN
from wagewright.functions.text import WORD_CHARACTER, whole_term_pattern, words
from wagewright.operators.cleaning import normalize_values
from wagewright.operators.features import add_features, select_text_column
from wagewright.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast
from wagewright.operators.kpis import order_by_salary_desc, get_measures
from wagewright.operators.processing import fingerprint_valid_salary_rows
from wagewright.operators.skills import RARE_SKILL_POSTINGS
from wagewright.schema import SALARY_MIDPOINT, quote
from wagewright.sources.folders import stage


def salary_by_listed_skill(
    raw_df: DataFrame,
    terms_df: DataFrame,
    rare: int = RARE_SKILL_POSTINGS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return posting count and mean salary per skill in ``terms_df`` (``term``, ``skill``), highest salary first.

    Takes raw postings and cleans them inline, so that text is matched in the stage that reads it. A
    posting counts once per skill, however many of the skill's terms it contains.
    """
    postings = add_features(
        normalize_values(fingerprint_valid_salary_rows(raw_df)), [SALARY_MIDPOINT]
    )
    texts_df = postings.select(
        FINGERPRINT_COLUMN,
        SALARY_MIDPOINT,
        F.col(quote(select_text_column(raw_df))).alias("text"),
    )
    matches_df = match_terms(texts_df, terms_df, max_broadcast_bytes)
    skill_pay_df = matches_df.groupBy("skill").agg(
        *get_measures("job_count", "avg_salary")
    )
    return skill_pay_df.filter(F.col("job_count") > rare).orderBy(
        *order_by_salary_desc("skill")
    )


def match_terms(
    texts_df: DataFrame,
    terms_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the distinct (row, ``skill``) pairs where one of the skill's terms occurs in the row's ``text``.

    The output has every column of ``texts_df`` except ``text``. These must be non-null and form a unique key,
    apart from exact duplicates. Matching is case-insensitive; a term's punctuation and spaces are literal.
    """
    key_cols = [name for name in texts_df.columns if name != "text"]
    texts_df = texts_df.withColumn("text", F.lower("text"))
    index_df = _build_term_index(terms_df)
    tokens = F.regexp_extract_all("text", F.lit(f"{WORD_CHARACTER}+|[^ ]"), 0)
    join_key = F.explode(F.array_distinct(tokens)).alias("anchor")

    if fits_broadcast(index_df, max_broadcast_bytes):
        candidates_df = texts_df.select("*", join_key).join(
            F.broadcast(index_df), "anchor"
        )
    else:
        # Shuffle the tokens without the full text, and join it back only for tokens that match a term.
        texts_df = stage(texts_df.distinct(), "searched-texts")
        candidates_df = (
            texts_df.select(*key_cols, join_key)
            .join(index_df.distinct(), "anchor")
            .join(texts_df, key_cols)
        )
    return candidates_df.filter(_term_matches()).select(*key_cols, "skill").distinct()


def _build_term_index(terms_df: DataFrame) -> DataFrame:
    valid_df = terms_df.filter(F.trim("term") != "").select(
        F.lower("term").alias("term"), "skill"
    )
    words_with_length = F.transform(
        words(F.col("term")), lambda word: F.struct(F.length(word), word.alias("word"))
    )
    join_key = F.coalesce(
        F.array_max(words_with_length)["word"], F.trim("term").substr(1, 1)
    )
    pattern = F.when(
        words(F.col("term")) != F.array("term"), whole_term_pattern(F.col("term"))
    )
    return valid_df.select(
        join_key.alias("anchor"), "term", pattern.alias("pattern"), "skill"
    )


def _term_matches() -> Column:
    """Return the full-match predicate. Single-word terms have no pattern, as the join already matches them."""
    return F.expr(
        "pattern IS NULL OR (contains(text, term) AND regexp_like(text, pattern))"
    )
