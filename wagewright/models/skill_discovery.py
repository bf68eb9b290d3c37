"""Discover skill words and phrases that are missing from the search term list.

Skills tend to appear in recurring contexts: 'knowledge of ... is', 'experience with ... and'. Known terms act
as seeds to identify those contexts, and other phrases found in them become candidate skills. This is one
iteration of pattern bootstrapping, as in Brin's DIPRE and Agichtein and Gravano's Snowball.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions.text import WORD_CHARACTER, sentences
from wagewright.operators.features import select_text_column
from wagewright.operators.joins import lookup_join
from wagewright.schema import quote
from wagewright.sources.folders import checkpoint, stage

# Words keep punctuation as in '.net', 'drag-and-drop' and 'c++'. Any other symbol is a separate token.
_WORD_SEGMENT_PATTERN = f"[{WORD_CHARACTER}\\p{{M}}]++"
_WORD_PATTERN = (
    rf"\.?{_WORD_SEGMENT_PATTERN}(?:[-./&'’]{_WORD_SEGMENT_PATTERN})*+[+#]*+"
)
_PHRASE_PATTERN = rf"\A{_WORD_PATTERN}(?: {_WORD_PATTERN})*+\z"

_CONTEXT_KEYS = ["before", "after"]
# Sentinel for the start and end of a sentence. The tokenizer never emits it as a single token.
_BOUNDARY_TOKEN = "<>"


def discover_skills(
    postings: DataFrame,
    terms: DataFrame,
    min_skills: int = 3,
    min_precision: float = 0.2,
    min_contexts: int = 2,
) -> DataFrame:
    """Return candidate terms of any length that are not in ``terms``, highest score first.

    A context is the two tokens before a phrase and the one after it. It is trusted if it matches seed terms
    for at least ``min_skills`` skills, and seed terms make up at least ``min_precision`` of its phrases.
    A candidate must appear in at least ``min_contexts`` trusted contexts. Its ``score`` is the probability
    that at least one of them is correct (noisy-OR), ``mention_count`` counts its occurrences in them, and
    ``example`` shows one occurrence.

    Scores are based on distinct phrases rather than postings, so duplicated text does not bias them.
    """
    normalized_terms = terms.select(
        F.array_join(_tokenize(F.col("term")), " ").alias("phrase"), "skill"
    ).filter("phrase != ''")
    seed_terms = checkpoint(
        normalized_terms.groupBy("phrase").agg(F.min("skill").alias("skill"))
    )
    corpus = stage(_distinct_sentences(postings), "sentences")
    contexts = checkpoint(_find_skill_contexts(corpus, seed_terms, min_skills))
    candidates = checkpoint(
        _extract_candidate_phrases(corpus, contexts).join(seed_terms, "phrase", "left")
    )
    return _rank_candidates(candidates, min_precision, min_contexts)


def _find_skill_contexts(
    corpus: DataFrame, seed_terms: DataFrame, min_skills: int
) -> DataFrame:
    """Return the contexts that surround seed terms for at least ``min_skills`` distinct skills."""
    terms = seed_terms.selectExpr("split(phrase, ' ') AS term", "skill").selectExpr(
        "term[0] AS first", "*"
    )
    first_token_matches = lookup_join(
        corpus.selectExpr("sentence", "posexplode(tokens) AS (at, first)"),
        terms,
        ["first"],
    )
    before_sql = "get(tokens, at - 2) || ' ' || get(tokens, at - 1)"
    after_sql = "get(tokens, at + size(term))"
    return (
        _join_sentences(first_token_matches.drop("first"), corpus)
        .filter("slice(tokens, at + 1, size(term)) = term")
        .groupBy(F.expr(before_sql).alias("before"), F.expr(after_sql).alias("after"))
        .agg(F.count_distinct("skill").alias("skills"))
        .filter(F.col("skills") >= min_skills)
        .select(*_CONTEXT_KEYS)
    )


def _extract_candidate_phrases(corpus: DataFrame, contexts: DataFrame) -> DataFrame:
    """Extract the word-only phrases matched by each context and count their ``mentions`` in it.

    A phrase spans from the context's prefix to the next suffix token, unless the same prefix recurs first.
    Each context therefore scans a sentence only once, regardless of its length.
    """
    bigrams_sql = "array_distinct(transform(tokens, (token, at) -> token || ' ' || get(tokens, at + 1)))"
    prefix_matches = lookup_join(
        corpus.selectExpr("sentence", f"explode({bigrams_sql}) AS before"),
        contexts,
        ["before"],
    )
    split_after_prefix_sql = r"split(replace(' ' || array_join(tokens, ' ') || ' ', opening, opening || '\n '), '\n')"
    return (
        _join_sentences(prefix_matches, corpus)
        .selectExpr(
            "*", "' ' || before || ' ' AS opening", "' ' || after || ' ' AS closing"
        )
        .selectExpr(
            "*", f"posexplode({split_after_prefix_sql}) AS (openings_passed, rest)"
        )
        .filter("openings_passed > 0 AND contains(rest, closing)")
        .groupBy(
            *_CONTEXT_KEYS, F.expr("trim(substring_index(rest, closing, 1)) AS phrase")
        )
        .agg(F.sum("mentions").alias("mentions"))
        .filter(F.col("phrase").rlike(_PHRASE_PATTERN))
    )


def _join_sentences(matches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Join matches to their sentences, grouping them first so each token array is shuffled only once."""
    match_struct = F.struct(*[name for name in matches.columns if name != "sentence"])
    matches_by_sentence = matches.groupBy("sentence").agg(
        F.collect_list(match_struct).alias("findings")
    )
    return corpus.join(matches_by_sentence, "sentence").select(
        "tokens", "mentions", F.inline("findings")
    )


def _rank_candidates(
    candidates: DataFrame, min_precision: float, min_contexts: int
) -> DataFrame:
    precisions = candidates.groupBy(*_CONTEXT_KEYS).agg(
        F.expr("count(skill) / count(*) AS precision")
    )
    trusted_contexts = checkpoint(
        precisions.filter(F.col("precision") >= min_precision)
    )
    example_sql = (
        f"trim(replace(concat_ws(' ', before, phrase, after), '{_BOUNDARY_TOKEN}'))"
    )
    return (
        lookup_join(candidates.filter("skill IS NULL"), trusted_contexts, _CONTEXT_KEYS)
        .groupBy("phrase")
        .agg(
            F.expr("round(1 - exp(sum(ln(1 - precision))), 9) AS score"),
            F.count("*").alias("wording_count"),
            F.sum("mentions").alias("mention_count"),
            F.expr(
                f"max_by({example_sql}, struct(mentions, before, after)) AS example"
            ),
        )
        .filter(F.col("wording_count") >= min_contexts)
        .orderBy(F.desc("score"), F.desc("mention_count"), "phrase")
    )


def _distinct_sentences(postings: DataFrame) -> DataFrame:
    """Deduplicate sentences, giving each a ``sentence`` ID and ``tokens`` padded with boundary tokens."""
    text = F.col(quote(select_text_column(postings)))
    counts = (
        postings.select(F.explode(sentences(text)).alias("sentence"))
        .groupBy("sentence")
        .count()
    )
    tokens = F.concat(
        F.lit([_BOUNDARY_TOKEN, _BOUNDARY_TOKEN]),
        _tokenize(F.col("sentence")),
        F.lit([_BOUNDARY_TOKEN]),
    )
    return counts.select(F.monotonically_increasing_id(), tokens, "count").toDF(
        "sentence", "tokens", "mentions"
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words and single symbols, dropping periods that end a sentence or abbreviation."""
    return F.array_remove(
        F.regexp_extract_all(
            F.lower(text), F.lit(rf"{_WORD_PATTERN}|\P{{IsWhite_Space}}"), 0
        ),
        ".",
    )
