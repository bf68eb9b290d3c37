"""Train a tagger on labelled jobs to detect the skills a description requires, including paraphrases.

The model is a human-readable table with two kinds of entries:

* A *positive phrase* is an n-gram of one to three words that strongly predicts a skill label, such as
  'pod orchestration' for Kubernetes. Its weight is the Wilson lower bound of its precision.
* A *negative phrase* is a word whose sentences mostly produce false positives, such as 'no' in 'No knowledge
  of SQL is needed'. Its skill is null, and its weight is the Wilson upper bound of the precision there.

A job's score for a skill is its best positive phrase weight, multiplied by the lowest negative phrase weight in
the same sentence, if any. Training and tagging use only aggregations and joins, so there is no limit on the
vocabulary size or number of skills. A job counts once per phrase, regardless of its text length or number of
versions. Sentences are heavily duplicated across postings, so each distinct one is tokenized and scored once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewright.functions.identity import FINGERPRINT_COLUMN, fingerprint
from wagewright.functions.text import WORD_CHARACTER, sentences
from wagewright.models.holdout import is_held_out
from wagewright.operators.joins import lookup_join
from wagewright.sources.folders import checkpoint, stage
from wagewright.together import run_concurrently

# Keep trailing symbols to distinguish C, C++ and C#.
_WORD_PATTERN = f"{WORD_CHARACTER}+[+#]*"

# z-score for the Wilson interval. A proportion passes a threshold only if its confidence bound does too.
_WILSON_Z = 1.64


class SkillTags(NamedTuple):
    """The ``tags`` for all jobs, the trained ``model``, and one row of holdout ``accuracy`` metrics."""

    tags: DataFrame
    model: DataFrame
    accuracy: DataFrame


class _Corpus(NamedTuple):
    """Distinct tokenized ``sentences`` keyed by fingerprint, and ``uses``, which maps ``job_id`` to fingerprints."""

    sentences: DataFrame
    uses: DataFrame


def tag_skills(
    postings: DataFrame, labels: DataFrame, min_score: float = 0.5
) -> SkillTags:
    """Train on the labelled jobs outside the holdout set, and tag every job that has a description.

    ``labels`` has one row per ``job_id`` with its array of ``skills``.
    """
    corpus = _build_corpus(postings)
    labels = labels.select(
        "job_id", F.array_distinct(F.array_compact("skills")).alias("skills")
    )
    model = _train(corpus, labels.filter(~is_held_out()), min_score)
    tags = stage(_tag_corpus(corpus, model, min_score), "skill-tags")
    holdout_labels = labels.filter(is_held_out()).join(
        corpus.uses.select("job_id").distinct(), "job_id"
    )
    return SkillTags(
        tags, model, _evaluate_tags(tags.filter(is_held_out()), holdout_labels)
    )


def apply_tagger(
    postings: DataFrame, model: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return one row per ``job_id`` and ``skill`` detected in its descriptions, with a ``score`` of at most 1."""
    return _tag_corpus(_build_corpus(postings), model, min_score)


def _build_corpus(postings: DataFrame) -> _Corpus:
    postings_with_id = postings.filter("job_id IS NOT NULL")
    job_sentences = postings_with_id.select(
        "job_id", F.explode(sentences(F.col("job_description"))).alias("sentence")
    )
    job_sentences = job_sentences.withColumn(
        FINGERPRINT_COLUMN, fingerprint(job_sentences, ["sentence"])
    )
    words = F.regexp_extract_all(F.lower("sentence"), F.lit(_WORD_PATTERN), 0).alias(
        "words"
    )
    staged_dfs = run_concurrently(
        postings.sparkSession,
        lambda: stage(
            job_sentences.drop("job_id").distinct().select(FINGERPRINT_COLUMN, words),
            "sentences",
        ),
        lambda: stage(job_sentences.drop("sentence").distinct(), "sentence-uses"),
    )
    return _Corpus(*staged_dfs)


def _tag_corpus(corpus: _Corpus, model: DataFrame, min_score: float) -> DataFrame:
    matches = lookup_join(
        _extract_ngrams(corpus.sentences, FINGERPRINT_COLUMN), model, ["phrase"]
    )
    sentence_tags = (
        matches.groupBy(FINGERPRINT_COLUMN, "skill")
        .agg(
            F.max("weight").alias("cue"),
            F.expr("min(if(skill IS NULL, weight, 1D)) AS veto"),
        )
        .withColumn(
            "score",
            F.col("cue") * F.min("veto").over(Window.partitionBy(FINGERPRINT_COLUMN)),
        )
        .filter(F.col("skill").isNotNull() & (F.col("score") >= min_score))
        .select(FINGERPRINT_COLUMN, "skill", "score")
    )
    job_tags = lookup_join(corpus.uses, checkpoint(sentence_tags), [FINGERPRINT_COLUMN])
    return job_tags.groupBy("job_id", "skill").agg(F.max("score").alias("score"))


def _train(corpus: _Corpus, labels: DataFrame, min_score: float) -> DataFrame:
    """Train the model and return it as a table of ``phrase``, ``skill`` and ``weight``."""
    examples = stage(
        corpus.uses.join(labels, "job_id").join(corpus.sentences, FINGERPRINT_COLUMN),
        "labelled-sentences",
    )
    positive_phrases = checkpoint(_learn_positive_phrases(examples, labels, min_score))
    return positive_phrases.unionByName(
        checkpoint(_learn_negative_phrases(examples, positive_phrases, min_score)),
        allowMissingColumns=True,
    )


def _learn_positive_phrases(
    examples: DataFrame, labels: DataFrame, min_weight: float
) -> DataFrame:
    job_phrases = _extract_ngrams(examples, "job_id").distinct().join(labels, "job_id")
    phrase_skill_pairs = job_phrases.selectExpr(
        "phrase", "explode(concat(array(NULL), skills)) AS skill"
    )
    counts = phrase_skill_pairs.groupBy("phrase", "skill").agg(
        F.count("*").alias("jobs")
    )
    # The null-skill row counts every job containing the phrase, so the maximum is the phrase's total.
    total_jobs = F.max("jobs").over(Window.partitionBy("phrase"))
    weighted_phrases = counts.select(
        "phrase",
        "skill",
        _wilson_bound(F.col("jobs"), total_jobs, -_WILSON_Z).alias("weight"),
    )
    return weighted_phrases.filter(
        F.col("skill").isNotNull() & (F.col("weight") >= min_weight)
    )


def _learn_negative_phrases(
    examples: DataFrame, positive_phrases: DataFrame, max_weight: float
) -> DataFrame:
    matches = lookup_join(
        _extract_ngrams(
            examples.select(FINGERPRINT_COLUMN, "words").distinct(), FINGERPRINT_COLUMN
        ),
        positive_phrases,
        ["phrase"],
    )
    predicted_skills = checkpoint(
        matches.groupBy(FINGERPRINT_COLUMN).agg(F.collect_set("skill").alias("cued"))
    )
    context_words = lookup_join(
        examples, predicted_skills, [FINGERPRINT_COLUMN]
    ).withColumn("phrase", F.explode(F.array_distinct("words")))
    precision_per_job = context_words.groupBy("phrase", "job_id").agg(
        F.expr("avg(int(arrays_overlap(cued, skills))) AS confirmed")
    )
    weight = _wilson_bound(F.sum("confirmed"), F.count("*"), _WILSON_Z)
    return (
        precision_per_job.groupBy("phrase")
        .agg(weight.alias("weight"))
        .filter(F.col("weight") < max_weight)
    )


def _extract_ngrams(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each row's ``words`` into unigrams, bigrams and trigrams."""
    bigram_sql = "word || ' ' || get(words, at + 1)"
    ngrams_sql = f"explode(array(word, {bigram_sql}, {bigram_sql} || ' ' || get(words, at + 2))) AS phrase"
    exploded_df = df.selectExpr("*", "posexplode_outer(words) AS (at, word)")
    return exploded_df.selectExpr(*passthrough_columns, ngrams_sql).filter(
        "phrase IS NOT NULL"
    )


def _wilson_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return a Wilson score interval bound for a proportion: lower for negative ``z``, upper for positive."""
    std_term = F.sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 + std_term * z) / (trials + z * z)


def _evaluate_tags(tags: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute micro-averaged precision, recall and F1 over the (job, skill) pairs of labelled jobs."""
    predicted_skills = tags.groupBy("job_id").agg(
        F.collect_list("skill").alias("found")
    )
    totals = labels.join(predicted_skills, "job_id", "left").selectExpr(
        "count(*) AS held_out_jobs",
        "coalesce(sum(array_size(skills)), 0) AS labelled_pairs",
        "coalesce(sum(array_size(found)), 0) AS tagged_pairs",
        "coalesce(sum(array_size(array_intersect(skills, found))), 0) AS correct_pairs",
    )
    return totals.selectExpr(
        "*",
        "try_divide(correct_pairs, tagged_pairs) AS precision",
        "try_divide(correct_pairs, labelled_pairs) AS recall",
        "try_divide(2 * correct_pairs, tagged_pairs + labelled_pairs) AS f1",
    )
