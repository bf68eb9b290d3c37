"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

The data directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage takes
``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last preserve the input
schema, including any extra columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.llm import decontamination, queries, sentence_pieces, simhash, toxicity
from wagewright.llm.line_dedup import LineIndex
from wagewright.sources.folders import stage
from wagewright.sources.tables import read_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop rows that score 0.5 or higher.

    Scores depend only on the text, so duplicate rows get the same result and ids may be null. Null labels are ignored.
    """
    return toxicity.drop_toxic(docs, queries.learn_toxicity(spark, docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id, and update ``n_chars``.

    All rows are retained, even if their text becomes empty, and null texts stay null. Rows with the same id are
    treated as one document; null ids sort last.
    """
    deduped_df = LineIndex.build(docs).apply(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Identical rows count as duplicates, and all texts without words form one group. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that quotes or paraphrases a benchmark item.

    Each row is matched on its own text, regardless of its id. Null and empty texts on either side never match.
    """
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def encode_sentence_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``token_ids``, with verification and round-trip decoding.

    Returns one row per input row, including null or duplicate ids. Null and empty texts produce no token ids.
    """
    return sentence_pieces.encode_documents(
        docs, queries.vocabulary_path(queries.PIECE_MODEL)
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus of raw documents into token ids."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, arguments.data_dir).write.parquet(arguments.output)
