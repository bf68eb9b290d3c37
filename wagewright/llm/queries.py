"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to an entire table.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` Parquet tables.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
Constants ending in ``_SQL`` are DuckDB reference queries that the tests compare the Spark results against.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.llm import decontamination, secret_scan, token_records, toxicity, warc
from wagewright.llm.embedding_dedup import find_embedding_groups
from wagewright.llm.line_dedup import LineIndex
from wagewright.llm.sentence_pieces import encode_documents
from wagewright.llm.simhash import find_simhash_groups
from wagewright.sources.folders import new_work_folder, stage
from wagewright.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of the vocabulary file ``name`` on the machine that submits the job."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(vocab_dir, name)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum ID in its near-duplicate group."""
    groups_df = find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document secret counts by kind, a digest of the pattern-matched spans, and all spans.

    Spans are formatted as ``kind:start:end`` and cover the full match, so the span of an assignment runs from
    the variable name to the end of the value.
    """
    docs_df = read_table(spark, data_dir, "documents")
    secrets_df = secret_scan.find_secrets(
        docs_df, vocabulary_path(RANK_FILE, tokenizer_dir)
    )

    def to_match_span(span: Column) -> Column:
        rank = F.array_position(
            F.lit([*secret_scan.PATTERNS, secret_scan.RANDOM_KIND]), span["kind"]
        ).alias("rank")
        return F.struct(
            span["match_start"].alias("start"),
            rank,
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secrets_df.withColumn(
        "spans", F.sort_array(F.transform("spans", to_match_span))
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document quotes or paraphrases benchmark items, and which item it matches best."""
    docs_df = read_table(spark, data_dir, "documents")
    leaks_df = decontamination.find_leaks(
        docs_df, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs_df, leaks_df)


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs, whether they were verified, and whether they round-trip."""
    return encode_documents(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(PIECE_MODEL, tokenizer_dir),
    )


def is_held_out() -> Column:
    """Return a predicate that selects the 20% evaluation holdout by hashing ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_toxicity(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``docs_df``, excluding the holdout set."""
    return toxicity.train_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs_df = read_table(spark, data_dir, "documents")
    scores_df = toxicity.score_toxicity(
        docs_df, learn_toxicity(spark, docs_df, data_dir)
    )
    predicted = (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of lines duplicated from earlier documents, and digest of the rest."""
    docs_df = read_table(spark, data_dir, "documents")
    report_df = LineIndex.build(docs_df).report(docs_df)
    return report_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def token_record_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, then read back each record's offset, length and CRC-32."""
    path = new_work_folder(spark, "token-records")
    docs_df = read_table(spark, data_dir, "documents")
    token_records.write_token_records(
        docs_df, path, vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    records_df = token_records.read_token_records(spark, path, packed=True)
    return records_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, then read back each page's payload size and digest, resolving revisit records."""
    path = new_work_folder(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), path)

    def read(record_type: str, payloads: bool) -> DataFrame:
        records_df = warc.read_warc(
            spark,
            path,
            F.col("record_type") == record_type,
            payloads,
            [warc.PAGE_ID_HEADER],
        )
        return records_df.withColumn("page_id", F.col("page_id").cast("bigint"))

    size = F.octet_length("payload").cast("bigint")
    digest = warc.hex_to_base32(F.sha1("payload"))
    response_cols = [
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "record_id",
    ]
    responses_df = stage(
        read("response", payloads=True).select(*response_cols), "responses"
    )
    lookup_df = responses_df.selectExpr(
        "record_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits_df = read("revisit", payloads=False).selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    return responses_df.unionByName(
        revisits_df.join(lookup_df, "record_id"), allowMissingColumns=True
    ).drop("record_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the minimum ID in its group, and whether it has that ID."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"))
