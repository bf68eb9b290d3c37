"""Tests for the corpus pipeline. The corpus, including its toxic text and benchmark item, is synthetic."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, generate_text
from wagewright.llm import queries
from wagewright.sources.folders import stage
from wagewright.sources.tables import read_table

CLEAN_DOCS = {doc_id: generate_text(60, doc_id) for doc_id in range(100)} | {
    100: generate_text(20_000, 100),
    None: generate_text(60, 101),
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(60, doc_id)} nincompoop" for doc_id in range(200, 240)
}
BENCHMARK_ITEM = generate_text(30, 999)
OTHER_DOCS = {
    300: f"{CLEAN_DOCS[0]}\n{generate_text(50, 300)}",
    301: f"{CLEAN_DOCS[100]} postscript",
    302: f"{generate_text(40, 302)} {BENCHMARK_ITEM} {generate_text(40, 303)}",
    303: None,
    304: "",
    305: CLEAN_DOCS[1],
}


def write_corpus(spark, data_dir, rows):
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
    ]
    documents(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def decode():
    return SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.PIECE_MODEL)
    ).decode


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path, decode):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | TOXIC_DOCS | OTHER_DOCS).items(), (5, CLEAN_DOCS[5])],
    )
    docs = raw_df = read_table(spark, data_dir, "documents")
    dropped_ids = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_df.dtypes
        input_rows = docs.collect()
        assert all(
            row.n_chars == len(row.text) for row in input_rows if row.text is not None
        )
        docs = stage(apply_stage(spark, docs, data_dir), name)
        dropped_ids[name] = {row.doc_id for row in input_rows} - {
            row.doc_id for row in docs.select("doc_id").collect()
        }

    assert list(dropped_ids.values()) == [
        set(TOXIC_DOCS),
        set(),
        {301, 304, 305},
        {302},
        set(),
    ]
    decoded = [(row.doc_id, decode(row.token_ids)) for row in docs.collect()]
    assert_same_rows(
        decoded, (CLEAN_DOCS | {300: generate_text(50, 300), 303: ""}).items()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
