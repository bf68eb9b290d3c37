"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import cProfile
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from wagewright.llm import queries
from wagewright.llm.decontamination import (
    LeakSearchConfig,
    compute_weighted_lcs,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from wagewright.llm.latent import LatentSpace, Vocabulary, IdfWeights, randomized_svds
from wagewright.llm.words import hash_words
from wagewright.sources.tables import read_table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_randomized_svd_finds_the_leading_singular_vectors():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(400, 5)) * [9, 7, 5, 3, 2] @ rng.normal(
        size=(5, 60)
    ) + rng.normal(0, 0.1, (400, 60))
    sketch = rng.normal(size=(60, 12))
    [(vectors, values)] = randomized_svds(
        lambda bases: [matrix.T @ (matrix @ bases[0])], [sketch], 1
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix)
    assert values[:5] == pytest.approx(exact_values[:5], rel=1e-4)
    assert np.abs(exact_vectors[:5] @ vectors[:, :5]) == pytest.approx(
        np.eye(5), abs=1e-3
    )


def test_sparse_products_match_dense_tf_idf_matrix():
    rng = np.random.default_rng(2)
    idf = np.append(rng.uniform(1, 5, 11), 0).astype(np.float32)
    basis = rng.normal(size=(8, 3)).astype(np.float32)
    terms = np.array([0, 1, 3, 4, 5, 7, 8, 9])
    passages = rng.integers(12, size=(300, 6))
    space = LatentSpace(terms, idf[terms], basis)
    norms = IdfWeights(Vocabulary(np.arange(10)), idf, 300).norms(passages)
    dense = np.array([np.bincount(row, minlength=12) for row in passages]) * idf
    normalized = (dense / np.linalg.norm(dense, axis=1, keepdims=True))[:, terms]
    assert norms == pytest.approx(np.linalg.norm(dense, axis=1), rel=1e-5)
    assert space.project(passages) == pytest.approx(dense[:, terms] @ basis, abs=1e-4)
    assert space.gram_product(passages, norms) == pytest.approx(
        normalized.T @ normalized @ basis, abs=1e-3
    )


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_combine_matches_dense_product_with_hot_and_absent_terms(count):
    rng = np.random.default_rng(5)
    passages = np.column_stack(
        [np.zeros(count, int), rng.integers(2, 6, size=(count, 3))]
    )
    coefficients = rng.integers(-9, 9, size=(count, 3)).astype(np.float32)
    space = LatentSpace(
        np.arange(5), np.ones(5, np.float32), np.zeros((5, 3), np.float32)
    )
    dense = (passages[:, :, None] == space.terms).sum(axis=1)
    assert (
        space.combine(passages, coefficients).tolist()
        == (dense.T @ coefficients).tolist()
    )


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(3)
    query = rng.integers(5, size=9)
    weights = rng.integers(1, 20, 9)
    regions = rng.integers(7, size=(40, 12))

    @cache
    def reference_lcs(region, i=0, j=0):
        if i == len(query) or j == len(region):
            return 0, 0
        weight, length = reference_lcs(region, i + 1, j + 1)
        match_score = (
            (weight + weights[i], length + 1) if query[i] == region[j] else (0, 0)
        )
        return max(
            match_score,
            reference_lcs(region, i + 1, j),
            reference_lcs(region, i, j + 1),
        )

    actual = compute_weighted_lcs(query[:, None, None] == regions, weights)
    assert list(zip(*actual)) == [reference_lcs(tuple(region)) for region in regions]


@pytest.mark.parametrize("blocks_per_scan", [1, 8])
def test_detects_quotations_and_paraphrases_without_false_positives(
    spark, blocks_per_scan
):
    rng = random.Random(4)
    items = [generate_text(rng.randrange(16, 60), seed) for seed in range(60)] + [
        generate_text(500, 60),
        generate_text(120, 61),
    ]

    def pad_with_text(passage, seed):
        return f"{generate_text(rng.randrange(80), 1000 + seed)} {passage} {generate_text(rng.randrange(80), 2000 + seed)}"

    def paraphrase(item):
        return " ".join(
            "so then" if i % 6 == 2 else word.title() + ","
            for i, word in enumerate(item.split())
        )

    rows = [(i, pad_with_text(item, i)) for i, item in enumerate(items[:30])]
    rows += [(i, pad_with_text(paraphrase(items[i]), i)) for i in range(30, 60)]
    rows += [
        (60, generate_text(80_000, 99) + " " + " ".join(items[60].split()[120:260]))
    ]
    rows += [(61, pad_with_text(" ".join(items[61].split()[16:44]), 61))]
    rows += [(100 + i, generate_text(300, 3000 + i)) for i in range(150)] + list(
        enumerate(EDGE_CASE_TEXTS, start=300)
    )
    rows += [(400, pad_with_text(" ".join(sorted(items[0].split())), 400))]
    benchmark = documents(
        spark,
        [*enumerate(items), (0, items[0]), (70, None), (71, ""), (72, "ka lo")],
        BENCHMARK_SCHEMA,
    )
    config = LeakSearchConfig(
        rank=32, block_passages=80, blocks_per_scan=blocks_per_scan
    )
    leaks = find_leaks(documents(spark, rows), benchmark, config).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (i, i) for i in range(62)
    ]
    assert all(
        (leak.lcs_share == 1) == (leak.doc_id < 30 or leak.doc_id == 60)
        for leak in leaks
    )


def test_detects_short_quotations_at_every_offset_and_across_excerpts(spark):
    item = generate_text(200, 1).split()
    quotations = [
        (size, start, offset)
        for size in range(12, 21)
        for start in range(80, 104)
        for offset in range(16)
    ]
    rows = [
        (
            i,
            f"{generate_text(30 + offset, 1000 + i)} quote {' '.join(item[start : start + size])} unquote {generate_text(30, -i - 2)}",
        )
        for i, (size, start, offset) in enumerate(quotations)
    ]
    leaks = find_leaks(
        documents(spark, rows),
        documents(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA),
    ).collect()
    assert Counter(quotations[leak.doc_id][0] for leak in leaks) == dict.fromkeys(
        range(13, 21), 24 * 16
    )


def test_benchmark_blocks_share_corpus_scans(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(i, generate_text(30, i)) for i in range(40)]
    docs = documents(spark, items).select("doc_id", "text")
    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    leaks = find_leaks(
        instrumented_df,
        documents(spark, items, BENCHMARK_SCHEMA),
        LeakSearchConfig(block_passages=5),
    )
    assert_same_rows(leaks.select("doc_id", "item_id"), [(i, i) for i in range(40)])
    assert rows_read.value == 3 * len(items)


def test_benchmark_is_hashed_on_executors(spark):
    items = [(i, generate_text(30, i)) for i in range(8)] + [
        (None, generate_text(30, 8))
    ]
    with cProfile.Profile() as profile:
        leaks = find_leaks(
            documents(spark, items), documents(spark, items, BENCHMARK_SCHEMA)
        )
    assert hash_words.__code__ not in [call.code for call in profile.getstats()]
    assert_same_rows(
        leaks.select("doc_id", "item_id"), [(item_id, item_id) for item_id, _ in items]
    )


def test_loose_paraphrase_requires_answer_and_rows_are_matched_by_text(spark):
    question = "Which river rises in the northern hills, passes four old mills and reaches the sea beside our harbour?"
    paraphrase = "Which stream starts in the northern hills, passes some old mills and meets the sea near town?"
    benchmark = documents(
        spark, [(7, question, "The Silverbeck")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    rows = [
        (1, f"{paraphrase} It is the Silverbeck."),
        (2, f"{paraphrase} Nobody knows."),
        (3, "We walked by the Silverbeck."),
    ]
    rows += [(None, question), (None, question), (None, "Something else."), (4, None)]
    docs = documents(spark, rows)
    leaks = find_leaks(
        docs, benchmark, LeakSearchConfig(min_share=0.8), answer_column="answer"
    )
    report = build_contamination_report(docs, leaks).select(
        "doc_id", "contaminated", "n_items", "item_id", "has_answer"
    )
    clean_rows = [(doc_id, False, 0, None, None) for doc_id in (2, 3, None, 4)]
    assert_same_rows(
        report,
        [(doc_id, True, 1, 7, doc_id == 1) for doc_id in (1, None, None)] + clean_rows,
    )
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [*rows[1:3], *rows[5:]])


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, [(1, "text")]), documents(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, []),
            documents(spark, [(1, generate_text(20, 1))], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_query_matches_substring_search(spark, medium_data):
    items = [row.text for row in read_table(spark, medium_data, "benchmark").collect()]
    docs = read_table(spark, medium_data, "documents").collect()
    expected = [(row.doc_id, any(item in row.text for item in items)) for row in docs]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_data).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
