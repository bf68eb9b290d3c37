"""Tests for the toxicity classifier. The insults and target groups are fictional."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from wagewright.llm import queries
from wagewright.llm.factorization import FactorizationMachine, TrainingConfig
from wagewright.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from wagewright.sources.tables import read_table

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Each word is toxic with one group and harmless with the other, so no linear model can fit the labels.
XOR_LABELS = {
    ("green", "martians"): 1,
    ("green", "robots"): 0,
    ("rusty", "martians"): 0,
    ("rusty", "robots"): 1,
}


@pytest.fixture(scope="module")
def model(spark):
    pairs = random.Random(1).choices(list(XOR_LABELS), k=1200)
    rows = [
        (i, f"{insult} {generate_text(3, i % 20)} {group}, {i}")
        for i, (insult, group) in enumerate(pairs)
    ]
    labels = [(i, XOR_LABELS[pair]) for i, pair in enumerate(pairs)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (10**6, 1),
    ]
    docs_df = documents(spark, rows + rows[:9] + [(None, None)])
    return train_toxicity_model(docs_df, documents(spark, labels * 2, LABEL_SCHEMA))


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.5, (3, 9)))
    active_features = np.array([1, 4, 5, 8])
    interaction_sum = sum(
        fm.factors[:, a] @ fm.factors[:, b]
        for a in active_features
        for b in active_features
        if a < b
    )
    log_odds = np.array(
        [0.3, 0.3 + fm.weights[active_features].sum() + interaction_sum]
    )
    assert fm.predict(np.ones(4, int), active_features, 2) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


@pytest.mark.parametrize(("factors", "learns"), [(4, True), (0, False)])
def test_learning_feature_interactions_requires_latent_factors(factors, learns):
    features = np.tile([0, 2, 0, 3, 1, 2, 1, 3], 100)
    labels = np.tile([1, 0, 0, 1], 100)
    fm = FactorizationMachine.fit(
        np.full(400, 2), features, labels, 4, TrainingConfig(factors=factors)
    )
    assert (
        np.abs(fm.predict(np.arange(800) // 2, features, 400) - labels).max() < 0.1
    ) == learns


def test_scores_insult_group_interaction_in_long_texts(spark, model):
    rows = [
        (toxic, f"{insult.upper()} {'filler ' * 300_000}{group}!")
        for (insult, group), toxic in XOR_LABELS.items()
    ]
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert [row.score for row in scores] == pytest.approx(
        [row.doc_id for row in scores], abs=0.1
    )


@pytest.mark.parametrize("count", [2000, 6000], ids=["one shard", "two shards"])
def test_learns_word_interactions_with_large_vocabulary(spark, count):
    pairs = list(XOR_LABELS) * (count // 4 + 100)
    texts = [
        f"{insult} {generate_text(100, i)} {group}, {i}"
        for i, (insult, group) in enumerate(pairs)
    ]
    true_labels = [XOR_LABELS[pair] for pair in pairs]
    assert len({word for text in texts[:count] for word in text.split()}) > 10_000
    labels_df = documents(spark, enumerate(true_labels[:count]), LABEL_SCHEMA)
    trained_model = train_toxicity_model(
        documents(spark, enumerate(texts[:count])), labels_df
    )
    assert (
        np.mean(
            (trained_model.score(pa.array(texts[count:])) >= 0.5) == true_labels[count:]
        )
        > 0.97
    )


def test_generalizes_to_unseen_variants_of_known_insult(spark):
    suffixes = ["ish", "ard", "oon", "ed", "ling", "ster", "ums", "y"]
    rows = [
        (i, generate_text(30, i) + (f" zork{suffixes[i % 8]}" if i < 64 else ""))
        for i in range(300)
    ]
    rows += enumerate(EDGE_CASE_TEXTS, start=300)
    labels_df = documents(
        spark, [(doc_id, int(doc_id < 64)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    trained_model = train_toxicity_model(documents(spark, rows), labels_df)
    scores = trained_model.score(
        pa.array(
            [
                f"{generate_text(30, 1000)} {word}"
                for word in ("zorkface", "Zorkhead!", "zoom")
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [True, True, False]


def test_training_without_words_learns_only_class_prior(spark):
    docs_df = documents(spark, [(1, ""), (2, "?!")])
    labels_df = documents(spark, [(1, 0), (2, 1)], LABEL_SCHEMA)
    assert train_toxicity_model(docs_df, labels_df).score(
        pa.array(["a b", ""])
    ) == pytest.approx([3 / 7, 3 / 7])


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, ""), (None, "")]
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (None, 0, 1, 2)}) == 1


def test_drop_toxic_filters_rows_and_preserves_columns(spark, model):
    docs_df = documents(
        spark, [(1, "rusty robots"), (1, "green robots"), (None, "rusty martians")]
    )
    assert_same_rows(
        drop_toxic(docs_df, model), docs_df.filter("text != 'rusty robots'")
    )
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    baseline_model = train_toxicity_model(
        documents(spark, [(1, "a b"), (2, None)]),
        documents(spark, labels, LABEL_SCHEMA),
    )
    assert (baseline_model.score(pa.array(["a b", ""])) < 0.34).all()


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert len(rows) == read_table(spark, medium_data, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    true_labels = {
        row.doc_id: row.toxic
        for row in read_table(spark, medium_data, "labels").collect()
    }
    held_out_results = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([toxic == predicted for toxic, predicted in held_out_results]) > 0.94
    assert np.mean([predicted for toxic, predicted in held_out_results if toxic]) > 0.6
