"""Toxicity scoring for documents, using a factorization machine over hashed terms.

A text's terms are its distinct words and their stems of several lengths, all hashed into a fixed-size feature
space. Stems let the model generalize to word forms not seen in training. Features are binary, so an insult has
the same weight in a long text as in a short one. Each task runs gradient descent on its own shards of the
examples, and the driver collects only the summed results, whose size is bounded by the feature space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.llm.documents import ROW_KEY, select_keyed_texts, get_clean_text
from wagewright.llm.factorization import (
    ProximalAdaGrad,
    FactorizationMachine,
    TrainingConfig,
    count_features_by_label,
)
from wagewright.llm.tasks import (
    Batches,
    buffer_to_binary_array,
    map_batches,
    prepare_session,
    find_run_starts,
    tree_sum_partitions,
    texts_to_buffer,
    slice_text_batches,
)
from wagewright.llm.words import hash_words, lookup_vocab_indices
from wagewright.operators.joins import broadcast_if_small
from wagewright.schema import quote
from wagewright.sources.folders import stage

TOXICITY_THRESHOLD = 0.5
NUM_FEATURES = 1 << 20

_STEM_BYTES = range(4, 9)
_HASH_BATCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Feature ``i`` of ``machine`` indicates the presence of the hashed term ``terms[i]``. Terms whose fitted
    parameters are all zero are omitted.
    """

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.machine.predict(*_extract_features(texts, self.terms), len(texts))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on all terms of the documents labelled toxic (1) or clean (0) in ``labels``, joined on ``id_column``.

    Null ids and other label values are ignored, and a document with conflicting labels is treated as toxic. Texts
    are deduplicated per label. With no training examples, the model scores every text as one third.
    """
    examples = _build_training_examples(
        select_keyed_texts(docs, id_column, text_column),
        labels,
        config,
        id_column,
        label_column,
    )
    optimizer = ProximalAdaGrad(tree_sum_partitions(examples, _count_terms), config)
    for merge_round in range(optimizer.merges):
        broadcast_optimizer = docs.sparkSession.sparkContext.broadcast(optimizer)
        optimizer.merge(
            tree_sum_partitions(
                examples,
                partial(
                    _run_gradient_descent,
                    broadcast_optimizer,
                    optimizer.state.shape,
                    merge_round,
                ),
            )
        )
        broadcast_optimizer.destroy()
    machine = optimizer.machine()
    terms = np.flatnonzero((machine.weights != 0) | machine.factors.any(axis=0)).astype(
        np.uint32
    )
    return ToxicityModel(
        terms,
        FactorizationMachine(
            machine.bias, machine.weights[terms], machine.factors[:, terms]
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row of ``docs``.

    The score depends only on the row's full text. Null and empty texts score the same as any text with no known
    terms. Ids are passed through, including nulls and duplicates. No shuffle is required.
    """
    score = _score_column(docs, model, text_column)
    return docs.select(
        docs[quote(id_column)].cast("bigint").alias("doc_id"), score.alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(_score_column(docs, model, text_column) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            model.score(batch["text"])
            for batch in slice_text_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    prepare_session(docs.sparkSession)
    return F.arrow_udf(score_texts, "double")(get_clean_text(docs, text_column))


def _build_training_examples(
    texts: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    id_column: str,
    label_column: str,
) -> DataFrame:
    """Stage the ``shard``, ``label`` and packed ``features`` of each distinct labelled text, partitioned by shard."""
    label = labels[quote(label_column)].try_cast("int")
    doc_labels = labels.filter(label.isin(0, 1)).groupBy(
        labels[quote(id_column)].cast("bigint").alias("doc_id")
    )
    doc_labels = stage(doc_labels.agg(F.max(label).alias("label")), "toxicity-labels")
    grouped_texts = texts.join(broadcast_if_small(doc_labels), "doc_id").groupBy(
        "text_hash", "label"
    )
    deduplicated_keys = stage(
        grouped_texts.agg(F.min("doc_id").alias("doc_id")), "toxicity-texts"
    )
    num_shards = max(-(-deduplicated_keys.count() // config.shard_rows), 1)
    sharded_texts = (
        texts.join(broadcast_if_small(deduplicated_keys), list(ROW_KEY))
        .selectExpr(
            f"int(pmod(text_hash, {num_shards})) AS shard", "text_hash", "label", "text"
        )
        .repartitionById(num_shards, "shard")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY shard, text_hash, label ORDER BY label) AS copy",
        )
        .filter("copy = 1")
        .sortWithinPartitions("shard", "text_hash", "label")
    )
    return stage(
        map_batches(
            sharded_texts, _hash_terms, "shard int, label int, features binary"
        ),
        "toxicity-examples",
    )


def _hash_terms(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _HASH_BATCH_BYTES):
        row_indices, features = _distinct_pairs(
            *map(np.concatenate, zip(*_extract_terms(batch["text"])))
        )
        packed = buffer_to_binary_array(
            features.astype(np.int32),
            4 * np.searchsorted(row_indices, np.arange(len(batch) + 1)),
        )
        yield batch.select(["shard", "label"]).append_column(
            "features", packed.cast(pa.binary())
        )


def _iter_shards(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the per-example feature counts, flattened feature indices and labels of each shard."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        )
    )
    for _, shard_runs in groupby(runs, lambda run: run["shard"][0].as_py()):
        shard = pa.concat_batches(list(shard_runs))
        data, offsets = texts_to_buffer(shard["features"])
        yield np.diff(offsets) // 4, data.view(np.int32), shard["label"].to_numpy()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _count_terms(batches: Batches) -> np.ndarray:
    return sum(
        (
            count_features_by_label(*shard, NUM_FEATURES)
            for shard in _iter_shards(batches)
        ),
        np.zeros((2, NUM_FEATURES + 1), np.int64),
    )


def _run_gradient_descent(
    descent: Broadcast, shape: tuple[int, ...], merge: int, batches: Batches
) -> np.ndarray:
    total = np.zeros(shape, np.float32)
    for shard in _iter_shards(batches):
        total += descent.value.descend(*shard, merge)
    return total


def _extract_features(
    texts: pa.Array, known_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, index in ``known_terms``) pairs for the known terms in ``texts``."""
    matches = []
    for row_indices, terms in _extract_terms(texts):
        features = lookup_vocab_indices(known_terms, terms)
        is_known = features < len(known_terms)
        matches.append((row_indices[is_known], features[is_known]))
    return _distinct_pairs(*map(np.concatenate, zip(*matches)))


def _extract_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashed features for all words, then for each stem length, including duplicates."""
    words = hash_words(texts)
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(words.offsets)
    )
    yield row_indices, words.hashes.astype(np.uint32) & (NUM_FEATURES - 1)
    for length in _STEM_BYTES:
        word_indices, stems = words.stems(length)
        yield row_indices[word_indices], stems.astype(np.uint32) & (NUM_FEATURES - 1)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of 32-bit integers. Values in ``right`` must be non-negative."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
