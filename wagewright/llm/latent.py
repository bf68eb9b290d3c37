"""Latent semantic analysis (LSA) of TF-IDF passages, fitted on a whole corpus with randomized SVD.

Each space's matrix has one row per corpus passage and query passage. Its columns are limited to the query
vocabulary: other words cannot increase a passage's similarity to a query, so they only contribute to the passage's
norm. The matrix is never materialized. Each task multiplies its rows by a thin basis and returns only the sums,
whose size is independent of the corpus size. Multiple spaces are fitted in the same scans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagewright.llm.tasks import (
    Batches,
    expand_runs,
    counts_to_offsets,
    tree_sum_partitions,
    slice_text_batches,
)
from wagewright.llm.words import hash_words, lookup_vocab_indices

_OOV_BUCKETS = 1 << 18
_CACHE_BLOCK_ROWS = 1024
_SUM_BATCH_SIZE = 16
# IDF smoothing, so that a single occurrence does not make a word look common in a very small corpus.
_UNSEEN_PASSAGES = 1000


@dataclass(frozen=True)
class Vocabulary:
    """Assigns term ids: first the hashed ``words``, then the out-of-vocabulary buckets, then the padding id."""

    words: np.ndarray

    @property
    def padding(self) -> int:
        return len(self.words) + _OOV_BUCKETS

    def lay_out(
        self, hashes: np.ndarray, offsets: np.ndarray, width: int, min_rows: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word hashes to padded rows of ``width`` term ids. Return the rows and each text's row offsets."""
        term_ids = lookup_vocab_indices(self.words, hashes)
        term_ids = term_ids + (term_ids == len(self.words)) * (
            hashes.astype(np.int32) & (_OOV_BUCKETS - 1)
        )
        return _to_padded_rows(term_ids, offsets, width, self.padding, min_rows)

    def passages(self, texts: pa.Array, width: int) -> np.ndarray:
        """Split the texts into consecutive passages and return one row of term ids per passage."""
        words = hash_words(texts)
        return self.lay_out(words.hashes, words.offsets, width)[0]


@dataclass(frozen=True)
class IdfWeights:
    """Smoothed ``idf`` per term (0 for padding) for a corpus of ``passage_count`` passages."""

    vocabulary: Vocabulary
    idf: np.ndarray
    passage_count: int

    @classmethod
    def learn(cls, corpus: DataFrame, vocabulary: Vocabulary, width: int) -> IdfWeights:
        """Fit IDF weights in one scan of the corpus's ``text`` column, split into passages of ``width`` words."""

        def count_terms(batches: Batches) -> np.ndarray:
            doc_freqs = np.zeros(vocabulary.padding + 1, np.int64)
            num_passages = 0
            for batch in slice_text_batches(batches):
                sorted_terms = np.sort(
                    vocabulary.passages(batch["text"], width), axis=1
                )
                doc_freqs += np.bincount(
                    sorted_terms[_is_first_occurrence(sorted_terms)],
                    minlength=len(doc_freqs),
                )
                num_passages += len(sorted_terms)
            return np.append(doc_freqs[:-1], num_passages)

        counts = tree_sum_partitions(corpus.select("text"), count_terms)
        doc_freqs = counts[:-1]
        num_passages = int(counts[-1])
        idf = np.append(np.log((num_passages + _UNSEEN_PASSAGES) / (doc_freqs + 1)), 0)
        return cls(vocabulary, idf.astype(np.float32), num_passages)

    def norms(self, passages: np.ndarray) -> np.ndarray:
        """Return each passage's TF-IDF L2 norm. A term's n-th occurrence adds 2n - 1 to its squared count."""
        sorted_terms = np.sort(passages, axis=1)
        columns = np.arange(passages.shape[1], dtype=np.int16)
        prior_counts = columns - np.maximum.accumulate(
            _is_first_occurrence(sorted_terms) * columns, axis=1
        )
        return np.sqrt(
            (self.idf[sorted_terms] ** 2 * (2 * prior_counts + 1)).sum(axis=1)
        )


@dataclass(frozen=True)
class LatentSpace:
    """An LSA space with one ``basis`` row and one ``idf`` weight per id in ``terms``, which is sorted ascending."""

    terms: np.ndarray
    idf: np.ndarray
    basis: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project the passages' TF-IDF vectors into the latent space."""
        return _sum_rows(self.basis * self.idf[:, None], self._places(passages))

    def combine(self, passages: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one weighted sum of the passages' TF-IDF vectors per column of ``weights``."""
        basis_rows = self._places(passages).ravel()
        in_vocab = np.flatnonzero(basis_rows < len(self.terms))
        occurrences = np.sort(
            basis_rows[in_vocab].astype(np.int64) << 32 | in_vocab // passages.shape[1]
        )
        rows = occurrences & 0xFFFFFFFF
        offsets = np.searchsorted(occurrences, np.arange(len(self.terms) + 1) << 32)
        # Tree reduction: sum each term's rows in small batches, repeating until one row per term remains.
        while True:
            groups, offsets = _to_padded_rows(
                rows, offsets, _SUM_BATCH_SIZE, len(weights), min_rows=1
            )
            weights = _sum_rows(weights, groups)
            rows = np.arange(len(groups))
            if len(weights) == len(self.terms):
                return weights * self.idf[:, None].astype(np.float64)

    def gram_product(self, passages: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ basis``, where each row of ``A`` is a passage's TF-IDF vector divided by its norm."""
        return self.combine(passages, self.project(passages) / norms[:, None] ** 2)

    def _places(self, passages: np.ndarray) -> np.ndarray:
        """Map term ids to basis row indices. Terms outside the basis map to ``len(self.terms)``."""
        term_to_row = np.full(self.terms[-1] + 2, len(self.terms), np.int32)
        term_to_row[self.terms] = np.arange(len(self.terms))
        return term_to_row.take(passages, mode="clip")


def fit_latent_spaces(
    corpus: DataFrame,
    idf_weights: IdfWeights,
    query_blocks: list[np.ndarray],
    rank: int,
    power_iterations: int = 0,
) -> list[LatentSpace]:
    """Fit one space per block of query passages, weighting the block and the corpus's ``text`` equally.

    The corpus is scanned once, plus once per power iteration, regardless of the number of blocks.
    """
    width = query_blocks[0].shape[1]
    term_lists = [
        np.unique(block[block != idf_weights.vocabulary.padding])
        for block in query_blocks
    ]

    def build_spaces(bases: list[np.ndarray]) -> list[LatentSpace]:
        return [
            LatentSpace(t, idf_weights.idf[t], basis.astype(np.float32))
            for t, basis in zip(term_lists, bases)
        ]

    def multiply_grams(bases: list[np.ndarray]) -> list[np.ndarray]:
        spaces = build_spaces(bases)
        corpus_products = _mean_gram_products(corpus, idf_weights, spaces, width)
        query_products = (
            s.gram_product(b, idf_weights.norms(b)) / len(b)
            for s, b in zip(spaces, query_blocks)
        )
        return list(map(np.add, corpus_products, query_products))

    # Initialize with random linear combinations of the query passages so that each is represented in its space.
    def build_sketch(space: LatentSpace, block: np.ndarray) -> np.ndarray:
        coefficients = (
            np.random.default_rng(0)
            .normal(size=(len(block), min(rank, len(block))))
            .astype(np.float32)
        )
        return space.combine(block, coefficients / idf_weights.norms(block)[:, None])

    sketches = list(
        map(
            build_sketch,
            build_spaces([np.zeros((len(terms), 0)) for terms in term_lists]),
            query_blocks,
        )
    )
    return build_spaces(
        [
            basis
            for basis, _ in randomized_svds(multiply_grams, sketches, power_iterations)
        ]
    )


def randomized_svds(
    multiply_grams: Callable[[list[np.ndarray]], list[np.ndarray]],
    sketches: list[np.ndarray],
    power_iterations: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute the top right singular vectors (as columns) and singular values of matrices too tall to fit in memory.

    Given one ``B`` per matrix ``A``, ``multiply_grams`` returns each ``A.T @ A @ B``. Each sketch is a random matrix
    with one column per requested vector. The final product is factorized with the Nystrom method, which saves an
    extra pass over the data (Halko, Martinsson and Tropp, 2011).
    """
    products = sketches
    for _ in range(power_iterations + 1):
        bases = [np.linalg.qr(image).Q for image in products]
        products = multiply_grams(bases)
    return list(map(_factorize, bases, products))


def find_overlapping_windows(row_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start row of each two-row sliding window. Every text must span at least two rows."""
    text_indices, positions = expand_runs(np.diff(row_offsets) - 1)
    return text_indices, row_offsets[text_indices] + positions


def _mean_gram_products(
    corpus: DataFrame, idf_weights: IdfWeights, spaces: list[LatentSpace], width: int
) -> list[np.ndarray]:
    """Return each space's ``gram_product`` averaged over all corpus passages."""
    broadcast_state = corpus.sparkSession.sparkContext.broadcast((idf_weights, spaces))
    offsets = counts_to_offsets([space.basis.size for space in spaces])

    def sum_gram_products(batches: Batches) -> np.ndarray:
        task_idf_weights, task_spaces = broadcast_state.value
        total = np.zeros(offsets[-1])
        for batch in slice_text_batches(batches):
            passages = task_idf_weights.vocabulary.passages(batch["text"], width)
            norms = task_idf_weights.norms(passages)
            for space, part in zip(task_spaces, np.split(total, offsets[1:-1])):
                part += space.gram_product(passages, norms).ravel()
        return total.astype(np.float32)

    means = tree_sum_partitions(corpus.select("text"), sum_gram_products) / max(
        idf_weights.passage_count, 1
    )
    return [
        part.reshape(space.basis.shape)
        for space, part in zip(spaces, np.split(means, offsets[1:-1]))
    ]


def _factorize(basis: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ image)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    gram_root = (
        image @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(gram_root, full_matrices=False)
    return singular_vectors, singular_values


def _to_padded_rows(
    values: np.ndarray, offsets: np.ndarray, width: int, padding: int, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each segment of ``values``, delimited by ``offsets``, into padded rows. Return rows and row offsets."""
    lengths = np.diff(offsets)
    row_offsets = counts_to_offsets(np.maximum(-(-lengths // width), min_rows))
    padded = np.full(row_offsets[-1] * width, padding, np.int32)
    padded[
        np.arange(len(values))
        + np.repeat(row_offsets[:-1] * width - offsets[:-1], lengths)
    ] = values
    return padded.reshape(-1, width), row_offsets


def _sum_rows(matrix: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sum the ``matrix`` rows indexed by each row of ``groups``. Index ``len(matrix)`` is padding and adds zero."""
    matrix = np.vstack([matrix, np.zeros((1, matrix.shape[1]))], dtype=np.float32)
    sums = np.empty((len(groups), matrix.shape[1]), np.float32)
    ones = np.ones(groups.shape[1], np.float32)
    step = max(_CACHE_BLOCK_ROWS // len(ones), 1)
    for start in range(0, len(groups), step):
        gathered = matrix.take(groups[start : start + step].T, axis=0, mode="clip")
        np.matmul(
            ones,
            gathered.reshape(len(ones), -1),
            out=sums[start : start + step].reshape(-1),
        )
    return sums


def _is_first_occurrence(sorted_terms: np.ndarray) -> np.ndarray:
    is_first = np.ones(sorted_terms.shape, bool)
    is_first[:, 1:] = sorted_terms[:, 1:] != sorted_terms[:, :-1]
    return is_first
