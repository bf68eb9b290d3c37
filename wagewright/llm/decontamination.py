"""Finding benchmark items, quoted or paraphrased, in a corpus.

Documents and items are cut into overlapping passages and placed in a latent semantic space. Wherever a
document's passage has a high cosine with an item's, or the two share a run of words, the words around it are aligned
with the item by their longest common subsequence, and searched for the item's answer. Runs are looked up by their
hashes, because a short quotation can have any cosine with the passage around it. No document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.llm.documents import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    get_clean_text,
)
from wagewright.llm.latent import (
    Vocabulary,
    IdfWeights,
    fit_latent_spaces,
    find_overlapping_windows,
)
from wagewright.llm.tasks import (
    Batches,
    expand_runs,
    map_batches,
    counts_to_offsets,
    find_run_starts,
    slice_text_batches,
)
from wagewright.llm.words import hash_words, lookup_vocab_indices
from wagewright.schema import quote
from wagewright.sources.folders import stage
from wagewright.sources.tables import create_dataframe

_LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, lcs_share double, has_answer boolean"
_EXCERPT_SCHEMA = "item_id bigint, words binary, answer binary, extended binary"
_PASSAGE_BATCH_SIZE = 1024
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakSearchConfig:
    """The settings of a search.

    * ``passage_words``: the length of a passage. Each overlaps the next by half.
    * ``rank``, ``power_iterations``: the size of the latent space, and further passes to refine it.
    * ``min_cosine``: makes a candidate. It is lowered in proportion for an item that is lighter than the
      document's passage, since even a full quotation could not give it more.
    * ``min_share``: makes a leak, as the IDF-weighted share of the item that the common subsequence covers.
      ``min_share_with_answer`` is enough if the answer stands there too. Either way ``min_common_words``, or
      all words of a shorter item, must be found in order.
    * ``min_run_words``: so many common words without a gap are always a leak, whatever their cosine and share.
    * ``min_item_words``: shorter items cannot be told from ordinary text and are not searched for.
    * ``excerpt_words``: a longer item is cut into equal excerpts, any of which is a leak.
    * ``closing_words``: how many of an item's last words stand for its answer if it is given none.
    * ``block_passages``: the benchmark passages that share a space. A larger benchmark gets more spaces, so
      accuracy does not depend on its size.
    * ``blocks_per_scan``: the spaces that are learned and searched in the same three scans of the corpus. It bounds
      memory; a still larger benchmark takes further scans.
    """

    passage_words: int = 32
    rank: int = 128
    power_iterations: int = 0
    min_cosine: float = 0.45
    min_share: float = 0.6
    min_share_with_answer: float = 0.45
    min_common_words: int = 8
    min_run_words: int = 13
    min_item_words: int = 4
    excerpt_words: int = 128
    closing_words: int = 4
    block_passages: int = 512
    blocks_per_scan: int = 8


class Excerpt(NamedTuple):
    """A benchmark item, or a stretch of a long one, and its answer, as hashed words or as terms.

    ``extended`` is the ``words`` and enough of the item's next ones to finish any run that begins among them.
    """

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray
    extended: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id``, ``lcs_share`` and ``has_answer`` for each document and item it leaks.

    ``benchmark`` has an ``item_id`` and a ``text``. Where it gives no answer, an item's closing words stand for
    one. Case, spacing and punctuation do not matter. Null and empty texts match nothing on either side, repeated
    rows give one finding, and null ids are reported as they are.
    """
    texts = select_keyed_texts(docs, id_column, text_column)
    found = [
        _search_excerpts(texts, excerpts, search)
        for excerpts in _iter_excerpt_batches(benchmark, answer_column, search)
    ]
    leaks = reduce(
        DataFrame.union, found, create_dataframe(docs.sparkSession, [], _LEAK_SCHEMA)
    )
    best = [
        F.max("lcs_share").alias("lcs_share"),
        F.max("has_answer").alias("has_answer"),
    ]
    return leaks.groupBy(*ROW_KEY, "item_id").agg(*best)


def build_contamination_report(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``contaminated``, ``n_items``, and its fullest leak if it has any.

    That leak is given as ``item_id``, ``lcs_share`` and ``has_answer``. Ties go to the smallest item id.
    """
    fullest = F.expr(
        "min(struct(-lcs_share, item_id, lcs_share, has_answer)) AS fullest"
    )
    summary = stage(
        leaks.groupBy(*ROW_KEY).agg(F.count("*").alias("n_items"), fullest),
        "leaks-by-document",
    )
    return join_results(docs, summary, "left", id_column, text_column).select(
        docs[quote(id_column)].cast("bigint").alias("doc_id"),
        summary["n_items"].isNotNull().alias("contaminated"),
        F.coalesce(summary["n_items"], F.lit(0)).alias("n_items"),
        *[
            summary["fullest"][name].alias(name)
            for name in ("item_id", "lcs_share", "has_answer")
        ],
    )


def drop_contaminated(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have none of the ``leaks``."""
    return join_results(
        docs, leaks.select(*ROW_KEY), "left_anti", id_column, text_column
    )


def compute_weighted_lcs(
    matches: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The weight and the length of the heaviest subsequence that each region has in common with a text.

    ``matches[i, r, j]`` says that word ``i`` of the text, of integer ``weights[i]``, is word ``j`` of region ``r``.
    """
    best = np.zeros((matches.shape[1], matches.shape[2] + 1), np.int64)
    # One number holds both figures: the weight as its quotient by this base, the length as its remainder.
    base = len(weights) + 1
    for matched, gain in zip(matches, weights * base + 1):
        np.maximum.accumulate(
            np.maximum(best[:, 1:], matched * (best[:, :-1] + gain)),
            axis=1,
            out=best[:, 1:],
        )
    return np.divmod(best[:, -1], base)


def has_contiguous_match(matches: np.ndarray, length: int) -> np.ndarray:
    """For ``matches`` as in ``common_subsequence``, whether each region has ``length`` of the words in a row."""
    reached = 1
    while step := min(reached, length - reached):
        matches = matches[step:, :, step:] & matches[:-step, :, :-step]
        reached += step
    return matches.any(axis=(0, 2))


class BenchmarkIndex:
    """Excerpts placed in latent spaces, ready to be searched for inside a task."""

    def __init__(
        self, excerpts: list[Excerpt], corpus: DataFrame, search: LeakSearchConfig
    ) -> None:
        self._search = search
        self._stride = search.passage_words // 2
        hashes = [
            words
            for excerpt in excerpts
            for words in (excerpt.words, excerpt.answer, excerpt.extended)
        ]
        vocabulary = Vocabulary(np.unique(np.concatenate(hashes)))
        terms = np.split(
            lookup_vocab_indices(vocabulary.words, np.concatenate(hashes)),
            np.cumsum(list(map(len, hashes))),
        )
        self._excerpts = [
            Excerpt(excerpt.item_id, *terms[3 * at : 3 * at + 3])
            for at, excerpt in enumerate(excerpts)
        ]

        runs = [
            _hash_ngrams(excerpt.extended, search.min_run_words) for excerpt in excerpts
        ]
        self._runs, counts = np.unique(np.concatenate(runs), return_counts=True)
        self._run_offsets = counts_to_offsets(counts)
        self._run_sources = np.column_stack(expand_runs(list(map(len, runs))))[
            np.argsort(np.concatenate(runs))
        ]

        words = np.concatenate(hashes[::3]), counts_to_offsets(
            list(map(len, hashes[::3]))
        )
        halves, row_offsets = vocabulary.lay_out(*words, self._stride, min_rows=2)
        self._excerpt_of, firsts = find_overlapping_windows(row_offsets)
        self._rows_before = firsts - row_offsets[self._excerpt_of]
        passages = np.hstack([halves[firsts], halves[firsts + 1]])

        self._weighting = IdfWeights.learn(corpus, vocabulary, passages.shape[1])
        self._norms = self._weighting.norms(passages)
        blocks = np.array_split(
            np.arange(len(passages)), -(-len(passages) // search.block_passages)
        )
        sought = [passages[members] for members in blocks]
        spaces = fit_latent_spaces(
            corpus, self._weighting, sought, search.rank, search.power_iterations
        )
        self._blocks = []
        for members, space in zip(blocks, spaces):
            # A space keeps only part of a passage. Scaled like this, each still has cosine 1 with itself.
            kept = space.project(passages[members]) / self._norms[members, None]
            self._blocks.append(
                (members, space, (kept / (kept**2).sum(axis=1, keepdims=True)).T)
            )

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int | None, float, bool]]:
        """The row, item id, share and answer check of the leaks in ``texts``, possibly more than once each."""
        words = hash_words(texts)
        halves, row_offsets = self._weighting.vocabulary.lay_out(
            words.hashes, words.offsets, self._stride, min_rows=2
        )
        quoting = self._quoting(words.hashes, words.offsets, row_offsets)
        candidates = np.unique(
            np.vstack([self._candidates(halves, row_offsets), *quoting]), axis=0
        )
        bounds = row_offsets[:, None] * self._stride
        cuts = np.union1d(
            find_run_starts(candidates[:, 0]),
            np.arange(0, len(candidates), _PASSAGE_BATCH_SIZE),
        )
        for group in np.split(candidates, cuts)[1:]:
            excerpt = self._excerpts[group[0, 0]]
            rows = group[:, 1]
            starts = group[:, 2] * self._stride
            margin = self._search.passage_words + len(excerpt.words) // 4
            places = starts[:, None] + np.arange(
                -margin, len(excerpt.extended) + margin + len(excerpt.answer)
            )
            inside = (places >= bounds[rows]) & (places < bounds[rows + 1])
            regions = np.where(inside, halves.take(places, mode="clip"), -1)
            for position, share, has_answer in self._check(excerpt, regions):
                yield rows[position], excerpt.item_id, share, has_answer

    def _candidates(self, halves: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Sorted, distinct triples of an excerpt, a text, and the row of ``halves`` where the excerpt would begin."""
        texts, firsts = find_overlapping_windows(row_offsets)
        norms = self._weighting.norms(np.hstack([halves[firsts], halves[firsts + 1]]))
        triples = []
        for members, space, directions in self._blocks:
            coordinates = space.project(halves)
            for start in range(0, len(firsts), _PASSAGE_BATCH_SIZE):
                rows = firsts[start : start + _PASSAGE_BATCH_SIZE]
                products = (
                    (coordinates[rows] + coordinates[rows + 1])
                    / self._search.min_cosine
                    @ directions
                )
                close = products > np.minimum(
                    norms[start : start + len(rows), None], self._norms[members]
                )
                passage, member = np.divmod(np.flatnonzero(close), len(members))
                begins = rows[passage] - self._rows_before[members[member]]
                triples.append(
                    np.column_stack(
                        [
                            self._excerpt_of[members[member]],
                            texts[start + passage],
                            begins,
                        ]
                    )
                )
        return np.unique(np.vstack(triples), axis=0)

    def _quoting(
        self, hashes: np.ndarray, offsets: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Triples as in ``_candidates`` for every run of ``min_run_words`` that a text shares with an excerpt."""
        length = self._search.min_run_words
        runs = lookup_vocab_indices(self._runs, _hash_ngrams(hashes, length))
        places = np.flatnonzero(runs < len(self._runs))
        texts = np.searchsorted(offsets, places, side="right") - 1
        hits = np.flatnonzero(places + length <= offsets[texts + 1])
        for start in range(0, len(hits), _PASSAGE_BATCH_SIZE):
            part = hits[start : start + _PASSAGE_BATCH_SIZE]
            shared = runs[places[part]]
            hit, position = expand_runs(
                self._run_offsets[shared + 1] - self._run_offsets[shared]
            )
            excerpts, words_before = self._run_sources[
                self._run_offsets[shared[hit]] + position
            ].T
            text, place = texts[part[hit]], places[part[hit]]
            begins = (
                row_offsets[text]
                + (place - offsets[text] - words_before) // self._stride
            )
            yield np.unique(np.column_stack([excerpts, text, begins]), axis=0)

    def _check(
        self, excerpt: Excerpt, regions: np.ndarray
    ) -> Iterator[tuple[int, float, bool]]:
        """The position, share and answer check of the ``regions`` that leak the excerpt."""
        search = self._search
        weights = np.rint(1000 * (1 + self._weighting.idf[excerpt.words])).astype(
            np.int64
        )
        matches = excerpt.extended[:, None, None] == regions
        quoted = has_contiguous_match(matches, search.min_run_words)
        matches = matches[: len(weights)]
        # A subsequence cannot weigh more than the words present in any order, which are quicker to find.
        present = weights @ matches.any(axis=2) / weights.sum()
        positions = np.flatnonzero(
            quoted | (present >= min(search.min_share, search.min_share_with_answer))
        )
        if not len(positions):
            return
        common_weights, lengths = compute_weighted_lcs(matches[:, positions], weights)
        shares = common_weights / weights.sum()
        runs = sliding_window_view(regions[positions], len(excerpt.answer), axis=1)
        answered = (runs == excerpt.answer).all(axis=2).any(axis=1)
        leaks = (shares >= search.min_share) | (
            answered & (shares >= search.min_share_with_answer)
        )
        leaks = quoted[positions] | (
            leaks & (lengths >= min(search.min_common_words, len(weights)))
        )
        yield from zip(
            positions[leaks], shares[leaks].tolist(), answered[leaks].tolist()
        )


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` hashed words in succession."""
    runs = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for start in range(length):
        runs *= _NGRAM_HASH_MULTIPLIER
        runs += hashes[start : start + len(runs)]
    return runs


def _search_excerpts(
    texts: DataFrame, excerpts: list[Excerpt], search: LeakSearchConfig
) -> DataFrame:
    index = texts.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(excerpts, texts, search)
    )

    def search_texts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            if leaks := list(index.value.find(batch["text"])):
                rows, item_ids, shares, answers = zip(*leaks)
                findings = [
                    pa.array(item_ids, pa.int64()),
                    pa.array(shares),
                    pa.array(answers),
                ]
                columns = batch.select(ROW_KEY).take(np.array(rows)).columns + findings
                yield pa.record_batch(
                    columns, [*ROW_KEY, "item_id", "lcs_share", "has_answer"]
                )

    return stage(map_batches(texts, search_texts, _LEAK_SCHEMA), "leaks")


def _iter_excerpt_batches(
    benchmark: DataFrame, answer_column: str | None, search: LeakSearchConfig
) -> Iterator[list[Excerpt]]:
    """The benchmark's excerpts, cut in tasks and fetched in fixed portions of about ``blocks_per_scan`` blocks."""
    answer = get_clean_text(benchmark, answer_column) if answer_column else F.lit("")
    items = benchmark.select(
        benchmark["item_id"].cast("bigint"), get_clean_text(benchmark, "text"), answer
    )
    items = items.toDF("item_id", "text", "answer").distinct()

    def cut_items(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashed = (hash_words(batch[name]) for name in ("text", "answer"))
            rows = zip(
                batch["item_id"].to_pylist(),
                *(np.split(words.hashes, words.offsets[1:-1]) for words in hashed),
            )
            if excerpts := [
                excerpt for row in rows for excerpt in _excerpts(*row, search)
            ]:
                item_ids, *columns = zip(*excerpts)
                packed = [
                    pa.array([words.tobytes() for words in column], pa.binary())
                    for column in columns
                ]
                yield pa.record_batch(
                    [pa.array(item_ids, pa.int64()), *packed], list(Excerpt._fields)
                )

    stored = stage(map_batches(items, cut_items, _EXCERPT_SCHEMA), "benchmark-excerpts")
    passages = f"greatest((length(words) div 8 - 1) div {search.passage_words // 2}, 1)"
    (total,) = stored.selectExpr(f"coalesce(sum({passages}), 0)").first()
    count = -(-total // (search.block_passages * search.blocks_per_scan))
    for number in range(count):
        portion = stored.filter(
            F.pmod(F.xxhash64(*stored.columns), count) == number
        ).toArrow()
        if rows := portion.sort_by(
            [(name, "ascending") for name in stored.columns]
        ).to_pylist():
            yield [
                Excerpt(
                    row.pop("item_id"),
                    *(np.frombuffer(b, np.uint64) for b in row.values()),
                )
                for row in rows
            ]


def _excerpts(
    item_id: int | None,
    question: np.ndarray,
    stated: np.ndarray,
    search: LeakSearchConfig,
) -> Iterator[Excerpt]:
    if len(question) >= max(search.min_item_words, 1):
        for places in np.array_split(
            np.arange(len(question)), -(-len(question) // search.excerpt_words)
        ):
            part = question[places]
            extended = question[places[0] : places[-1] + search.min_run_words]
            yield Excerpt(
                item_id,
                part,
                stated if len(stated) else part[-search.closing_words :],
                extended,
            )
