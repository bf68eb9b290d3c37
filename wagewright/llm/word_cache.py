"""Word-level caching for corpus tokenization.

Most tokenizers never merge across a space, so a text's token ids are the concatenated ids of its words. A small
set of words makes up most of any corpus, and a cache lookup is two orders of magnitude faster than retokenizing.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagewright.llm.tasks import buffer_to_binary_array, slice_by_size, texts_to_buffer

CACHE_BYTES = 32 * 1024 * 1024

Encode = Callable[[list[str]], Sequence[Sequence[int]]]

_ENCODE_BATCH_SIZE = 64 * 1024
_WORDS_PER_RUN = 40
_SEPARATOR = "\x01"
_SPACE = ord(" ")
# SentencePiece treats this character as a space, and runs of spaces are never split.
_LAST_BYTE_OF_METASPACE = "▁".encode()[-1]


class WordCache:
    """Tokenizes texts into packed ids using a per-word cache, calling ``encode`` only on cache misses.

    Correct only if the ids of ``a + " " + b`` equal the ids of ``a`` followed by those of ``b`` whenever both are
    non-empty and ``a`` does not end in a space. When full, the cache evicts its newer half, which holds rarer words.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as 32-bit integers."""
        words, first_word_indices = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        data, offsets = texts_to_buffer(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return buffer_to_binary_array(data, offsets[first_word_indices])

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the small set of requested words rather than on the whole cache.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(word_indices >= 0)
        slots = np.full(len(words), -1)
        slots[word_indices[hit_slots]] = hit_slots

        new_words = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._encode(
            pc.binary_replace_slice(new_words, 0, 1, b"").cast(pa.large_string())
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(slots)
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids


def encode_texts(encode: Encode, texts: pa.Array) -> pa.Array:
    """Tokenize each text and return its ids packed as 32-bit integers."""
    return pa.array(
        [_pack_ids(ids) for batch in _bounded_batches(texts) for ids in encode(batch)],
        pa.large_binary(),
    )


def encode_words(encode: Encode, words: pa.Array) -> pa.Array:
    """Tokenize words like ``encode_texts``, but without the tokenizer's overhead for each short input.

    Requires a tokenizer compatible with ``WordCache``. Runs of words are joined with a rare separator, and the
    output is split on the separator's ids. A run that cannot be joined or split cleanly is encoded word by word.
    """
    separator_ids = _pack_ids(encode([_SEPARATOR])[0])
    if not separator_ids:
        return encode_texts(encode, words)
    packed_ids = []
    for batch in _bounded_batches(words):
        runs = [
            batch[start : start + _WORDS_PER_RUN]
            for start in range(0, len(batch), _WORDS_PER_RUN)
        ]
        for run, ids in zip(
            runs, encode([f" {_SEPARATOR} ".join(run) for run in runs])
        ):
            parts = _pack_ids(ids).split(separator_ids)
            is_valid_split = all(
                word[-1:] not in " ▁" and len(part) % 4 == 0
                for word, part in zip(run, parts)
            )
            packed_ids += (
                parts
                if is_valid_split and len(parts) == len(run)
                else map(_pack_ids, encode(run))
            )
    return pa.array(packed_ids, pa.large_binary())


def unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all texts as a flat array, along with each text's offset into it."""
    data, offsets = texts_to_buffer(packed_ids)
    return data.view(np.int32), offsets // 4


def limit_threads(num_threads: int) -> None:
    """Limit the tokenizers library's thread pool, which defaults to all cores. A worker's first use fixes the size."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))


def _pack_ids(ids: Sequence[int]) -> bytes:
    return array("i", ids).tobytes()


def _bounded_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield size-limited batches of texts, since tokenizers use hundreds of bytes of memory per input byte."""
    for batch in slice_by_size(
        texts, pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_SIZE
    ):
        yield batch.to_numpy(zero_copy_only=False).tolist()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, each with a leading space, and the index of each text's first word."""
    data, offsets = texts_to_buffer(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    is_word_start = data == _SPACE
    is_word_start[1:] &= (data[:-1] != _SPACE) & (data[:-1] != _LAST_BYTE_OF_METASPACE)
    is_word_start[offsets[1:] - 1] = False
    is_word_start[offsets[:-1]] = True
    starts = np.append(np.flatnonzero(is_word_start), len(data))
    return buffer_to_binary_array(data, starts), np.searchsorted(starts, offsets)
