"""Vectorized word tokenization and 64-bit hashing over Arrow buffers, without a Python object per word.

A word is a lowercased run of letters and digits. In Chinese and Japanese, each character is a separate word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagewright.llm.tasks import expand_runs, counts_to_offsets, texts_to_buffer

# The first pattern matches non-ASCII spaces, punctuation, symbols and emoji; the second, kana and ideographs.
_NON_ASCII_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FE00}-\x{FF0F}\x{1F000}-\x{1FAFF}]"
_CJK_CHARACTERS = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"

_SEPARATOR_TO_ZERO_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Hashed words for a batch of texts. The words of text ``i`` are the slice ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``length`` bytes, and hashes of their ``length``-byte prefixes.

        ``length`` must be at most eight. Prefix hashes differ from whole-word hashes.
        """
        word_indices = np.flatnonzero(self.heads > _LOW_BYTE_MASKS[length - 1])
        return word_indices, mix64(
            (self.heads[word_indices] & _LOW_BYTE_MASKS[length]) + _GOLDEN_RATIO
        )


def hash_words(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into words and hash each word in full. ``texts`` must not contain nulls."""
    data, text_offsets = texts_to_buffer(_normalize_texts(texts))
    padded_bytes = b"\0" + data.tobytes().translate(_SEPARATOR_TO_ZERO_TABLE) + bytes(8)
    is_word_byte = np.frombuffer(padded_bytes, np.uint8) != 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = np.ascontiguousarray(boundaries[::2])
    lengths = boundaries[1::2] - starts

    # Sliding-window view: element i holds the eight bytes starting at position i.
    chunks = np.ndarray(len(data), "<u8", padded_bytes, offset=1, strides=1)
    heads = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads)

    long_word_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_indices] - 1) // 8
    word_indices, tail_indices = expand_runs(tail_counts)
    word_indices = long_word_indices[word_indices]
    byte_offsets = 8 * (tail_indices + 1)
    tails = (
        chunks[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    tail_hashes = mix64(tails + byte_offsets.astype(np.uint64) * _GOLDEN_RATIO)
    hashes[long_word_indices] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_counts)[:-1]
    )
    return TokenizedTexts(hashes, heads, np.searchsorted(starts, text_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lookup_vocab_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary hashes."""
    return (
        pc.index_in(pa.array(hashes), value_set=pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, ensure words are separated only by ASCII characters, and append a space to each text."""
    texts = pc.utf8_lower(texts.cast(pa.string()))
    data, _ = texts_to_buffer(texts)
    # Skip the regexes when possible: every character they match starts with one of these UTF-8 lead bytes.
    if ((data == 0xC2) | (data >= 0xE2)).any():
        texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")
        texts = pc.replace_substring_regex(texts, _CJK_CHARACTERS, r" \0 ")
    return pc.binary_join_element_wise(texts, "", " ")
