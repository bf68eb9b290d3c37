"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) vectorized over arrays of 64-bit hashes.

It has no false negatives and a false positive rate of about 1 in 10,000. Unlike a Bloom filter, it
supports deletion.
"""

from __future__ import annotations

import numpy as np

_BUCKET_SLOTS = 4
_INITIAL_LOAD = 0.7
_MAX_ROUNDS = 500


class FilterFullError(Exception):
    """Insertion failed. The filter has dropped some keys and must be rebuilt with a larger capacity."""


class CuckooFilter:
    """A table of buckets with four 16-bit fingerprints each (0 is an empty slot). A key has two candidate buckets."""

    def __init__(self, slots: bytes) -> None:
        self._table = np.frombuffer(slots, "<u2").reshape(-1, _BUCKET_SLOTS).copy()
        self._mask = len(self._table) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from ``hashes``, with spare capacity."""
        num_buckets = 1 << int(len(hashes) / _BUCKET_SLOTS / _INITIAL_LOAD).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * _BUCKET_SLOTS * num_buckets))
            try:
                cuckoo_filter.insert(hashes)
            except FilterFullError:
                num_buckets *= 2
            else:
                return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, buckets = self._locate(hashes)
        return self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, hashes: np.ndarray) -> None:
        """Insert keys that are not yet in the filter. Raises ``FilterFullError`` if they do not all fit.

        Each round inserts one key per target bucket, evicting an existing entry if the bucket is full.
        Evicted and still-pending keys try their alternate bucket in the next round.
        """
        fingerprints, buckets = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_ROUNDS):
            if not len(fingerprints):
                return
            targets, key_indices = np.unique(buckets, return_index=True)
            is_empty = self._table[targets] == 0
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_BUCKET_SLOTS, size=len(targets)),
            )
            self._table[targets, slots], fingerprints[key_indices] = (
                fingerprints[key_indices],
                self._table[targets, slots],
            )
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
            buckets = self._other(buckets, fingerprints)
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted keys. Other keys with the same fingerprint keep their own entries."""
        fingerprints, buckets = self._locate(hashes)
        while len(fingerprints):
            buckets = np.where(
                self._holds(buckets, fingerprints),
                buckets,
                self._other(buckets, fingerprints),
            )
            matches = self._table[buckets] == fingerprints[:, None]
            if not matches.any(axis=1).all():
                raise KeyError("Cannot delete a key that the filter does not hold")
            slots, deleted_indices = np.unique(
                buckets * _BUCKET_SLOTS + matches.argmax(axis=1), return_index=True
            )
            self._table.flat[slots] = 0
            fingerprints = np.delete(fingerprints, deleted_indices)
            buckets = np.delete(buckets, deleted_indices)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((hashes >> 40) % 0xFFFF + 1).astype(np.uint16), hashes & self._mask

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8) & self._mask
        )

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self._table[buckets] == fingerprints[:, None]).any(axis=1)
