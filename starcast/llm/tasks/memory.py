"""Per-worker cache of values computed for words, to avoid recomputing them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.tasks.arrays import from_binary_array
from starcast.llm.tasks.words import Vocabulary


class WordCache:
    """LFU cache from words to binary values. Above ``limit`` bytes, the least frequently used half is evicted.

    Words are looked up by hash and then compared in full, so hash collisions affect performance but not correctness.
    """

    def __init__(self, limit: int):
        self._limit = limit
        self._words = self._values = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)
        # Lookup index: word hashes in ascending order, and the position of each hash's word in ``_words``.
        self._hashes = np.zeros(0, np.int64)
        self._places = np.zeros(0, np.int32)

    @property
    def n_bytes(self) -> int:
        """Total size of the cache in bytes."""
        return sum(
            array.nbytes
            for array in (
                self._words,
                self._values,
                self._uses,
                self._hashes,
                self._places,
            )
        )

    def recall(
        self, words: pa.LargeBinaryArray, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.LargeBinaryArray:
        """Return each word's value, calling ``compute`` for cache misses. Words must be distinct and non-empty."""
        hashes = Vocabulary(*from_binary_array(words)).hashes()
        sort_order = hashes.argsort()
        words = words.take(sort_order)
        hashes = hashes[sort_order]
        indices = self._find(words, hashes)
        is_miss = indices < 0
        if is_miss.any():
            missing_words = words.filter(is_miss)
            indices[is_miss] = self._add(
                missing_words, hashes[is_miss], compute(missing_words)
            )
        self._uses[indices] += 1
        values = self._values.take(indices[sort_order.argsort()])
        while len(self._words) and self.n_bytes > self._limit:
            self._forget_half()
        return values

    def _find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache index of each word, or -1 for a miss."""
        if not len(self._words):
            return np.full(len(words), -1)
        indices = self._places.take(self._hashes.searchsorted(hashes), mode="clip")
        return np.where(
            pc.equal(self._words.take(indices), words).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )

    def _add(self, words: pa.Array, hashes: np.ndarray, values: pa.Array) -> np.ndarray:
        indices = len(self._words) + np.arange(len(words))
        insert_at = self._hashes.searchsorted(hashes)
        self._hashes, self._places = np.insert(
            self._hashes, insert_at, hashes
        ), np.insert(self._places, insert_at, indices)
        self._words, self._values = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._values, values])
        self._uses = np.pad(self._uses, (0, len(words)))
        return indices

    def _forget_half(self) -> None:
        """Evict the least frequently used half, and halve the remaining counts so that stale entries age out."""
        keep_mask = np.zeros(len(self._words), bool)
        keep_mask[self._uses.argsort(kind="stable")[(len(keep_mask) + 1) // 2 :]] = True
        hash_mask = keep_mask[self._places]
        new_indices = np.cumsum(keep_mask, dtype=np.int32) - 1
        self._hashes, self._places = (
            self._hashes[hash_mask],
            new_indices[self._places[hash_mask]],
        )
        self._words, self._values = self._words.filter(keep_mask), self._values.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask] // 2
