"""Test that the word cache returns correct values, stays within its size limit and retains frequently used words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.tasks.memory import WordCache
from starcast.llm.tasks.words import Vocabulary


def get_cache_misses(cache: WordCache, words: list[bytes]) -> set[bytes]:
    """Look up ``words``, assert that each maps to its expected value (the reversed word) and return the cache misses."""
    misses = set()

    def reverse_words(uncached: pa.Array) -> pa.Array:
        misses.update(uncached.to_pylist())
        return pa.array(
            [word[::-1] for word in uncached.to_pylist()], pa.large_binary()
        )

    assert cache.recall(
        pa.array(words, pa.large_binary()), reverse_words
    ).to_pylist() == [word[::-1] for word in words]
    return misses


def make_words(prefix: str, count: int) -> list[bytes]:
    return [f"{prefix}-{i}".encode() for i in range(count)]


@pytest.mark.parametrize("limit", [16, 400, 1 << 20])
@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("aé\0", min_size=1, max_size=4).map(str.encode), unique=True),
        max_size=8,
    )
)
def test_cache_returns_correct_values_and_respects_size_limit(limit, batches):
    cache = WordCache(limit)
    for words in batches:
        get_cache_misses(cache, words)
        assert cache.n_bytes <= limit


def test_full_cache_retains_frequent_words_and_admits_new_ones():
    cache = WordCache(20_000)
    for topic in ("first", "second"):
        frequent_words = make_words(topic, 120)
        for batch_id in range(40):
            misses = get_cache_misses(
                cache, frequent_words + make_words(f"{topic}-{batch_id}", 60)
            )
        assert misses.isdisjoint(frequent_words)


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        Vocabulary, "hashes", lambda words: np.zeros(len(words), np.int64)
    )
    cache = WordCache(1 << 20)
    for words in ([b"ab", b"cd"], [b"ef", b"cd", b"ab"], [b"ab"]):
        get_cache_misses(cache, words)
