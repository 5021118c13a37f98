"""Test word splitting, fingerprinting and caching."""

import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from grandlivre.llm.tasks import slice_bounds
from grandlivre.llm.words import WordCache, Words, rolling_reduce

TEXTS = st.lists(
    st.text("ab\0é \t\n\x0b\x1c\xa0", max_size=90).map(str.encode), max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_bytes_split(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.fingerprints().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_similar_long_words_have_distinct_fingerprints():
    words = [b"a" * position + b"b" + b"a" * (50 - position) for position in range(51)]
    assert len(set(Words(words).fingerprints())) == len(words)


@settings(deadline=None)
@given(st.lists(st.integers(0, 99), max_size=40), st.integers(1, 12))
def test_rolling_reduce_matches_brute_force(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert rolling_reduce(np.array(values), width, np.minimum).tolist() == expected


def test_full_cache_returns_correct_values():
    cache = WordCache(lambda words: map(len, words), pa.int64(), capacity=3)
    for words in (["a", "bb", "a"], ["ccc", "dddd", "e" * 99, "bb"], ["dddd", "a"], []):
        assert cache.values(pa.array(words, pa.string())).to_pylist() == [
            *map(len, words)
        ]


def test_cached_words_use_little_memory_and_are_not_recomputed():
    words = pa.array([f"word{i}" for i in range(50_000)])
    batch_sizes = []

    def compute_values(batch):
        batch_sizes.append(len(batch))
        return [int(word[4:]) / 2 for word in batch]

    cache = WordCache(compute_values, pa.float64())
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        cache.values(words)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 40 * len(words)
    assert cache.values(words[::-1]).to_pylist() == [
        n / 2 for n in reversed(range(len(words)))
    ]
    assert sum(batch_sizes) == len(words)


def test_cache_handles_fingerprint_collisions(monkeypatch):
    monkeypatch.setattr(
        "grandlivre.llm.words.chain", lambda left, _: np.zeros_like(left)
    )
    cache = WordCache(lambda words: map(str.upper, words), pa.string())
    for words in (["a", "b", ""], ["b", "c", "a", ""], ["c"]):
        assert cache.values(pa.array(words)).to_pylist() == [*map(str.upper, words)]


def test_slice_bounds_do_not_split_rows():
    assert list(slice_bounds(np.array([4, 4, 4, 50, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]
    assert list(slice_bounds(np.array([], int))) == []
