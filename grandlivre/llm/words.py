"""Vectorised word tokenisation for batches of texts: byte offsets, hashes and a value cache."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from grandlivre.llm.tasks import byte_lengths, split_bytes, offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive hashes."""
    return mix64(left * _HASH_MULTIPLIER + right)


def rolling_reduce(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


class Words:
    """Whitespace-delimited words of a batch of UTF-8 texts.

    Words are indexed across the whole batch; those of text ``i`` start at index ``first[i]``.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        # Spaces separate the texts and pad the buffer so an 8-byte read is safe at any word's end.
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_whitespace = (byte_values == 32) | (byte_values - np.uint8(9) < 5)
        self._edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = 1 + offsets(np.array([len(text) + 1 for text in texts]))
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        separators_and_words = split_bytes(
            self.data, np.concatenate([[0], self._edges])
        )
        return separators_and_words.take(np.arange(1, len(separators_and_words), 2))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _fingerprints(self.data, self.starts, self.ends)


class WordCache:
    """Bounded cache of an expensive per-word function. Only short words are cached.

    Every Python worker on an executor holds an instance, even when idle. Words and values are
    therefore stored in flat arrays, which use far less memory than individual Python objects.
    """

    def __init__(
        self,
        compute: Callable[[list], Iterable],
        value_type: pa.DataType,
        capacity: int = 600_000,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._values = pa.array([], value_type)
        # Hashes in ascending order, and the index into _words for each hash.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def values(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary())
        bounds = offsets(byte_lengths(distinct))
        data = b"".join([distinct.buffers()[2] or b"", bytes(8)])
        hashes = _fingerprints(data, bounds[:-1], bounds[1:])
        indices = self._find(distinct, hashes)
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        uncached_words = (
            encoded.dictionary.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        computed = pa.array(list(self._compute(uncached_words)), self._values.type)
        order = np.argsort(np.concatenate([hits, misses]), kind="stable")
        values = pa.concat_arrays([self._values.take(indices[hits]), computed]).take(
            order
        )
        if len(cacheable := misses[np.diff(bounds)[misses] <= _SHORT_WORD_BYTES]):
            self._remember(
                distinct.take(cacheable), hashes[cacheable], values.take(cacheable)
            )
        return values.take(encoded.indices)

    def _find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's cache index, or -1. Bytes are compared to rule out hash collisions."""
        if not len(self._hashes):
            return np.full(len(words), -1)
        indices = self._places.take(np.searchsorted(self._hashes, hashes), mode="clip")
        is_match = pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, indices, -1)

    def _remember(self, words: pa.Array, hashes: np.ndarray, values: pa.Array) -> None:
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(
            self._places, insertion_points, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words])
        self._values = pa.concat_arrays([self._values, values])
        # Frequent words tend to appear early, so evict the most recently added entries.
        if len(self._words) > self._capacity:
            target_size = int(0.8 * self._capacity)
            keep_mask = self._places < target_size
            self._hashes, self._places = (
                self._hashes[keep_mask],
                self._places[keep_mask],
            )
            self._words, self._values = (
                self._words[:target_size],
                self._values[:target_size],
            )


def _fingerprints(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. ``data`` must extend 8 bytes past the last range."""
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64)
    pending = np.arange(len(lengths))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        chunks = uint64_view[starts[pending] + offset] << excess_bits
        hashes[pending] = chain(hashes[pending], chunks)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes
