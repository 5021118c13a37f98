"""The gap-weighted subsequence kernel (Lodhi et al., "Text Classification using String Kernels").

Word similarity is measured by shared, possibly non-contiguous subsequences of three or four
characters, with a decay factor for each skipped character. Both word boundaries count as
characters. Because gaps are bounded, a word's features can be enumerated, and a weighted sum of
kernels against any number of landmarks reduces to one weight per subsequence. Scoring is therefore
linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np

from grandlivre.llm.tasks import concat_ranges

SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_STEP = 500


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of the given ``lengths``.

    A subsequence may skip up to ``max_skipped`` characters, each scaling its weight by ``decay``.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_skipped: int = 2
    decay: float = 0.7

    def features(self, words: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the word index, hash slot and feature value of every subsequence occurrence."""
        return tuple(map(np.concatenate, zip(*self._occurrences(words))))

    def gram(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the Gram matrix between ``words`` and ``landmarks``."""
        landmark_features = self.features(landmarks)
        landmark_idx, slots, landmark_values = (
            col[np.argsort(landmark_features[1])] for col in landmark_features
        )
        blocks = []
        for batch in batched(words, _WORDS_PER_STEP):
            word_idx, word_slots, values = self.features(batch)
            match_starts = np.searchsorted(slots, word_slots)
            match_counts = np.searchsorted(slots, word_slots, "right") - match_starts
            match_idx = concat_ranges(match_starts, match_counts)
            flat_idx = (
                np.repeat(word_idx, match_counts) * len(landmarks)
                + landmark_idx[match_idx]
            )
            products = np.repeat(values, match_counts) * landmark_values[match_idx]
            blocks.append(np.bincount(flat_idx, products, len(batch) * len(landmarks)))
        return np.concatenate(blocks).reshape(len(words), len(landmarks))

    def fold(
        self, landmarks: Sequence[str], coefficients: Sequence[float]
    ) -> np.ndarray:
        """Convert landmark coefficients to primal weights, one per subsequence hash slot."""
        landmark_idx, slots, values = self.features(landmarks)
        weights = np.zeros(1 << SLOT_BITS, np.float32)
        np.add.at(weights, slots, values * np.array(coefficients)[landmark_idx])
        return weights

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute each word's weighted kernel sum using the ``weights`` returned by ``fold``."""
        sums = [
            sum(
                np.bincount(word_idx, values * weights.take(slots), len(batch))
                for word_idx, slots, values in self._occurrences(batch)
            )
            for batch in batched(words, 10 * _WORDS_PER_STEP)
        ]
        return np.concatenate([[], *sums])

    def _occurrences(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield word indexes, hash slots and feature values for each gap pattern.

        Values are scaled so that a word without repeated subsequences has unit L2 norm.
        """
        padded = "".join([f" {word} " for word in words]).encode("utf-32-le")
        code_points = np.frombuffer(padded, "<u4").astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        word_idx = np.repeat(np.arange(len(words)), sizes)
        remaining_chars = np.cumsum(sizes)[word_idx] - np.arange(len(word_idx)) - 1
        patterns = {
            (0, *rest): self.decay ** (rest[-1] + 1 - length)
            for length in self.lengths
            for rest in combinations(range(1, length + self.max_skipped), length - 1)
        }
        squared_norms = sum(
            (sizes - pattern[-1]).clip(0) * weight**2
            for pattern, weight in patterns.items()
        )
        scale = squared_norms[word_idx] ** -0.5
        for pattern, weight in patterns.items():
            count = max(len(word_idx) - pattern[-1], 0)
            hashes = np.uint64(len(pattern))
            for offset in pattern:
                hashes = (
                    hashes + code_points[offset : offset + count]
                ) * _HASH_MULTIPLIER
            valid_starts = np.flatnonzero(remaining_chars >= pattern[-1])
            slots = (hashes[valid_starts] >> np.uint64(64 - SLOT_BITS)).view(np.int64)
            yield word_idx[valid_starts], slots, weight * scale[valid_starts]
