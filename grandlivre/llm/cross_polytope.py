"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then
hashed to the nearest signed axis. Each hash table combines several such hashes into a bucket key.
Multi-probe lookup covers the primary bucket and those where one hash uses the second-nearest axis.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np

from grandlivre.llm.words import chain

_MIN_WIDTH = 32
_BUCKETS_PER_VECTOR = 1000
_TRIAL_PAIRS = 500
_VALUES_PER_STEP = 1 << 17


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform on axis 0, whose size must be a power of two."""
    shape, num_blocks = values.shape, len(values) // 2
    while num_blocks:
        upper, lower = values.reshape(num_blocks, 2, -1).swapaxes(0, 1)
        values = np.stack([upper + lower, upper - lower], axis=1)
        num_blocks = num_blocks // 2
    return values.reshape(shape)


@dataclass(frozen=True)
class CrossPolytope:
    """Multi-probe LSH. More ``tables`` improve recall; more ``hashes`` per table shrink buckets."""

    tables: int = 16
    hashes: int = 3
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        dimensions: int,
        min_cosine: float,
        miss_rate: float = 1e-4,
    ) -> CrossPolytope:
        """Choose enough hashes to limit false positives and enough tables to meet ``miss_rate``.

        The per-table collision probability at ``min_cosine`` is estimated from random pairs.
        """
        hashes = math.ceil(
            math.log(_BUCKETS_PER_VECTOR * num_vectors, 2 * _padded_width(dimensions))
        )
        planes = np.random.default_rng(0).normal(
            size=(_TRIAL_PAIRS, max(dimensions, 2), 2)
        )
        queries, orthogonal = np.linalg.qr(planes).Q.transpose(2, 0, 1)
        neighbors = min_cosine * queries + math.sqrt(1 - min_cosine**2) * orthogonal
        left, right = map(cls(4, hashes).buckets, (queries, neighbors))
        collisions = ((left[..., :1] == right) | (left == right[..., :1])).any(axis=2)
        table_miss_rate = (np.count_nonzero(~collisions) + 1) / (collisions.size + 2)
        return cls(math.ceil(math.log(miss_rate, table_miss_rate)), hashes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the primary bucket followed by the probe buckets for each vector and table."""
        count, dimensions = vectors.shape
        shape = (3, _padded_width(dimensions), self.hashes, self.tables, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        batch_size = max(1, _VALUES_PER_STEP // signs[0].size)
        keys = [
            self._hash(vectors[i : i + batch_size], signs)
            for i in range(0, count, batch_size)
        ]
        return np.concatenate(keys)

    def _hash(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        count, dimensions = vectors.shape
        rotated = np.zeros((signs.shape[1], 1, 1, count), np.float32)
        rotated[:dimensions, 0, 0] = vectors.T
        for sign_flips in signs:
            rotated = hadamard_transform(rotated * sign_flips)

        magnitudes, vertices = abs(rotated), []
        for _ in ("closest", "runner-up"):
            axis = magnitudes.argmax(axis=0, keepdims=True)
            vertex = 2 * axis + (np.take_along_axis(rotated, axis, 0) < 0)
            vertices.append(vertex[0, ..., None].astype(np.uint64))
            np.put_along_axis(magnitudes, axis, -1, 0)
        probe_mask = np.eye(self.hashes, self.hashes + 1, 1, bool)[:, None, None]
        probes = np.where(probe_mask, vertices[1], vertices[0])
        table_seeds = chain(
            np.arange(self.tables, dtype=np.uint64), np.uint64(dimensions)
        )
        return (
            reduce(chain, probes, table_seeds[:, None, None])
            .swapaxes(0, 1)
            .view(np.int64)
        )


def _padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
