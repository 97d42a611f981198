"""Multiprobe cross-polytope LSH for cosine similarity (Andoni et al., NeurIPS 2015).

Each hash function rotates a vector and returns the nearest signed axis. The rotation is three rounds of random
sign flips and a fast Hadamard transform. A bucket ID combines several hashes, and a vector also probes the buckets
that it only narrowly missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are padded to this many components, because small Hadamard transforms mix poorly.
MIN_WIDTH = 64

_ROTATION_ROUNDS = 3
_TRIAL_PAIRS = 4000
_HASH_MULTIPLIER = np.int64(0x2545_F491_4F6C_DD1D)


def padded_width(dimensions: int) -> int:
    """Return the power-of-two width to which vectors of this length are zero-padded."""
    return max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in ``width * log(width)`` steps."""
    width, num_columns = matrix.shape
    result = np.ascontiguousarray(matrix / math.sqrt(width))
    for level in range(width.bit_length() - 1):
        halves = result.reshape(-1, 2, 1 << level, num_columns)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


@dataclass(frozen=True)
class HashFamily:
    """An LSH family for one vector width, with ``tables`` independent tables of ``hashes`` hash functions each."""

    width: int
    hashes: int
    tables: int
    probes: int
    seed: int

    def _rotated(
        self, vectors: np.ndarray, table_index: int, hash_index: int
    ) -> np.ndarray:
        matrix = np.zeros((self.width, len(vectors)), np.float32)
        matrix[: vectors.shape[1]] = vectors.T
        rng = np.random.default_rng([self.seed, table_index, hash_index])
        for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_ROUNDS, self.width, 1)):
            matrix = hadamard_transform(matrix * signs)
        return np.ascontiguousarray(matrix.T)

    def buckets(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return the bucket IDs each vector probes in one table: its home bucket, then the next most likely.

        IDs are assigned densely from an offset per vector length, so they compress well in a shuffle.
        """
        row_indices = np.arange(len(vectors))[:, None]
        base = 2 * self.width + 1
        bucket_ids = np.full((len(vectors), 1), table_index, np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for hash_index in range(self.hashes):
            rotated = self._rotated(vectors, table_index, hash_index)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            top_coords = rotated[row_indices, axes]
            probe_costs = (np.abs(top_coords[:, :1]) - np.abs(top_coords)) ** 2
            bucket_ids = (
                bucket_ids[:, :, None] * base
                + (2 * axes + (top_coords < 0))[:, None, :]
            ).reshape(len(vectors), -1)
            costs = (costs[:, :, None] + probe_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            best_probes = np.argsort(costs, axis=1)[:, : self.probes]
            bucket_ids = bucket_ids[row_indices, best_probes]
            costs = costs[row_indices, best_probes]
        return bucket_ids + np.int64([vectors.shape[1]]) * _HASH_MULTIPLIER


def tune_hash_family(
    width: int,
    num_vectors: int,
    threshold: float,
    miss_rate: float,
    probes: int,
    seed: int,
) -> HashFamily:
    """Return a hash family that keeps buckets sparse for ``num_vectors`` and targets ``miss_rate`` at the threshold.

    The per-table collision probability at the threshold is data-independent, so it is estimated from random pairs.
    """
    num_hashes = max(2, math.ceil(math.log(2 * num_vectors * probes, 2 * width)))
    family = HashFamily(width, num_hashes, 1, probes, seed)
    anchors, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, _TRIAL_PAIRS, width), np.float32
    )
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    neighbors = threshold * anchors + math.sqrt(
        1 - threshold**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    left = family.buckets(anchors, 0)
    right = family.buckets(neighbors, 0)
    collision_rate = (
        ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).mean()
    )
    recall_per_table = min(max(collision_rate, 1 / _TRIAL_PAIRS), 0.9)
    return replace(
        family, tables=math.ceil(math.log(miss_rate) / math.log(1 - recall_per_table))
    )
