"""Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", NeurIPS 2015).

A vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the index and
sign of its largest-magnitude coordinate. A bucket key combines several such hashes. A nearby vector in a different
bucket most likely hashed to a next-largest coordinate in one of them, so those buckets are probed too (multi-probe).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trailsift.llm.arrays import GOLDEN_GAMMA, deterministic_randoms, mix64

SIGN_FLIPS = 3

# Low-dimensional vectors are padded to this width, below which Hadamard rotations are far from random.
MIN_WIDTH = 64


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape = columns.shape
    for stage in range(len(columns).bit_length() - 1):
        upper, lower = columns.reshape(1 << stage, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(shape)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``tables`` hash tables, ``hashes`` hashes per bucket key and ``probes`` probes per table.

    With the defaults, 64-dimensional vectors map to 268 million buckets per table, and recall exceeds 99.9% for pairs
    with a cosine similarity of 0.98. A lower threshold needs fewer hashes or more tables.
    """

    tables: int = 8
    hashes: int = 4
    probes: int = 6
    seed: int = 0

    def buckets(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe, with the vector's own bucket first.

        Vectors in different ``groups`` do not share buckets.
        """
        width = max(MIN_WIDTH, 1 << (vectors.shape[1] - 1).bit_length())
        columns = np.zeros((width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        randoms = deterministic_randoms(
            self.tables * self.hashes * SIGN_FLIPS * width, self.seed
        )
        signs = (
            np.where(randoms & 1, 1, -1)
            .astype(np.float32)
            .reshape(self.tables, self.hashes, SIGN_FLIPS, width, 1)
        )
        table_keys = [
            self._probe(columns, rotations, mix64(groups + table))
            for table, rotations in enumerate(signs)
        ]
        return np.stack(table_keys, axis=1).view(np.int64)

    def _probe(
        self, columns: np.ndarray, rotations: np.ndarray, prefixes: np.ndarray
    ) -> np.ndarray:
        """Return the bucket keys of the lowest-cost probes for one table.

        A probe's cost is the squared gap in magnitude between the largest and the chosen coordinate, summed
        over its hashes.
        """
        keys = prefixes[:, None]
        costs = np.zeros((len(prefixes), 1), np.float32)
        for rotation in rotations:
            rotated = columns
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            axes = np.argsort(-np.abs(rotated.T), axis=1, kind="stable")[
                :, : self.probes
            ]
            coords = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = (2 * axes + (coords < 0)).view(np.uint64)
            gaps = np.abs(coords[:, :1]) - np.abs(coords)
            keys = (keys[:, :, None] * GOLDEN_GAMMA + vertices[:, None, :]).reshape(
                len(keys), -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(len(keys), -1)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_idx, axis=1)
            costs = np.take_along_axis(costs, best_idx, axis=1)
        return keys
