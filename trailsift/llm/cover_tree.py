"""A cover tree over one block of integer vectors, for maximum inner product search within score windows.

Each vector is augmented with one component so that its norm equals the block's maximum (Bachrach et al., "Speeding up
the Xbox recommender system using a Euclidean transformation for inner-product spaces", 2014). All vectors then lie on
one sphere, where an inner product depends only on the angle, and a node's covering radius gives lower and upper bounds
on the inner products in its subtree. The tree uses the explicit representation from Beygelzimer, Kakade and Langford,
"Cover trees for nearest neighbor", 2006.
"""

from __future__ import annotations

import heapq
import io
import math
from dataclasses import dataclass, fields

import numpy as np

from trailsift.llm.arrays import counts_to_offsets, ragged_range, find_run_offsets

# Ratio of a level's radius to that of the level below.
BASE = 1.3

# A node with at most this many vectors in its subtree stores them all as leaves.
LEAF_ROWS = 8

# Number of leaves verified per batch.
LEAF_BATCH_SIZE = 256

# Bounds are widened by this angle and this fraction of the maximum inner product, far more than any rounding error.
TOLERANCE = 1e-6

# Scores are clipped to this absolute value.
SCORE_LIMIT = 2**63 - 1


@dataclass(frozen=True)
class ScoreWindows:
    """Score ranges to search, one entry per window: ``low`` to ``high`` inclusive for the query at index ``query``."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Vectors:
    """Integer-valued vectors, stored as rows of doubles in ``cells``, with their ``ids`` and ``labels``."""

    ids: np.ndarray
    labels: np.ndarray
    cells: np.ndarray


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products of two integer-valued matrices, exact up to ``SCORE_LIMIT``."""
    with np.errstate(over="ignore", invalid="ignore"):
        fits_double = np.abs(queries).max() * np.abs(vectors).sum(axis=1).max() < 2**53
    if fits_double:
        return (queries @ vectors.T).astype(np.int64)
    as_integers = np.frompyfunc(int, 1, 1)
    return np.clip(
        as_integers(queries) @ as_integers(vectors).T, -SCORE_LIMIT, SCORE_LIMIT
    ).astype(np.int64)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their original norms. Zero rows stay zero."""
    scales = np.abs(vectors).max(axis=1, initial=1.0, keepdims=True)
    norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / np.maximum(norms, 1.0), (norms * scales).ravel()


def _augment_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Map rows onto the unit sphere by adding one dimension, and return the points and the norm used for scaling."""
    directions, norms = _directions(vectors)
    max_norm = norms.max(initial=1.0)
    relative_norms = norms / max_norm
    return (
        np.column_stack(
            [directions * relative_norms[:, None], np.sqrt(1 - relative_norms**2)]
        ),
        max_norm,
    )


def _build_cover(
    points: np.ndarray, rows: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Greedily split ``rows`` into groups within ``radius`` of their first row. These centres are farther apart."""
    groups = []
    remaining = points[rows] - points[rows[0]]
    squared_norms = np.square(remaining).sum(axis=1)
    while len(rows):
        is_covered = (
            squared_norms + squared_norms[0] - 2 * remaining @ remaining[0] <= radius**2
        )
        is_covered[0] = True
        groups.append(rows[is_covered])
        rows = rows[~is_covered]
        remaining = remaining[~is_covered]
        squared_norms = squared_norms[~is_covered]
    return groups


@dataclass(frozen=True)
class CoverTree(Vectors):
    """Vectors indexed by a cover tree, with nodes stored in breadth-first order.

    Node ``i`` is centred on row ``centres[i]``, and all rows in its subtree lie within ``radii[i]`` on the unit sphere.
    Its child nodes are ``child_bounds[i] : child_bounds[i + 1]``, and its leaf children are the rows
    ``leaves[leaf_bounds[i] : leaf_bounds[i + 1]]``. Every row is a leaf exactly once.
    """

    centres: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray
    leaves: np.ndarray
    leaf_bounds: np.ndarray

    @classmethod
    def build(cls, vectors: Vectors) -> CoverTree:
        """Build a tree from at least one vector, skipping levels at which a node is its own only child."""
        points = _augment_to_unit_sphere(vectors.cells)[0]
        subtrees = [np.argsort(vectors.ids)]
        radii = []
        n_children = []
        leaves = []
        for rows in subtrees:
            radii.append(np.linalg.norm(points[rows] - points[rows[0]], axis=1).max())
            children, leaf_rows = [], rows
            if len(rows) > LEAF_ROWS and radii[-1] > TOLERANCE:
                next_level = math.ceil(math.log(radii[-1], BASE) - TOLERANCE) - 1
                groups = _build_cover(points, rows, BASE**next_level)
                children = [g for g in groups if len(g) > 1]
                leaf_rows = [g[0] for g in groups if len(g) == 1]
            subtrees.extend(children)
            n_children.append(len(children))
            leaves.append(np.asarray(leaf_rows, np.int64))
        centres = np.array([rows[0] for rows in subtrees])
        leaf_bounds = counts_to_offsets(list(map(len, leaves)))
        nodes = (
            centres,
            np.array(radii),
            1 + counts_to_offsets(n_children),
            np.concatenate(leaves),
            leaf_bounds,
        )
        return cls(vectors.ids, vectors.labels, vectors.cells, *nodes)

    def to_bytes(self) -> bytes:
        """Serialise the tree to a single binary value, downcasting ``cells`` to int16 if all values fit."""
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        if np.abs(self.cells).max() < 2**15:
            arrays["cells"] = self.cells.astype(np.int16)
        np.savez(buffer := io.BytesIO(), **arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialise a tree produced by ``to_bytes``."""
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**arrays | {"cells": arrays["cells"].astype(np.float64)})


class TopKSearch:
    """Best-first search for a tree's top ``k`` rows in each window, ranked by descending score, then ascending id.

    Rows must match the query's label (or differ from it if ``same_label`` is false), and the query's own id is
    excluded. All windows share one traversal, which always expands the queued node with the highest upper bound.
    A node is pruned for a window unless its bounds overlap the window's remaining range: from the current ``k``-th
    best score (initially ``low``) up to ``high``.
    """

    def __init__(
        self,
        tree: CoverTree,
        queries: Vectors,
        windows: ScoreWindows,
        k: int,
        same_label: bool,
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._windows = windows
        self._same_label = same_label
        points, max_norm = _augment_to_unit_sphere(tree.cells)
        self._centres = points[tree.centres, :-1]
        self._directions, norms = _directions(queries.cells)
        self._largest = (norms * max_norm)[windows.query]
        self._spans = 2 * np.arcsin(np.minimum(tree.radii / 2, 1)) + TOLERANCE
        self._scores = np.repeat(windows.low[:, None], k, axis=1)
        self._ids = np.zeros_like(self._scores)
        self._found = np.zeros(self._scores.shape, bool)
        self.n_verified = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the window index, id and score of each result."""
        tree = self._tree
        all_windows = np.arange(len(self._scores))
        heap = [(0.0, 0, all_windows, np.full(len(all_windows), np.inf))]
        while heap:
            _, node, active, upper = heapq.heappop(heap)
            if not len(active := active[upper >= self._scores[active, -1]]):
                continue
            leaves = tree.leaves[tree.leaf_bounds[node] : tree.leaf_bounds[node + 1]]
            for start in range(0, len(leaves), LEAF_BATCH_SIZE):
                self._verify(active, leaves[start : start + LEAF_BATCH_SIZE])
            if len(
                children := np.arange(
                    tree.child_bounds[node], tree.child_bounds[node + 1]
                )
            ):
                lower, upper = self._bounds(active, children)
                overlaps = (upper >= self._scores[active, -1]) & (
                    lower <= self._windows.high[active]
                )
                for child, mask, child_upper in zip(
                    children, overlaps, upper, strict=True
                ):
                    if mask.any():
                        heapq.heappush(
                            heap,
                            (
                                -child_upper[mask].max(),
                                child,
                                active[mask],
                                child_upper[mask],
                            ),
                        )
        return (
            self._found.nonzero()[0],
            self._ids[self._found],
            self._scores[self._found],
        )

    def _distinct_queries(self, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode the query indices of the active windows, returning the indices and run lengths."""
        query_idx = self._windows.query[active]
        offsets = find_run_offsets(query_idx)
        return query_idx[offsets[:-1]], np.diff(offsets)

    def _bounds(
        self, active: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each node's subtree, indexed by node and active window."""
        query_idx, n_windows = self._distinct_queries(active)
        angles = np.arccos(
            np.clip(self._centres[nodes] @ self._directions[query_idx].T, -1, 1)
        )
        spans = self._spans[nodes, None]
        cosines = (
            np.cos(np.minimum(angles + spans, np.pi)) - TOLERANCE,
            np.cos(np.maximum(angles - spans, 0)) + TOLERANCE,
        )
        lower, upper = (
            np.repeat(cosine, n_windows, axis=1) * self._largest[active]
            for cosine in cosines
        )
        return lower, upper

    def _verify(self, active: np.ndarray, rows: np.ndarray) -> None:
        """Compute exact scores for leaf rows and merge the qualifying ones into each window's top ``k``."""
        tree, (distinct_queries, n_windows) = self._tree, self._distinct_queries(active)
        scores = np.repeat(
            exact_scores(self._queries.cells[distinct_queries], tree.cells[rows]),
            n_windows,
            axis=0,
        )
        self.n_verified += scores.size
        in_range = (scores >= self._scores[active, -1:]) & (
            scores <= self._windows.high[active, None]
        )
        active_idx, leaf_idx = in_range.nonzero()
        window = active[active_idx]
        row = rows[leaf_idx]
        score = scores[in_range]
        query_idx = self._windows.query[window]
        ids = tree.ids[row]
        labels_match = tree.labels[row] == self._queries.labels[query_idx]
        eligible = (labels_match == self._same_label) & (
            ids != self._queries.ids[query_idx]
        )
        eligible &= (
            ~self._found[window, -1]
            | (score > self._scores[window, -1])
            | (ids < self._ids[window, -1])
        )
        if eligible.any():
            self._admit(window[eligible], ids[eligible], score[eligible])

    def _admit(self, window: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_windows = window[find_run_offsets(window)[:-1]]
        is_filled = self._found[affected_windows]
        window = np.concatenate([window, affected_windows[is_filled.nonzero()[0]]])
        ids = np.concatenate([ids, self._ids[affected_windows][is_filled]])
        scores = np.concatenate([scores, self._scores[affected_windows][is_filled]])
        order = np.lexsort((ids, -scores, window))
        ranks = ragged_range(np.diff(find_run_offsets(window[order])))
        top_idx, ranks = (
            values[ranks < self._scores.shape[1]] for values in (order, ranks)
        )
        slots = window[top_idx], ranks
        self._scores[slots], self._ids[slots], self._found[slots] = (
            scores[top_idx],
            ids[top_idx],
            True,
        )
