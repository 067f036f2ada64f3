"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020), with a
map-side step. In every pass, each batch of edges proposes a candidate representative for each of its vertices: the
smallest vertex reachable within the batch. Each vertex then merges into one of its candidates, chosen at random. This
contracts a chain of millions of vertices about as fast as a star, and the graph never grows between passes. Both
endpoints of an edge get the same candidate from its batch, so a pass in which no vertex has conflicting candidates
leaves no edges and is the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.scaling import lookup, materialize, rebatch, release, task_count

# Limits memory use per task. Does not affect the result.
BATCH_EDGES = 500_000

MAX_PASSES = 100


class NotConvergedError(RuntimeError):
    """Raised when an iterative operator reaches its iteration limit before converging."""


def connected_components(
    edges: DataFrame, max_passes: int = MAX_PASSES, batch_edges: int = BATCH_EDGES
) -> DataFrame:
    """Return each ``vertex`` of the ``(src, dst)`` edges with its ``component``, the smallest vertex it can reach.

    Edges are treated as undirected. Use a self-loop to include an isolated vertex. The result is materialized.
    """
    return _resolve_representatives(_contract_graph(edges, max_passes, batch_edges))


def component_layout(
    edges: DataFrame, max_passes: int = MAX_PASSES, batch_edges: int = BATCH_EDGES
) -> DataFrame:
    """Return ``connected_components`` with a ``place`` sort key that keeps nearby vertices close together.

    Vertices that merge in a pass are ranked depth first, which keeps a chain in order. ``place`` lists the ranks of
    the vertex and the representatives it was merged into, starting with the last pass.
    """
    *earlier_passes, last_pass = _contract_graph(
        edges, max_passes, batch_edges, ranked=True
    )
    root_key = F.array(F.xxhash64("leader"))
    layout = last_pass.select(
        "vertex", "leader", F.array_append(root_key, F.col("rank"))
    )
    for mapping in reversed(earlier_passes):
        merged = lookup(
            mapping, layout.toDF("leader", "component", "place"), "leader", "left"
        )
        component = F.coalesce("component", "leader")
        sort_key = F.array_append(F.coalesce("place", root_key), F.col("rank"))
        previous = layout
        layout = materialize(
            merged.select("vertex", component.alias("leader"), sort_key.alias("place"))
        )
        release(previous, mapping)
    return layout.toDF("vertex", "component", "place")


def _contract_graph(
    edges: DataFrame, max_passes: int, batch_edges: int, ranked: bool = False
) -> list[DataFrame]:
    """Return one materialized mapping per pass from ``vertex`` to ``leader``, with its ``rank`` if ``ranked``."""
    edges = materialize(edges.select("src", "dst"))
    contractions = []
    for seed in range(max_passes):
        contractions.append(
            mapping := materialize(
                _choose_representatives(edges, seed, batch_edges, ranked)
            )
        )
        if has_conflicts := not mapping.filter("is_torn").isEmpty():
            previous = edges
            edges = materialize(_contract(edges, mapping))
            release(previous)
        if not has_conflicts or edges.isEmpty():
            release(edges)
            return contractions
    raise NotConvergedError(f"components are unfinished after {max_passes} passes")


def smallest_reachable(src: np.ndarray, dst: np.ndarray, n_vertices: int) -> np.ndarray:
    """Return the smallest vertex reachable from each vertex in a batch of edges. Vertices are numbered from 0."""
    root = np.arange(n_vertices)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
    return root


def _depth_first_ranks(src: np.ndarray, dst: np.ndarray, n_vertices: int) -> np.ndarray:
    endpoints = np.concatenate([src, dst])
    neighbours = np.concatenate([dst, src])[np.argsort(endpoints)].tolist()
    offsets = [0, *np.bincount(endpoints, minlength=n_vertices).cumsum().tolist()]
    visited, stack = {}, list(range(n_vertices))
    while stack:
        if (vertex := stack.pop()) not in visited:
            visited[vertex] = None
            stack += neighbours[offsets[vertex] : offsets[vertex + 1]]
    return np.argsort(list(visited))


def _choose_representatives(
    edges: DataFrame, seed: int, batch_edges: int, ranked: bool
) -> DataFrame:
    """Choose each vertex's representative (``leader``) at random from its per-batch candidates.

    A candidate is never larger than its vertex, so the smallest vertex of a component always represents itself.
    """

    def propose_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rank_offset = TaskContext.get().partitionId() << 40
        for batch in rebatch(batches, batch_edges):
            vertices = pc.unique(pa.chunked_array(batch.columns)).sort()
            src, dst = (
                pc.index_in(endpoints, vertices).to_numpy()
                for endpoints in batch.columns
            )
            candidates = {
                "vertex": vertices,
                "leader": vertices.take(smallest_reachable(src, dst, len(vertices))),
            }
            if ranked:
                candidates["rank"] = rank_offset + _depth_first_ranks(
                    src, dst, len(vertices)
                )
                rank_offset += len(vertices)
            yield pa.record_batch(candidates)

    schema = edges.toDF("vertex", "leader").schema
    # Coalesce to get fuller batches, so that more edges are merged map-side.
    candidates = edges.coalesce(task_count(edges)).mapInArrow(
        propose_candidates, schema.add("rank", "long") if ranked else schema
    )
    chosen = (
        F.min_by(name, F.xxhash64(F.lit(seed), "leader")).alias(name)
        for name in candidates.columns[1:]
    )
    return candidates.groupBy("vertex").agg(
        *chosen, (F.min("leader") != F.max("leader")).alias("is_torn")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges
    for end in ("src", "dst"):
        remapped = lookup(
            remapped,
            mapping.select("vertex", "leader").toDF(end, f"new_{end}"),
            end,
            like=edges,
        )
    endpoints = F.least("new_src", "new_dst").alias("src"), F.greatest(
        "new_src", "new_dst"
    ).alias("dst")
    return (
        remapped.filter(F.col("new_src") != F.col("new_dst"))
        .select(*endpoints)
        .distinct()
    )


def _resolve_representatives(contractions: list[DataFrame]) -> DataFrame:
    *earlier_passes, labels = contractions
    for mapping in reversed(earlier_passes):
        merged = lookup(
            mapping,
            labels.select("vertex", "leader").toDF("leader", "component"),
            "leader",
            "left",
        )
        previous = labels
        labels = materialize(
            merged.select("vertex", F.coalesce("component", "leader").alias("leader"))
        )
        release(previous, mapping)
    return labels.select("vertex", F.col("leader").alias("component"))
