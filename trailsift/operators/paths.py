"""Block-centric multi-source shortest paths, using far fewer rounds than one per hop.

Edges are partitioned into bounded-size blocks so that nearby edges are mostly co-located (Yan et al., "Blogel: a
block-centric framework for distributed computation on real-world graphs", 2014). In each round, every block that
receives an improved path propagates it locally through the whole block. A path therefore costs one round per block
boundary it crosses rather than one per edge, and only the update messages are shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.components import NotConvergedError, component_layout
from trailsift.scaling import (
    lookup,
    materialize,
    number_rows,
    release,
    run_together,
    task_count,
)
from trailsift.sources.buckets import BucketedLog

# Maximum edges per block. Bounds task memory and does not affect the result.
BLOCK_EDGES = 250_000

MAX_ROUNDS = 1000

_PATH_COLUMNS = ("vertex", "distance", "source")


@dataclass(frozen=True)
class BlockedGraph:
    """An undirected graph with ``edges`` partitioned by ``block``.

    ``seats`` maps each ``vertex`` to the blocks it appears in, and ``components`` maps it to its ``component``.
    """

    edges: DataFrame
    seats: DataFrame
    components: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> BlockedGraph:
        """Build the graph from materialized, deduplicated ``(src, dst)`` edges.

        Edges are assigned to blocks by ``src``, which should ideally be the lower-degree endpoint.
        """
        spark = edges.sparkSession
        layout = component_layout(edges, batch_edges=BLOCK_EDGES)
        positioned_edges = lookup(
            edges, layout.select(F.col("vertex").alias("src"), "place"), "src"
        )
        indexed_edges = number_rows(
            positioned_edges, ["place", "src", "dst"], "number", start=0
        )
        block_edges = indexed_edges.select(
            F.floor(F.col("number") / BLOCK_EDGES).alias("block"), "src", "dst"
        )
        vertex_blocks = block_edges.select(
            "block", F.explode(F.array("src", "dst")).alias("vertex")
        ).distinct()
        edge_buckets = BucketedLog(spark, ["block"], task_count(indexed_edges))
        materialized = run_together(
            spark,
            lambda: edge_buckets.append(block_edges),
            lambda: materialize(vertex_blocks),
        )
        return cls(*materialized, layout.drop("place"))

    def nearest(self, seeds: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
        """Find the nearest source for every ``vertex`` reachable from the ``(vertex, source)`` rows in ``seeds``.

        The materialized result has the minimum hop count as ``distance``, with ties broken by the smallest ``source``.
        Raises ``NotConvergedError`` if paths are still improving after ``max_rounds``.
        """
        paths = frontier = materialize(
            _select_shortest_paths(
                seeds.withColumn("distance", F.lit(0).cast("bigint"))
            )
        )
        boundary_vertices = materialize(
            self.seats.groupBy("vertex").count().filter(F.col("count") > 1)
        )
        for _ in range(max_rounds):
            messages = materialize(lookup(self.seats, frontier, "vertex"))
            active_blocks = self.edges.join(
                messages.select("block").distinct(), "block", "left_semi"
            ).groupBy("block")
            candidates = active_blocks.cogroup(messages.groupBy("block")).applyInArrow(
                _relax_block, paths.schema
            )
            previous_paths = paths
            paths = materialize(
                _select_shortest_paths(candidates, paths.select(*_PATH_COLUMNS))
            )
            release(previous_paths, messages)
            frontier = paths.filter("is_new").join(
                boundary_vertices, "vertex", "left_semi"
            )
            if frontier.isEmpty():
                return paths.select(*_PATH_COLUMNS)
        raise NotConvergedError(f"paths are unfinished after {max_rounds} rounds")


def _select_shortest_paths(
    candidates: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Select the minimum ``(distance, source)`` per vertex, setting ``is_new`` unless it is already in ``existing``."""
    paths = candidates.select(*_PATH_COLUMNS, F.lit(True).alias("is_new"))
    paths = (
        paths
        if existing is None
        else paths.union(existing.withColumn("is_new", F.lit(False)))
    )
    return (
        paths.groupBy("vertex")
        .agg(F.min(F.struct(*paths.columns[1:])).alias("best"))
        .select("vertex", "best.*")
    )


def _relax_block(edges: pa.Table, offers: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    for src, dst in zip(
        edges["src"].to_pylist(), edges["dst"].to_pylist(), strict=True
    ):
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    heap = sorted(
        zip(
            *(offers[name].to_pylist() for name in ("distance", "source", "vertex")),
            strict=True,
        )
    )
    visited = {}
    while heap:
        distance, source, vertex = heapq.heappop(heap)
        if vertex not in visited:
            visited[vertex] = vertex, distance, source, True
            for neighbour in adjacency[vertex]:
                if neighbour not in visited:
                    heapq.heappush(heap, (distance + 1, source, neighbour))
    return pa.table(
        list(zip(*visited.values(), strict=True)),
        offers.select([*_PATH_COLUMNS, "is_new"]).schema,
    )
