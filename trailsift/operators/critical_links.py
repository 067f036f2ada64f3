"""Links whose removal disconnects a group of entities.

These are the cut vertices (articulation points) of the entity-link graph, found from its biconnected components
(blocks) without a depth-first search (Tarjan and Vishkin, "An efficient parallel biconnectivity algorithm", 1985).
Every step is linear in the number of edges, up to a logarithmic factor, so high-degree links and long chains need no
special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.components import connected_components
from trailsift.operators.links import (
    ENTITY_MARK,
    LINK_MARK,
    bipartite_edges,
    distinct_links,
    untag_vertices,
    shared_memberships,
)
from trailsift.operators.paths import MAX_ROUNDS, BlockedGraph
from trailsift.operators.tours import range_min_max, subtree_ranges
from trailsift.scaling import lookup, materialize


def find_critical_links(links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Return each ``link_id`` whose removal would split its group into ``n_pieces`` (at least two) components.

    An isolated entity counts as a component. Each row also has the ``link_degree``, the whole group's ``canonical_id``
    and ``group_size``, and ``n_detached``, the number of entities outside the largest remaining component.
    """
    members = shared_memberships(materialize(distinct_links(links)))
    oriented_edges, roots = _orient_edges_to_roots(bipartite_edges(members), max_rounds)
    parents = oriented_edges.groupBy("vertex").agg(F.min("nearer").alias("parent"))
    is_entity = F.col("vertex").startswith(ENTITY_MARK).cast("bigint")
    tree = subtree_ranges(
        materialize(
            roots.join(parents, "vertex", "left").withColumn("weight", is_entity)
        )
    )

    # A vertex takes the block of its parent edge. Removing a link detaches each child block other than its own.
    blocks = tree.join(
        _find_biconnected_components(tree, oriented_edges).toDF("first", "block"),
        "first",
        "left",
    )
    blocks = materialize(blocks.withColumn("block", F.coalesce("block", "first")))
    child_sizes = (
        blocks.filter(F.col("weight") > 0)
        .groupBy(F.col("parent").alias("vertex"), "block")
        .agg(F.sum("total"))
    )
    detached = child_sizes.toDF("vertex", "block", "size").join(
        blocks, ["vertex", "block"], "left_anti"
    )
    split_stats = detached.groupBy("vertex").agg(
        (F.count("*") + 1).alias("n_pieces"),
        F.sum("size").alias("n_loose"),
        F.max("size").alias("largest"),
    )
    cut_vertices = materialize(
        untag_vertices(
            split_stats.join(tree.select("vertex", "root"), "vertex"), LINK_MARK
        )
    )
    groups = tree.filter(F.col("parent").isNull()).select(
        "root", F.col("total").alias("group_size")
    )
    degrees = members.select(F.col("link_id").alias("vertex"), "link_degree").distinct()
    return (
        lookup(cut_vertices, groups, "root")
        .join(degrees, "vertex")
        .select(
            F.col("vertex").alias("link_id"),
            F.substr("root", F.lit(2)).alias("canonical_id"),
            "group_size",
            "link_degree",
            "n_pieces",
            F.least("n_loose", F.col("group_size") - F.col("largest")).alias(
                "n_detached"
            ),
        )
    )


def _orient_edges_to_roots(
    edges: DataFrame, max_rounds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges as ``(vertex, nearer)``, directed towards the root, and each vertex's ``root``.

    The root is the group's smallest entity. The graph is bipartite, so an edge's endpoints never have equal depth.
    """
    graph = BlockedGraph.of(edges)
    roots = graph.components.filter(F.col("vertex") == F.col("component")).toDF(
        "vertex", "source"
    )
    distances = graph.nearest(roots, max_rounds).drop("source")
    with_distances = edges
    for end in ("src", "dst"):
        with_distances = lookup(
            with_distances, distances.toDF(end, f"{end}_distance"), end, like=edges
        )
    ends = F.when(
        F.col("src_distance") > F.col("dst_distance"), F.array("src", "dst")
    ).otherwise(F.array("dst", "src"))
    oriented_edges = with_distances.select(
        ends[0].alias("vertex"), ends[1].alias("nearer")
    )
    return materialize(oriented_edges), graph.components.toDF("vertex", "root")


def _find_biconnected_components(
    tree: DataFrame, oriented_edges: DataFrame
) -> DataFrame:
    """Return a block ID for each tree edge on a cycle, keyed by the ``first`` step of its child vertex.

    A non-tree edge of a breadth-first tree never leads to an ancestor, so it puts the parent edges of both endpoints
    on a cycle. A tree edge shares a cycle with its parent edge if some edge leads from the child's subtree to a vertex
    outside the parent's subtree.
    """
    with_parents = lookup(
        oriented_edges,
        tree.select("vertex", "parent", F.col("first").alias("src")),
        "vertex",
    )
    non_tree_edges = with_parents.filter(F.col("nearer") != F.col("parent"))
    steps = tree.select("vertex", "first").toDF("nearer", "dst")
    cross_edges = materialize(
        lookup(non_tree_edges, steps, "nearer", like=oriented_edges).select(
            "src", "dst"
        )
    )

    low_high = range_min_max(
        tree, cross_edges.union(cross_edges.select("dst", "src")).toDF("step", "value")
    )
    parent_ranges = tree.select("vertex", "first", "last").toDF(
        "parent", "parent_first", "parent_last"
    )
    exits_subtree = (F.col("low") < F.col("parent_first")) | (
        F.col("high") > F.col("parent_last")
    )
    in_parent_block = lookup(
        tree.join(low_high, "first"), parent_ranges, "parent", like=tree
    ).filter(exits_subtree)
    return connected_components(
        cross_edges.union(in_parent_block.select("first", "parent_first"))
    )
