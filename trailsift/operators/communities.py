"""Community detection for entities that share links of several kinds, such as orgs that share browsers and IPs.

Runs label propagation on a graph in which each distinct entity-link pair is an edge with one vote, and each
entity-entity edge has one vote per shared link. A label is the name and kind of any vertex, so a community can
be named after a link.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.operators.ballots import Ballots
from trailsift.operators.cooccurrence import cooccurrence_edges
from trailsift.operators.crowds import find_crowds, is_crowded
from trailsift.operators.graph import vertices_of_kind
from trailsift.operators.links import ORG, shared_memberships, weighted_links
from trailsift.operators.propagation import (
    MAX_ROUNDS,
    ROUNDS,
    iter_round_labels,
    labels_after,
    propagate_until_stable,
)
from trailsift.scaling import lookup, materialize, number_rows

LABEL = ("label_name", "label_kind")


@dataclass(frozen=True)
class _VotingGraph:
    vertices: DataFrame
    ballots: Ballots


def typed_vertices(links: DataFrame, entity_kind: str = ORG) -> DataFrame:
    """Return the distinct ``(name, kind)`` vertices for the entities and links of a typed link table."""
    entity = F.struct(
        F.col("entity_id").alias("name"), F.lit(entity_kind).alias("kind")
    )
    link = F.struct(F.col("link_id").alias("name"), F.col("link_kind").alias("kind"))
    return links.select(F.inline(F.array(entity, link))).distinct()


def entity_link_graph(
    links: DataFrame, entity_kind: str = ORG
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices and the full edge list: ``src_name``, ``dst_name``, ``dst_kind``, ``weight``, ``votes``.

    The weight of an entity-link edge is its row count. Intended for inspection; community detection doesn't need it.
    """
    pairs = materialize(weighted_links(links))
    link_edges = pairs.select("entity_id", "link_id", "link_kind", "weight", F.lit(1))
    entity_edges = cooccurrence_edges(shared_memberships(pairs)).select(
        "entity_a",
        "entity_b",
        F.lit(entity_kind),
        "shared_links",
        F.col("shared_links").alias("votes"),
    )
    edges = link_edges.union(entity_edges).toDF(
        "src_name", "dst_name", "dst_kind", "weight", "votes"
    )
    return typed_vertices(pairs, entity_kind), edges


def entity_communities(
    links: DataFrame,
    iterations: int = ROUNDS,
    by: Sequence[str] = (),
    entity_kind: str = ORG,
    are_distinct: bool = False,
) -> DataFrame:
    """Return each ``entity_id`` with its ``label_name`` and ``label_kind`` after a fixed number of propagation rounds.

    ``links`` is a typed link table. Each ``by`` group is a separate graph, and all are labelled in the same passes.
    Set ``are_distinct`` to skip deduplication and materialization if links are distinct per graph and cheap to reread.
    """
    graph = _build_voting_graph(links, by, entity_kind, are_distinct)
    return _resolve_label_names(
        graph, labels_after(graph.ballots, iterations), by, entity_kind
    )


def settled_communities(
    links: DataFrame, entity_kind: str = ORG, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Detect communities like ``entity_communities``, but propagate labels until they converge."""
    graph = _build_voting_graph(links, (), entity_kind)
    return _resolve_label_names(
        graph, propagate_until_stable(graph.ballots, max_rounds), (), entity_kind
    )


def community_sizes(communities: DataFrame) -> DataFrame:
    """Count the entities per label as ``community_size``."""
    return communities.groupBy(*LABEL).agg(F.count("*").alias("community_size"))


def with_community_sizes(communities: DataFrame) -> DataFrame:
    """Add ``community_size`` to each row of the materialized ``communities``."""
    return lookup(communities, community_sizes(communities), LABEL).select(
        *communities.columns, "community_size"
    )


def community_overlap(communities: DataFrame) -> DataFrame:
    """Return the sizes of each entity's baseline and detection communities, and their overlap.

    Expects materialized labels computed per ``in_baseline`` value. ``n_kept`` counts the entities that share the
    entity's label in both periods. The size is 0 for a period in which the entity has no label.
    """
    label = F.struct(*LABEL)
    in_baseline = F.col("in_baseline")
    labels = F.max(F.when(in_baseline, label)).alias("before"), F.max(
        F.when(~in_baseline, label)
    ).alias("after")
    with_sizes = entities = materialize(communities.groupBy("entity_id").agg(*labels))
    size_keys = {
        "baseline_size": ["before"],
        "detection_size": ["after"],
        "n_kept": ["before", "after"],
    }
    for name, key in size_keys.items():
        counts = entities.dropna(subset=key).groupBy(*key).agg(F.count("*").alias(name))
        with_sizes = lookup(with_sizes, counts, key, "left", like=entities)
    return with_sizes.select("entity_id", *size_keys).fillna(0)


def label_changes(
    links: DataFrame, iterations: int = ROUNDS, entity_kind: str = ORG
) -> DataFrame:
    """Count vertices, distinct labels, label changes and label reversions per ``round_no`` and ``kind``."""
    graph = _build_voting_graph(links, (), entity_kind, kinds_apart=True)
    states = [
        graph.vertices.select("id", F.col("id").alias("label")),
        *islice(iter_round_labels(graph.ballots), iterations),
    ]
    history = reduce(
        DataFrame.union,
        (state.withColumn("round_no", F.lit(n)) for n, state in enumerate(states)),
    )
    round_window = Window.partitionBy("id").orderBy("round_no")
    changed = F.col("label") != F.lag("label").over(round_window)
    reverted = changed & (F.col("label") == F.lag("label", 2).over(round_window))
    # Collapsed links each started with their own label, and only the representative can revert to its initial one.
    reverted_count = F.when(F.col("round_no") == 2, 1).otherwise(F.col("copies"))
    return (
        history.withColumns({"changed": changed, "returned": reverted})
        .filter(F.col("round_no") > 0)
        .join(graph.vertices, "id")
        .groupBy("round_no", "kind")
        .agg(
            F.sum("copies").alias("n_vertices"),
            F.count_distinct("label").alias("n_labels"),
            F.sum(F.when(F.col("changed"), F.col("copies")).otherwise(0)).alias(
                "n_changed"
            ),
            F.sum(F.when(F.col("returned"), reverted_count).otherwise(0)).alias(
                "n_returned"
            ),
        )
    )


def _build_voting_graph(
    links: DataFrame,
    by: Sequence[str],
    entity_kind: str,
    are_distinct: bool = False,
    kinds_apart: bool = False,
) -> _VotingGraph:
    pairs = links.select(*by, "entity_id", "link_kind", "link_id")
    pairs = pairs if are_distinct else materialize(pairs.distinct())
    vertices = _index_vertices(pairs, by, entity_kind, kinds_apart)
    entity_ids = (
        vertices_of_kind(vertices, entity_kind)
        .select(*by, "name", "id")
        .toDF(*by, "entity_id", "entity")
    )
    link_ids = vertices.dropna(subset="degree").withColumnsRenamed(
        {"name": "link_id", "kind": "link_kind"}
    )
    with_link_ids = lookup(pairs, link_ids, ["link_id", "link_kind", *by])
    members = materialize(
        lookup(with_link_ids, entity_ids, ["entity_id", *by], like=pairs)
        .select("entity", "id", "degree", "copies")
        .toDF("entity_id", "link_id", "link_degree", "copies")
    )
    ballots = Ballots.of(
        _build_explicit_edges(members),
        find_crowds(members),
        _estimate_edge_counts(members),
    )
    return _VotingGraph(vertices.drop("degree"), ballots)


def _index_vertices(
    pairs: DataFrame, by: Sequence[str], entity_kind: str, kinds_apart: bool
) -> DataFrame:
    """Return the vertices with an ``id`` ordered by ``(name, kind)``, a ``copies`` count and, for links, ``degree``.

    Most links have degree 1, and from the first round on all such links of an entity have the same label. They are
    collapsed into the smallest one (per kind if ``kinds_apart`` is set), which casts one vote per copy. In the first
    round it casts a single vote, because the other copies would vote for their own larger labels, which cannot win.
    """
    collapse_key = F.when(F.col("degree") == 1, F.col("owner")).otherwise(
        F.col("link_id")
    )
    kind_key = F.when((F.col("degree") > 1) | F.lit(kinds_apart), F.col("kind"))
    # Put the name first in every key, because sorting is fastest when the leading column has high cardinality.
    links = (
        pairs.groupBy("link_id", F.col("link_kind").alias("kind"), *by)
        .agg(F.count("*").alias("degree"), F.min("entity_id").alias("owner"))
        .groupBy(collapse_key, kind_key, "degree", *by)
        .agg(
            F.min(F.struct(F.col("link_id").alias("name"), "kind")).alias("smallest"),
            F.count("*").alias("copies"),
        )
        .select(*by, "smallest.*", "copies", "degree")
    )
    entities = (
        pairs.select(*by, "entity_id")
        .distinct()
        .select("*", F.lit(entity_kind), F.lit(1), F.lit(None))
    )
    return number_rows(links.union(entities), ["name", "kind", *by], "id")


def _build_explicit_edges(members: DataFrame) -> DataFrame:
    """Build all entity-link edges, plus the entity-entity edges through uncrowded links, in both directions."""

    def make_edge(src: str, dst: str, votes: Column, first_votes: Column) -> Column:
        endpoints = F.col(src).alias("src"), F.col(dst).alias("dst")
        return F.struct(
            *endpoints, votes.alias("votes"), first_votes.alias("first_votes")
        )

    one = F.lit(1).cast("bigint")
    copies = F.col("copies")
    shared = F.col("shared_links")
    link_edges = F.array(
        make_edge("entity_id", "link_id", one, one),
        make_edge("link_id", "entity_id", copies, one),
    )
    entity_edges = F.array(
        make_edge("entity_a", "entity_b", shared, shared),
        make_edge("entity_b", "entity_a", shared, shared),
    )
    neighbours = cooccurrence_edges(
        members.filter((F.col("link_degree") > 1) & ~is_crowded())
    )
    return members.select(F.inline(link_edges)).union(
        neighbours.select(F.inline(entity_edges))
    )


def _estimate_edge_counts(members: DataFrame) -> DataFrame:
    """Return ``(vertex, n_edges)`` rows that sum to an upper bound on each vertex's ``_build_explicit_edges`` count."""
    entity_counts = members.select(
        "entity_id", F.when(is_crowded(), 1).otherwise(F.col("link_degree"))
    )
    return entity_counts.union(
        members.filter(is_crowded()).select("link_id", F.lit(1))
    ).toDF("vertex", "n_edges")


def _resolve_label_names(
    graph: _VotingGraph, labels: DataFrame, by: Sequence[str], entity_kind: str
) -> DataFrame:
    entities = vertices_of_kind(graph.vertices, entity_kind).select(
        *by, "id", F.col("name").alias("entity_id")
    )
    label_names = graph.vertices.select("id", "name", "kind").toDF("label", *LABEL)
    resolved = lookup(entities.join(labels, "id"), label_names, "label", like=labels)
    return materialize(resolved.select(*by, "entity_id", *LABEL))
