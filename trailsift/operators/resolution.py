"""Entity resolution: merge entities that are transitively connected by shared links.

An entity map has the columns ``entity_id`` and ``canonical_id``, the smallest entity id in the group. Entities
missing from the map are their own canonical entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.components import connected_components
from trailsift.operators.cooccurrence import (
    cooccurrence_edges,
    find_hubs,
    member_pairs,
    neighbour_counts,
)
from trailsift.operators.graph import HUB_DEGREE
from trailsift.operators.links import (
    distinct_links,
    entity_degrees,
    link_key,
    shared_memberships,
    weighted_links,
)
from trailsift.scaling import lookup, materialize, number_rows, run_together


def spanning_edges(links: DataFrame) -> DataFrame:
    """Build ``(src, dst)`` edges from each link's smallest entity to its other entities.

    This gives the same connectivity as all of the link's pairs, with only one edge per entity.
    """
    key_cols = link_key(links)
    min_entities = (
        links.groupBy(*key_cols)
        .agg(F.min("entity_id").alias("src"), F.max("entity_id").alias("largest"))
        .filter(F.col("src") != F.col("largest"))
        .drop("largest")
    )
    members = links.select(*key_cols, F.col("entity_id").alias("dst"))
    return (
        lookup(members, min_entities, key_cols)
        .filter(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )


def resolve_edges(edges: DataFrame) -> DataFrame:
    """Build an entity map from the connected components of the ``(src, dst)`` edges."""
    return connected_components(edges).toDF("entity_id", "canonical_id")


def resolve_entities(links: DataFrame) -> DataFrame:
    """Build the entity map for all groups of two or more. ``links`` is read twice, so it should be materialized."""
    return resolve_edges(spanning_edges(links))


def with_group_sizes(mapping: DataFrame) -> DataFrame:
    """Add ``group_size`` to a materialized entity map."""
    sizes = mapping.groupBy("canonical_id").agg(F.count("*").alias("group_size"))
    return lookup(mapping, sizes, "canonical_id").select(*mapping.columns, "group_size")


def canonicalize(
    links: DataFrame, mapping: DataFrame, link_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``is_mapped`` and ``canonical_id``, using a single lookup that falls back to ``entity_id``.

    Passing materialized ``link_counts`` (``entity_id``, ``n_lines``) avoids a scan of ``links`` to detect hot keys.
    """
    skew_kwargs = (
        {} if link_counts is None else {"like": link_counts, "weight": "n_lines"}
    )
    return lookup(
        links,
        mapping.select("entity_id", "canonical_id"),
        "entity_id",
        "left",
        **skew_kwargs,
    ).select(
        *links.columns,
        F.coalesce("canonical_id", "entity_id").alias("canonical_id"),
        F.col("canonical_id").isNotNull().alias("is_mapped"),
    )


def build_entity_map_without_hubs(
    pairs: DataFrame, threshold: int = HUB_DEGREE
) -> tuple[DataFrame, DataFrame]:
    """Return the entity map built with hubs excluded, and the hubs. ``pairs`` must be distinct and materialized."""
    members = shared_memberships(pairs)
    hubs = materialize(find_hubs(members, threshold))
    return (
        resolve_entities(materialize(lookup(members, hubs, "entity_id", "left_anti"))),
        hubs,
    )


def resolve_without_hubs(links: DataFrame, threshold: int = HUB_DEGREE) -> DataFrame:
    """Return every entity with ``is_hub``, ``canonical_id`` and ``group_size``, excluding hubs from merging."""
    pairs = materialize(distinct_links(links))
    mapping, hubs = build_entity_map_without_hubs(pairs, threshold)
    return (
        pairs.select("entity_id")
        .distinct()
        .join(hubs.withColumn("is_hub", F.lit(True)), "entity_id", "left")
        .join(with_group_sizes(mapping), "entity_id", "left")
        .select(
            "entity_id",
            F.col("is_hub").isNotNull().alias("is_hub"),
            F.coalesce("canonical_id", "entity_id").alias("canonical_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def resolve_by_shared_links(links: DataFrame, min_shared: int = 2) -> DataFrame:
    """Build the entity map, connecting two entities only if they share at least ``min_shared`` links.

    Thresholds of one or two avoid enumerating the entity pairs of high-degree links; higher thresholds require it.
    """
    pairs = materialize(distinct_links(links))
    if min_shared <= 1:
        return resolve_entities(pairs)
    members = shared_memberships(pairs)
    candidates = entity_degrees(members).filter(F.col("entity_degree") >= min_shared)
    members = materialize(lookup(members, candidates, "entity_id"))
    if min_shared == 2:
        return resolve_edges(_four_cycle_edges(members))
    qualifying_edges = cooccurrence_edges(members).filter(
        F.col("shared_links") >= min_shared
    )
    return resolve_edges(qualifying_edges.toDF("src", "dst", "shared_links"))


def _four_cycle_edges(members: DataFrame) -> DataFrame:
    """Build edges with the same connected components as the graph of entities sharing at least two links.

    Two entities with two shared links form a 4-cycle in the entity-link graph. Each cycle is found from its
    highest-degree vertex by traversing only lower-degree ones (Chiba and Nishizeki, "Arboricity and subgraph
    listing algorithms", 1985), so high-degree links and entities are never expanded into all their pairs.
    """
    link_ranks_higher = F.col("link_degree") >= F.col("entity_degree")

    ranked = members.withColumn("link", F.struct("link_degree", "link_id"))
    higher_degree_links = ranked.filter(link_ranks_higher).select(
        "entity_id", F.col("link").alias("busier")
    )
    link_pairs = (
        lookup(ranked.select("entity_id", "link"), higher_degree_links, "entity_id")
        .filter(F.col("link") < F.col("busier"))
        .select("entity_id", F.array("busier.link_id", "link.link_id").alias("link_id"))
    )

    higher_degree_entities = members.filter(~link_ranks_higher).select(
        "link_id", F.col("entity_id").alias("src")
    )
    entity_pairs = (
        lookup(
            members.select("link_id", F.col("entity_id").alias("dst")),
            higher_degree_entities,
            "link_id",
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .count()
        .filter(F.col("count") >= 2)
    )
    return spanning_edges(materialize(link_pairs)).unionByName(
        entity_pairs.drop("count")
    )


def cluster_profiles(links: DataFrame) -> DataFrame:
    """Summarize each connected component of the entity-link graph with its size and highest-degree link."""
    edges = materialize(weighted_links(links))
    link_stats = edges.groupBy("link_id").agg(
        F.min("entity_id").alias("entity_id"),
        F.count("*").alias("degree"),
        F.sum("weight").alias("weight"),
    )
    mapping, link_stats = run_together(
        links.sparkSession,
        lambda: resolve_entities(edges),
        lambda: materialize(link_stats),
    )
    clusters = (
        canonicalize(link_stats, mapping)
        .groupBy("canonical_id")
        .agg(
            F.count("*").alias("n_links"),
            F.sum("degree").alias("n_edges"),
            F.sum("weight").alias("n_rows"),
            F.min(F.struct(-F.col("degree"), "link_id"))["link_id"].alias("top_link"),
            F.max("degree").alias("top_link_degree"),
        )
    )
    with_sizes = clusters.join(
        mapping.groupBy("canonical_id").count(), "canonical_id", "left"
    )
    return with_sizes.select(
        "canonical_id",
        F.coalesce("count", F.lit(1)).alias("n_entities"),
        *clusters.columns[1:],
    )


def hub_graph(
    pairs: DataFrame, threshold: int = HUB_DEGREE
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges of the co-occurrence graph among hubs. ``pairs`` must be distinct and materialized.

    Nodes have ``entity_id``, a 0-based ``node_id``, ``in_degree`` in the full graph and ``component``; edges have
    ``source`` < ``target``. Hubs are selected and numbered first, so only the edges to be plotted are generated.
    """
    members = shared_memberships(pairs)
    hubs = (
        neighbour_counts(members)
        .filter(F.col("in_degree") > threshold)
        .select("entity_id", "in_degree")
    )
    nodes = number_rows(hubs, ["entity_id"], "node_id", start=0)
    with_node_ids = lookup(members, nodes.drop("in_degree"), "entity_id")
    hub_members = materialize(
        with_node_ids.select(
            F.col("node_id").alias("entity_id"), "link_id", "link_degree"
        )
    )
    components, edges = run_together(
        pairs.sparkSession,
        lambda: resolve_entities(hub_members).toDF("node_id", "component"),
        lambda: materialize(
            member_pairs(hub_members)
            .drop("link_id")
            .distinct()
            .toDF("source", "target")
        ),
    )
    component = F.coalesce("component", "node_id").alias("component")
    return (
        nodes.join(components, "node_id", "left").select(
            "entity_id", "node_id", "in_degree", component
        ),
        edges,
    )
