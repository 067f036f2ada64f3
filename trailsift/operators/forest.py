"""Explain entity merges with a maximum-weight spanning forest of the entity-link graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.components import connected_components
from trailsift.operators.links import link_degrees, weighted_links
from trailsift.operators.resolution import resolve_entities
from trailsift.scaling import lookup, materialize, number_rows, release


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``rank`` of each edge in the minimum spanning forest.

    ``edges`` must be materialized ``(src, dst, rank)`` rows with unique ranks. Uses Boruvka's algorithm: select each
    vertex's lowest-ranked edge, then contract the resulting components. Each round at least halves the vertex count.
    """
    selected_edges = [edges.select("rank").limit(0)]
    while not edges.isEmpty():
        incident_edges = edges.withColumn("vertex", F.explode(F.array("src", "dst")))
        min_edges = incident_edges.groupBy("vertex").agg(
            F.min(F.struct("rank", "src", "dst")).alias("edge")
        )
        selected_edges.append(materialize(min_edges.select("edge.*")))
        components = connected_components(selected_edges[-1])
        contracted = edges
        for endpoint in ("src", "dst"):
            contracted = lookup(
                contracted,
                components.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                like=edges,
            )
        edge_key = F.least("new_src", "new_dst").alias("src"), F.greatest(
            "new_src", "new_dst"
        ).alias("dst")
        remaining = contracted.filter(F.col("new_src") != F.col("new_dst")).groupBy(
            *edge_key
        )
        previous_edges = edges
        edges = materialize(remaining.agg(F.min("rank").alias("rank")))
        if len(selected_edges) > 2:
            release(previous_edges)
    return reduce(
        DataFrame.union, (df.select("rank") for df in selected_edges)
    ).distinct()


def merge_evidence(links: DataFrame) -> DataFrame:
    """Return the edges connecting each resolved group: ``entity_id``, ``link_id``, ``weight`` and ``canonical_id``.

    Edges are ranked by descending row count, with ties broken by entity and link. An edge is kept if no earlier edges
    already connect its endpoints and its link still joins at least two entities in the resulting forest. A group of
    n entities therefore has at most 2(n - 1) rows, with exactly one path between any two entities.
    """

    def filter_shared_links(edges: DataFrame) -> DataFrame:
        return lookup(
            edges,
            link_degrees(edges).filter(F.col("link_degree") > 1),
            "link_id",
            "left_semi",
        )

    shared_edges = materialize(filter_shared_links(materialize(weighted_links(links))))
    ranked = number_rows(
        shared_edges, [F.desc("weight"), "entity_id", "link_id"], "rank"
    )
    endpoint_cols = F.concat(F.lit("e"), "entity_id").alias("src"), F.concat(
        F.lit("l"), "link_id"
    ).alias("dst")
    forest = materialize(
        ranked.join(
            spanning_forest(ranked.select(*endpoint_cols, "rank")), "rank", "left_semi"
        )
    )
    evidence = lookup(
        filter_shared_links(forest), resolve_entities(forest), "entity_id", like=forest
    )
    return evidence.select("entity_id", "link_id", "weight", "canonical_id")
