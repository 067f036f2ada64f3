"""Exposure tracing: entities connected to an alerted link, with their hop count and shortest-path predecessor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.links import (
    ENTITY_MARK,
    bipartite_edges,
    untag_vertices,
    shared_memberships,
)
from trailsift.operators.paths import MAX_ROUNDS, BlockedGraph
from trailsift.scaling import lookup, materialize


def trace_exposure(
    pairs: DataFrame, alerts: DataFrame, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Return every ``entity_id`` connected to a ``link_id`` in ``alerts`` by a path of shared links.

    ``pairs`` must be materialized and distinct. ``hops`` is 1 for entities on an alerted link and increases by one per
    shared link. ``alert_link`` is the nearest alert, ``via_entity`` is a neighbour one hop closer to that alert, and
    ``via_link`` is a link shared with that neighbour; ties go to the smallest ID. Both ``via`` columns are null for
    entities on an alerted link. Links are never expanded into entity pairs.
    """
    members = shared_memberships(pairs)
    alerted_pairs = lookup(pairs, alerts.select("link_id"), "link_id", "left_semi")
    sources = (
        bipartite_edges(alerted_pairs, keep=["link_id"])
        .select("src", "link_id")
        .toDF("vertex", "source")
    )
    reachable = untag_vertices(
        BlockedGraph.of(bipartite_edges(members)).nearest(sources, max_rounds),
        ENTITY_MARK,
    )
    hops = (F.col("distance") / 2 + 1).cast("int")
    exposed = reachable.select("vertex", hops, "source").toDF(
        "entity_id", "hops", "alert_link"
    )

    # An entity's predecessor ranks first on every link they share, so one candidate per link is enough.
    exposed_members = materialize(
        lookup(members.select("entity_id", "link_id"), exposed, "entity_id")
    )
    best_per_link = exposed_members.groupBy("link_id").agg(
        F.min(F.struct("hops", "alert_link", "entity_id", "link_id")).alias("via")
    )
    candidates = lookup(
        exposed_members.filter(F.col("hops") > 1), materialize(best_per_link), "link_id"
    )
    predecessors = candidates.groupBy("entity_id").agg(F.min("via").alias("via"))
    via_cols = F.col("via.entity_id").alias("via_entity"), F.col("via.link_id").alias(
        "via_link"
    )
    return exposed.join(predecessors, "entity_id", "left").select(
        *exposed.columns, *via_cols
    )
