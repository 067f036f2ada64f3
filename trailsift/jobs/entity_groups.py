"""Union-find over entities, stored in job state so that a merge writes only a few rows regardless of group size.

Each entity is written once, with its initial group. A group's id is the id of one of its entities and never changes;
the minimum entity id is stored separately, along with the group size. Merges use union by size: the largest group
remains the root and the others are redirected to it. Each redirect at least doubles the size of an entity's group, so
the length of a redirect chain is bounded by the logarithm of the group size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.resolution import resolve_edges
from trailsift.scaling import lookup, materialize
from trailsift.sources.state import JobState, StateTable

MEMBERS = StateTable(
    "members", "entity_id string, group_id string", found_by=("entity_id",)
)
REDIRECTS = StateTable(
    "redirects", "group_id string, merged_into string", found_by=("group_id",)
)

# Singleton groups have no row here. Rows for redirected groups are stale and are never looked up again.
GROUPS = StateTable(
    "groups", "group_id string, canonical_id string, size bigint", key=("group_id",)
)


def current_entity_map(state: JobState) -> DataFrame:
    """Return each ``entity_id`` in the state with its ``canonical_id``, the minimum entity id in its group."""
    pointers = state.read(REDIRECTS).union(state.read(GROUPS).drop("size"))
    canonical_ids = resolve_edges(pointers.toDF("src", "dst")).toDF(
        "group_id", "canonical_id"
    )
    members = lookup(state.read(MEMBERS), canonical_ids, "group_id", "left")
    return members.select(
        "entity_id", F.coalesce("canonical_id", "group_id").alias("canonical_id")
    )


def union_entities(state: JobState, edges: DataFrame) -> dict[StateTable, DataFrame]:
    """Return the state updates that union the two entities of each materialized edge ``(src, dst)``.

    A self-loop only registers its entity. Connected components are computed over the edges and the affected groups.
    """
    is_merge_edge = F.col("src") != F.col("dst")
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("entity_id"),
        is_merge_edge.alias("joins"),
    )
    entities = endpoints.groupBy("entity_id").agg(F.max("joins").alias("joins"))
    memberships = materialize(state.attach(MEMBERS, entities))
    new_entities = memberships.filter(F.col("group_id").isNull()).select(
        F.col("entity_id").alias("group_id")
    )

    pointers = _get_edges_to_roots(
        state, memberships.filter("joins").dropna().select("entity_id", "group_id")
    )
    components = resolve_edges(edges.filter(is_merge_edge).union(pointers)).toDF(
        "group_id", "component"
    )
    roots = components.join(
        pointers.toDF("group_id", "target"), "group_id", "left_anti"
    )
    roots = materialize(
        state.attach(GROUPS, roots)
        .join(new_entities.withColumn("is_new", F.lit(True)), "group_id", "left")
        .withColumn("canonical_id", F.coalesce("canonical_id", "group_id"))
        .fillna({"size": 1, "is_new": False})
    )
    merged_groups = roots.groupBy("component").agg(
        F.max(F.struct("size", ~F.col("is_new"), "group_id"))["group_id"].alias(
            "merged_into"
        ),
        F.min("canonical_id").alias("canonical_id"),
        F.sum("size").alias("size"),
        F.count("*").alias("n_groups"),
    )
    merged_groups = materialize(merged_groups.filter(F.col("n_groups") > 1))
    root_map = lookup(
        roots, merged_groups.select("component", "merged_into"), "component"
    )
    new_members = new_entities.join(root_map, "group_id", "left").select(
        "group_id", F.coalesce("merged_into", "group_id")
    )
    return {
        MEMBERS: new_members.toDF("entity_id", "group_id"),
        REDIRECTS: root_map.filter(
            ~F.col("is_new") & (F.col("group_id") != F.col("merged_into"))
        ),
        GROUPS: merged_groups.withColumnRenamed("merged_into", "group_id"),
    }


def _get_edges_to_roots(state: JobState, memberships: DataFrame) -> DataFrame:
    """Return edges ``(src, dst)`` from entities to their initial groups, and along the redirects to each root."""
    hops = [memberships.toDF("src", "dst")]
    while state.has(REDIRECTS):
        next_hop = materialize(
            state.read(
                REDIRECTS, hops[-1].select(F.col("dst").alias("group_id")).distinct()
            )
        )
        if next_hop.isEmpty():
            break
        hops.append(next_hop.toDF("src", "dst"))
    return reduce(DataFrame.union, hops).filter(F.col("src") != F.col("dst"))
