"""Exact computation on high-degree links without enumerating their entity pairs.

A link with a million entities yields about 500 billion pairs, so *crowded* links (degree above ``CROWDED_DEGREE``)
are never expanded. Entities with exactly the same set of crowded links form a *crowd* and have the same neighbours
through those links, so anything that depends on these neighbours is computed once per crowd. A crowd's highest-degree
link, its *main link*, is only used in lookups; its other links are its *side links*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.operators.links import link_set_digest
from trailsift.scaling import lookup, materialize

CROWDED_DEGREE = 200


@dataclass(frozen=True)
class Crowds:
    """The crowded links of a link table, with their entities grouped into crowds.

    ``members`` has ``entity_id`` and ``link_id``. ``entities`` has one row per ``entity_id``, with ``crowd``,
    ``main_link`` and ``n_crowded_links``. ``side_links`` has ``crowd``, ``main_link`` and ``link_id``; it is None
    if no entity has more than one crowded link.
    """

    members: DataFrame
    entities: DataFrame
    side_links: DataFrame | None


def is_crowded() -> Column:
    """Return a predicate for rows whose ``link_degree`` is too high to enumerate the link's entity pairs."""
    return F.col("link_degree") > CROWDED_DEGREE


def find_crowds(memberships: DataFrame) -> Crowds | None:
    """Group entities by their set of crowded links, or return None if no link is crowded.

    Expects materialized, distinct ``(entity_id, link_id, link_degree)`` rows.
    """
    crowded = memberships.filter(is_crowded())
    if crowded.isEmpty():
        return None
    entities = materialize(
        crowded.groupBy("entity_id").agg(
            link_set_digest().alias("crowd"),
            F.max(F.struct("link_degree", "link_id"))["link_id"].alias("main_link"),
            F.count("*").alias("n_crowded_links"),
        )
    )
    members = crowded.select("entity_id", "link_id")
    if entities.filter(F.col("n_crowded_links") > 1).isEmpty():
        return Crowds(members, entities, None)
    representatives = entities.groupBy("crowd", "main_link").agg(
        F.min("entity_id").alias("entity_id")
    )
    side_links = lookup(members, representatives, "entity_id").filter(
        F.col("link_id") != F.col("main_link")
    )
    return Crowds(
        members,
        entities,
        materialize(side_links.select("crowd", "main_link", "link_id")),
    )
