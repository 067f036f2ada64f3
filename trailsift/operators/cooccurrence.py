"""The co-occurrence graph: two entities are neighbours if they share a link.

Edges point from the smaller entity ID to the larger. Only operators that return entity pairs enumerate the pairs
of a high-degree link; degrees and hubs are computed without doing so.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.crowds import find_crowds, is_crowded
from trailsift.operators.graph import HUB_DEGREE
from trailsift.operators.links import (
    distinct_links,
    entity_degrees,
    link_key,
    shared_memberships,
)
from trailsift.operators.neighbour_sets import NeighbourSets
from trailsift.scaling import first_per_group, lookup, materialize, shuffle_width

# Approximate number of entities on each side of a tile in a link's self-join.
TILE_ENTITIES = 256


def member_pairs(memberships: DataFrame) -> DataFrame:
    """Expand ``shared_memberships`` into one row per link and entity pair, with ``entity_a < entity_b``.

    To avoid skew, each link's self-join is split into tiles that are joined independently, spreading a high-degree
    link across all tasks. The partition count is fixed because the join's input size doesn't predict its output size.
    """
    key = link_key(memberships)
    n_tiles = F.ceil(F.col("link_degree") / TILE_ENTITIES)
    tile_index = F.pmod(F.xxhash64("entity_id"), n_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    entity = F.col("entity_id")
    left = memberships.select(
        *key,
        entity.alias("entity_a"),
        tile_index.alias("row"),
        all_tiles.alias("column"),
    )
    right = memberships.select(
        *key,
        entity.alias("entity_b"),
        all_tiles.alias("row"),
        tile_index.alias("column"),
    )
    join_keys = [*key, "row", "column"]
    n_partitions = shuffle_width(memberships.sparkSession)
    return (
        left.repartition(n_partitions, *join_keys)
        .join(right.repartition(n_partitions, *join_keys).hint("merge"), join_keys)
        .filter(F.col("entity_a") < F.col("entity_b"))
        .select(*key, "entity_a", "entity_b")
    )


def shared_link_pairs(links: DataFrame) -> DataFrame:
    """Return one row per link and pair of distinct entities that share it."""
    return member_pairs(shared_memberships(materialize(distinct_links(links))))


def cooccurrence_edges(memberships: DataFrame) -> DataFrame:
    """Count ``shared_links`` per ``(entity_a, entity_b)`` pair from the output of ``shared_memberships``."""
    return (
        member_pairs(memberships)
        .groupBy("entity_a", "entity_b")
        .agg(F.count("*").alias("shared_links"))
    )


def entity_similarity(links: DataFrame, min_shared: int = 1) -> DataFrame:
    """Return pairs with at least ``min_shared`` ``shared_links``, and their link counts ``links_a`` and ``links_b``."""
    pairs = materialize(distinct_links(links))
    eligible = entity_degrees(pairs).filter(F.col("entity_degree") >= min_shared)
    # Attach each entity's link count before pairing to avoid two joins on the much larger result.
    with_degrees = lookup(pairs, eligible, "entity_id").withColumn(
        "entity_id", F.struct("entity_id", "entity_degree")
    )
    return (
        cooccurrence_edges(
            shared_memberships(materialize(with_degrees.drop("entity_degree")))
        )
        .filter(F.col("shared_links") >= min_shared)
        .select(
            F.col("entity_a.entity_id").alias("entity_a"),
            F.col("entity_b.entity_id").alias("entity_b"),
            "shared_links",
            F.col("entity_a.entity_degree").alias("links_a"),
            F.col("entity_b.entity_degree").alias("links_b"),
        )
    )


def find_hubs(memberships: DataFrame, threshold: int = HUB_DEGREE) -> DataFrame:
    """Return each ``entity_id`` in ``shared_memberships`` that has more than ``threshold`` neighbours with smaller IDs.

    The ``threshold + 1`` smallest entities of each link suffice for an exact result. Either they are all smaller than
    an entity, which makes it a hub, or they include every smaller neighbour that it has through the link.
    """
    members = memberships.select("link_id", "entity_id")
    smallest = first_per_group(members, ["link_id"], ["entity_id"], threshold + 1).toDF(
        "link_id", "neighbour"
    )
    return (
        lookup(members, smallest, "link_id")
        .filter(F.col("neighbour") < F.col("entity_id"))
        .groupBy("entity_id")
        .agg(F.count_distinct("neighbour").alias("n_smaller"))
        .filter(F.col("n_smaller") > threshold)
        .select("entity_id")
    )


def neighbour_counts(memberships: DataFrame) -> DataFrame:
    """Count each entity's neighbours with smaller IDs (``in_degree``) and larger IDs (``out_degree``).

    Expects the output of ``shared_memberships``. Neighbours on crowded links are counted with bitmaps. Only the
    remaining neighbours are enumerated, a bounded number per membership.
    """
    edges = (
        member_pairs(memberships.filter(~is_crowded()))
        .select("entity_a", "entity_b")
        .distinct()
    )
    both_directions = [
        F.struct(F.col(src).alias("entity_id"), F.col(dst).alias("neighbour"))
        for src, dst in (("entity_a", "entity_b"), ("entity_b", "entity_a"))
    ]
    explicit_edges = edges.select(F.inline(F.array(*both_directions)))
    counts = []
    if crowds := find_crowds(memberships):
        neighbour_sets = NeighbourSets.of(crowds)
        explicit_edges = neighbour_sets.not_met(materialize(explicit_edges))
        counts = neighbour_sets.counts()
    is_smaller = (F.col("neighbour") < F.col("entity_id")).cast("bigint")
    counts.append(
        explicit_edges.select(
            "entity_id", is_smaller.alias("n_before"), (1 - is_smaller).alias("n_after")
        )
    )
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy("entity_id")
        .agg(F.sum("n_before").alias("in_degree"), F.sum("n_after").alias("out_degree"))
    )


def cooccurrence_degrees(
    links: DataFrame, hub_threshold: int = HUB_DEGREE
) -> DataFrame:
    """Return ``in_degree``, ``out_degree``, ``degree`` and ``is_hub`` for every entity, including isolated ones."""
    pairs = materialize(distinct_links(links))
    counts = neighbour_counts(shared_memberships(pairs))
    return (
        pairs.select("entity_id")
        .distinct()
        .join(counts, "entity_id", "left")
        .fillna(0, ["in_degree", "out_degree"])
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
        .withColumn("is_hub", F.col("in_degree") > hub_threshold)
    )
