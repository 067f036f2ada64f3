"""Set similarity join: find entities whose link sets largely overlap.

Candidates come from prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", WWW 2008). With each entity's links sorted by ascending degree, two similar entities must share one of
their first few links. Popular links sort last, so they only pair entities that have few other links, and those must
also match on a second link if one cannot reach the threshold. No qualifying pair is missed.

Entities with the same shared links and the same degree are *twins*: they have the same similarity to any other entity.
The search uses one representative per twin group, so many identical entities cost no more than their output rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.operators.links import (
    distinct_links,
    entity_degrees,
    link_set_digest,
    shared_memberships,
)
from trailsift.scaling import (
    lookup,
    materialize,
    rank_within,
    shuffle_width,
    tiled_join,
)

# Entities whose first common link has a degree above POPULAR_DEGREE are joined on two links at once. This requires the
# smaller entity to have at most PAIRED_LINKS links remaining, since it gets a join key for every pair of them.
POPULAR_DEGREE = 16
PAIRED_LINKS = 8


def similar_entities(links: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all entity pairs whose Jaccard ``similarity`` is at least ``threshold``, with their ``shared_links``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must lie in (0, 1], not {threshold}"
        )
    pairs = materialize(distinct_links(links))
    members = shared_memberships(pairs)
    entities = materialize(
        members.groupBy("entity_id")
        .agg(link_set_digest().alias("digest"), F.count("*").alias("n_shared"))
        .join(entity_degrees(pairs), "entity_id")
        .filter(_meets_threshold(F.col("n_shared"), threshold * F.col("entity_degree")))
        .withColumn(
            "twins", F.concat_ws(":", "digest", F.col("entity_degree").cast("string"))
        )
        .drop("digest")
    )
    groups = entities.groupBy("twins", "entity_degree", "n_shared").agg(
        F.min("entity_id").alias("entity_id"), F.count("*").alias("n_twins")
    )
    # Put the size first in the struct so that the larger of two twin groups compares as greater.
    groups = groups.withColumn(
        "twins", F.struct("n_twins", F.col("twins").alias("name"))
    )
    twin_links = materialize(
        lookup(members, groups, "entity_id").drop("entity_id", "n_shared", "n_twins")
    )

    self_matches = groups.filter(F.col("n_twins") > 1).select(
        "twins", "twins", 2 * F.col("entity_degree"), "n_shared"
    )
    matches = _count_shared_links(twin_links, threshold).union(self_matches)
    matches = matches.select(
        F.greatest("large", "small")["name"].alias("many"),
        F.least("large", "small")["name"].alias("few"),
        "shared_links",
        (F.col("shared_links") / (F.col("degree_sum") - F.col("shared_links"))).alias(
            "similarity"
        ),
    )
    return _expand_to_entity_pairs(
        materialize(matches.filter(F.col("similarity") >= threshold)), entities
    )


def _meets_threshold(count: Column, bound: Column) -> Column:
    return count >= bound * (1 - 1e-9)


def _candidates(twin_links: DataFrame, threshold: float) -> DataFrame:
    """Materialize the pairs of twin groups that may reach ``threshold``, as ``large``, ``small`` and ``degree_sum``."""
    # n_left counts this link and the more popular ones: the maximum overlap if this is a pair's first common link.
    ordered = rank_within(twin_links, ["twins"], ["link_degree", "link_id"]).withColumn(
        "n_left", F.col("n_after") + 1
    )
    ordered = materialize(ordered.drop("n_before", "n_after"))
    overlap_ratio = threshold / (1 + threshold)
    n_left = F.col("n_left")
    degree = F.col("entity_degree")

    is_popular = F.col("link_degree") > POPULAR_DEGREE
    near_end = _meets_threshold(F.lit(PAIRED_LINKS), threshold * n_left)
    second_links = ordered.filter(is_popular & near_end).selectExpr(
        "twins", "link_id AS second", "n_left AS second_left"
    )
    prefixes = ordered.filter(_meets_threshold(n_left, threshold * degree))
    link_pairs = (
        prefixes.filter(is_popular & near_end)
        .join(second_links, "twins")
        .filter(F.col("second_left") < n_left)
    )
    keys = materialize(
        prefixes.withColumn("second", F.col("link_id")).unionByName(
            link_pairs.drop("second_left")
        )
    )

    min_overlap = 2 * overlap_ratio * degree
    needs_pair = (
        is_popular & (n_left <= PAIRED_LINKS) & ~_meets_threshold(F.lit(1), min_overlap)
    )
    small = keys.filter(
        _meets_threshold(n_left, min_overlap)
        & (needs_pair == (F.col("second") != F.col("link_id")))
    )

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        columns = (
            F.col("twins").alias(side),
            degree.alias(f"{side}_degree"),
            n_left.alias(f"{side}_left"),
        )
        return df.select("link_id", "second", *columns)

    return materialize(
        tiled_join(
            alias_side(keys, "large"), alias_side(small, "small"), ["link_id", "second"]
        )
        .withColumn("degree_sum", F.col("large_degree") + F.col("small_degree"))
        .filter(F.struct("small_degree", "small") < F.struct("large_degree", "large"))
        .filter(
            _meets_threshold(
                F.least("large_left", "small_left"), overlap_ratio * F.col("degree_sum")
            )
        )
        .select("large", "small", "degree_sum")
        .distinct()
    )


def _count_shared_links(twin_links: DataFrame, threshold: float) -> DataFrame:
    """Compute the exact ``shared_links`` count for each pair from ``_candidates``."""
    candidates = _candidates(twin_links, threshold)
    links = twin_links.select("twins", "link_id")
    return (
        lookup(links.toDF("small", "link_id"), candidates, "small")
        .join(links.toDF("large", "link_id"), ["large", "link_id"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_links"))
    )


def _expand_to_entity_pairs(matches: DataFrame, entities: DataFrame) -> DataFrame:
    """Expand matching twin groups into entity pairs.

    Only the side with the smaller group (``few``) is materialized. The larger side (``many``) is repartitioned across
    all tasks before the join, so the pairs themselves are never materialized or shuffled.
    """
    members = entities.select("twins", "entity_id")
    small = materialize(lookup(members.toDF("few", "other"), matches, "few"))
    large = members.toDF("many", "one")
    return (
        lookup(
            large.repartition(shuffle_width(large.sparkSession), "one"),
            small,
            "many",
            like=large,
        )
        .filter((F.col("many") != F.col("few")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("entity_a"),
            F.greatest("one", "other").alias("entity_b"),
            "shared_links",
            "similarity",
        )
    )
