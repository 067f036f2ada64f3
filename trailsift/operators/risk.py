"""Combine the results of the session detector and the shared-browser detector per org."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.functions.tokens import session_owner
from trailsift.operators.links import distinct_links, link_degrees
from trailsift.scaling import lookup, materialize


def find_shared_link_usage(links: DataFrame) -> DataFrame:
    """Return the distinct entity-link pairs whose link is used by more than one entity."""
    pairs = materialize(distinct_links(links))
    return lookup(
        pairs,
        link_degrees(pairs).filter(F.col("link_degree") > 1),
        "link_id",
        "left_semi",
    )


def org_overview(scores: DataFrame, shared_browsers: DataFrame) -> DataFrame:
    """Compute ``n_sessions`` scored, ``min_score`` and ``n_shared_browsers`` for each ``org_id`` in either input."""
    sessions = scores.select(session_owner().alias("org_id"), "score")
    browsers = shared_browsers.select(F.col("entity_id").alias("org_id"), "link_id")
    return (
        sessions.unionByName(browsers, allowMissingColumns=True)
        .groupBy("org_id")
        .agg(
            F.count("score").alias("n_sessions"),
            F.min("score").alias("min_score"),
            F.count("link_id").alias("n_shared_browsers"),
        )
    )
