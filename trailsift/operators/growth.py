"""Detect links whose entity count spikes between a baseline and a detection period."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.operators.links import combine_periods, link_key
from trailsift.operators.resolution import (
    canonicalize,
    build_entity_map_without_hubs,
    resolve_entities,
)
from trailsift.scaling import lookup, materialize

# A link that gains at least this many entities raises an alert.
GROWTH_THRESHOLD = 3


def validate_threshold(threshold: int) -> None:
    """Raise ``ValueError`` for a threshold below 1, which would alert on every link."""
    if threshold < 1:
        raise ValueError(f"the growth threshold must be at least 1, not {threshold}")


def period_flags() -> list[Column]:
    """Return the ``in_baseline`` and ``in_detection`` aggregate expressions for ``combine_periods`` output."""
    return [
        F.bool_or("in_baseline").alias("in_baseline"),
        F.bool_or(~F.col("in_baseline")).alias("in_detection"),
    ]


def flag_pairs_by_period(baseline: DataFrame, detection: DataFrame) -> DataFrame:
    """Return distinct entity-link pairs with their ``period_flags``."""
    return (
        combine_periods(baseline, detection)
        .groupBy("entity_id", *link_key(baseline))
        .agg(*period_flags())
    )


def period_degrees(pairs: DataFrame, entity_map: DataFrame | None = None) -> DataFrame:
    """Compute each link's ``baseline_degree``, ``detection_degree`` and ``union_degree``.

    ``pairs`` is the output of ``flag_pairs_by_period``. If ``entity_map`` is given, degrees count resolved groups.
    ``raw_growth`` always counts new entities before resolution.
    """
    key_cols = link_key(pairs)
    is_new = ~F.col("in_baseline")
    if entity_map is None:
        groups = pairs.withColumn("n_new", is_new.cast("bigint"))
    else:
        groups = (
            canonicalize(pairs, entity_map)
            .groupBy(*key_cols, "canonical_id")
            .agg(
                F.bool_or("in_baseline").alias("in_baseline"),
                F.bool_or("in_detection").alias("in_detection"),
                F.count_if(is_new).alias("n_new"),
            )
        )
    return groups.groupBy(*key_cols).agg(
        F.count_if("in_baseline").alias("baseline_degree"),
        F.count_if("in_detection").alias("detection_degree"),
        F.count("*").alias("union_degree"),
        F.sum("n_new").alias("raw_growth"),
    )


def growing_links(
    degrees: DataFrame,
    threshold: int = GROWTH_THRESHOLD,
    compare: str = "union",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Filter ``period_degrees`` output to links whose degree exceeds the baseline by at least ``threshold``.

    ``compare="union"`` uses the degree across both periods, so it counts new entities. ``compare="detection"``
    uses the detection period only, so baseline entities that no longer appear offset new ones.
    """
    validate_threshold(threshold)
    if compare not in ("union", "detection"):
        raise ValueError(f"compare is union or detection, not {compare}")
    alerts = degrees.filter(
        F.col(f"{compare}_degree") - F.col("baseline_degree") >= threshold
    )
    return alerts.select(
        *link_key(degrees), "baseline_degree", f"{compare}_degree", *keep
    )


def degree_growth(
    baseline: DataFrame,
    detection: DataFrame,
    threshold: int = GROWTH_THRESHOLD,
    compare: str = "union",
) -> DataFrame:
    """Compute ``growing_links`` directly from the baseline and detection link tables."""
    return growing_links(
        period_degrees(flag_pairs_by_period(baseline, detection)), threshold, compare
    )


def resolved_degrees(
    baseline: DataFrame, detection: DataFrame, hub_threshold: int | None = None
) -> DataFrame:
    """Compute ``period_degrees`` using entity groups resolved on the baseline.

    If ``hub_threshold`` is given, hubs are excluded from entity resolution.
    """
    pairs = materialize(flag_pairs_by_period(baseline, detection))
    known = pairs.filter("in_baseline")
    entity_map = (
        resolve_entities(known)
        if hub_threshold is None
        else build_entity_map_without_hubs(known, hub_threshold)[0]
    )
    return period_degrees(pairs, entity_map)


def resolved_degree_growth(
    baseline: DataFrame,
    detection: DataFrame,
    threshold: int = GROWTH_THRESHOLD,
    hub_threshold: int | None = None,
) -> DataFrame:
    """Return links that gained at least ``threshold`` new entity groups after entity resolution."""
    return growing_links(
        resolved_degrees(baseline, detection, hub_threshold), threshold
    )


def threshold_sweep(
    degrees: DataFrame, thresholds: Iterable[int] = range(1, 11)
) -> DataFrame:
    """Count ``raw_alerts`` and ``resolved_alerts`` at each ``threshold``, given ``resolved_degrees`` output."""
    resolved_growth = F.col("union_degree") - F.col("baseline_degree")
    alert_counts = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(F.col("raw_growth") >= threshold).alias("raw_alerts"),
            F.count_if(resolved_growth >= threshold).alias("resolved_alerts"),
        )
        for threshold in thresholds
    ]
    return degrees.agg(F.array(*alert_counts).alias("counts")).select(
        F.inline("counts")
    )


def growth_evidence(
    baseline: DataFrame, detection: DataFrame, threshold: int = GROWTH_THRESHOLD
) -> DataFrame:
    """Return the new entities that triggered each alert, given link tables with ``logged_at``.

    Each row has the link's ``new_entities`` count, the entity's ``n_rows`` and ``first_seen`` on that link, and
    ``is_known``, which is true if the entity appears on any link in the baseline.
    """
    validate_threshold(threshold)
    pairs = materialize(
        combine_periods(baseline.withColumn("logged_at", F.lit(None)), detection)
        .groupBy("link_id", "entity_id")
        .agg(
            F.bool_or("in_baseline").alias("in_baseline"),
            F.count("*").alias("n_rows"),
            F.min("logged_at").alias("first_seen"),
        )
    )
    added = pairs.filter(~F.col("in_baseline"))
    alerts = (
        added.groupBy("link_id")
        .agg(F.count("*").alias("new_entities"))
        .filter(F.col("new_entities") >= threshold)
    )
    known_entities = (
        pairs.filter("in_baseline")
        .select("entity_id", F.lit(True).alias("is_known"))
        .distinct()
    )
    return lookup(
        lookup(added, alerts, "link_id"),
        known_entities,
        "entity_id",
        "left",
        like=added,
    ).select(
        "link_id",
        "entity_id",
        "new_entities",
        "n_rows",
        "first_seen",
        F.col("is_known").isNotNull().alias("is_known"),
    )
