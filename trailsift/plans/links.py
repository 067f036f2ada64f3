"""Co-occurrence, entity resolution and link degree growth queries over ``link_log``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailsift.jobs import entity_map, link_tables
from trailsift.operators import (
    cooccurrence,
    graph,
    growth,
    links,
    resolution,
    similarity,
)
from trailsift.operators.periods import split_at_day
from trailsift.plans.raw_links import DETECTION_START, saved_map_folder
from trailsift.scaling import scratch_path
from trailsift.sources.tables import load_table, table_path


def _load_all_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.entity_links(load_table(spark, data_dir, "link_log"))


def _load_periods(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> list[DataFrame]:
    period_dfs = split_at_day(load_table(spark, data_dir, "link_log"), DETECTION_START)
    return [links.entity_links(log_df, keep=keep) for log_df in period_dfs]


def _load_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_periods(spark, data_dir)[0]


def shared_link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity pairs that share each baseline link, as evidence for entity merges."""
    return cooccurrence.shared_link_pairs(_load_baseline(spark, data_dir))


def entity_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise entity similarity as the number of shared baseline links."""
    return cooccurrence.entity_similarity(_load_baseline(spark, data_dir))


def cooccurrence_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline entity's co-occurrence degree to find hubs that connect unrelated entities."""
    return cooccurrence.cooccurrence_degrees(_load_baseline(spark, data_dir))


def link_graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each baseline entity-to-link edge with its weight and the degrees of both endpoints."""
    return links.link_triplets(_load_baseline(spark, data_dir))


def link_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export baseline entities and links with degree above 10 as plot nodes, labelled by connected component.

    The full graph is too large to plot. The job also writes the edges between these nodes.
    """
    log_path = table_path(data_dir, "link_log")
    return link_tables.export_graph_core(
        spark, log_path, DETECTION_START, scratch_path(spark, "core")
    )


def merge_evidence_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain merges with the baseline's maximum spanning forest, which has one path between any two group members."""
    log_path = table_path(data_dir, "link_log")
    return link_tables.explain_merges(
        spark, log_path, DETECTION_START, scratch_path(spark, "evidence")
    )


def link_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size metrics and entity pair counts for the baseline, detection and combined graphs."""
    return links.period_graph_sizes(*_load_periods(spark, data_dir))


def hashed_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each period's weighted edges, with hashed vertex IDs that are stable across periods and runs."""
    log_path = table_path(data_dir, "link_log")
    return link_tables.build_hashed_graphs(
        spark, log_path, DETECTION_START, scratch_path(spark, "graphs")
    )


def canonical_link_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full link log with canonical IDs from the saved entity map."""
    map_path = saved_map_folder(spark, data_dir)
    log_path = table_path(data_dir, "link_log")
    return link_tables.rewrite_link_log(
        spark, map_path, log_path, scratch_path(spark, "canonical")
    )


def entity_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each connected component, including its highest-degree link, to diagnose over-merging."""
    return resolution.cluster_profiles(_load_all_links(spark, data_dir))


def resolve_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve baseline entities, excluding hubs so that high-degree accounts do not merge unrelated entities."""
    return resolution.resolve_without_hubs(_load_baseline(spark, data_dir))


def resolve_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve baseline entities, matching only pairs that share at least two links."""
    return resolution.with_group_sizes(
        resolution.resolve_by_shared_links(_load_baseline(spark, data_dir))
    )


def entity_map_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the links from all days into the saved entity map and return each entry with its change type."""
    map_path = saved_map_folder(spark, data_dir)
    log_path = table_path(data_dir, "link_log")
    return entity_map.update_entity_map(
        spark, map_path, log_path, scratch_path(spark, "state")
    )


def growth_alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new entities that triggered each growth alert and when they were first seen on the link."""
    return growth.growth_evidence(*_load_periods(spark, data_dir, keep=["logged_at"]))


def daily_link_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth alerts for each day, using all preceding days as the baseline."""
    return link_tables.detect_daily_growth(
        spark, table_path(data_dir, "link_log"), scratch_path(spark, "daily")
    )


def resolved_growth_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth alerts, excluding hubs from resolution so that a giant component cannot mask an intrusion."""
    return growth.resolved_degree_growth(
        *_load_periods(spark, data_dir), hub_threshold=graph.HUB_DEGREE
    )


def growth_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count growth alerts at thresholds 1 to 10, with and without entity resolution."""
    return growth.threshold_sweep(
        growth.resolved_degrees(*_load_periods(spark, data_dir))
    )


def approx_link_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each link's baseline and overall distinct entity counts from daily sketches."""
    sketches_path = scratch_path(spark, "summaries")
    link_tables.sketch_link_days(spark, table_path(data_dir, "link_log"), sketches_path)
    return link_tables.estimate_link_fanout(spark, sketches_path, DETECTION_START)


def approx_link_growth_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth alerts from a compact baseline summary, with few false negatives and no false positives."""
    log_path = table_path(data_dir, "link_log")
    summary_path = scratch_path(spark, "summary")
    link_tables.summarize_baseline(spark, log_path, DETECTION_START, summary_path)
    return link_tables.screen_growth(spark, summary_path, log_path, DETECTION_START)


def approx_similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate entities: pairs whose link sets have a Jaccard similarity of at least 0.5."""
    return similarity.similar_entities(_load_all_links(spark, data_dir))


def critical_merge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baseline links that are articulation points and count the entities disconnected by removing each."""
    log_path = table_path(data_dir, "link_log")
    return link_tables.audit_merges(
        spark, log_path, DETECTION_START, scratch_path(spark, "critical")
    )
