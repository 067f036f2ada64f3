"""Queries over the raw lines in ``link_lines``, ``link_headers`` and ``entity_map_lines``.

The jobs read log files, so the archived lines are first restored to their original file layout.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailsift.jobs import fields, ingest, links
from trailsift.scaling import run_together, scratch_path
from trailsift.sources import archive
from trailsift.sources.tables import load_table, table_path

# Link logs on or after this date are compared against the baseline of earlier logs.
DETECTION_START = date(2025, 3, 10)


def _period_files(
    spark: SparkSession, data_dir: str, by_layout: bool = False
) -> tuple[list[str], list[str]]:
    lines_df = load_table(spark, data_dir, "link_lines")
    patterns_by_day = archive.restore_link_files(
        lines_df, scratch_path(spark, "logs"), by_layout
    )
    baseline_paths = [
        pattern for day, pattern in patterns_by_day.items() if day < DETECTION_START
    ]
    detection_paths = [
        pattern for day, pattern in patterns_by_day.items() if day >= DETECTION_START
    ]
    return baseline_paths, detection_paths


def saved_map_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the saved entity map as text files and return their directory."""
    return archive.restore_entity_map(
        load_table(spark, data_dir, "entity_map_lines"), scratch_path(spark, "map")
    )


def link_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that gained at least three new entities in the detection period."""
    return links.detect_growth(
        spark, *_period_files(spark, data_dir), scratch_path(spark, "growth")
    )


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities transitively connected by shared baseline links, with their canonical ID and group size."""
    return links.resolve_entities(
        spark, *_period_files(spark, data_dir), scratch_path(spark, "resolved")
    )


def resolved_link_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that gained at least three new entities after entity resolution."""
    return links.detect_resolved_growth(
        spark, *_period_files(spark, data_dir), scratch_path(spark, "growth")
    )


def saved_map_degree_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved entity map and return links whose degree rose by at least three from baseline to detection."""
    map_path, period_paths = run_together(
        spark,
        lambda: saved_map_folder(spark, data_dir),
        lambda: _period_files(spark, data_dir),
    )
    return links.detect_with_saved_map(
        spark, map_path, *period_paths, scratch_path(spark, "growth")
    )


def trace_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity reachable from a link with a growth alert, with its hop count and predecessor."""
    return links.trace_alerts(
        spark, *_period_files(spark, data_dir), scratch_path(spark, "exposure")
    )


def hub_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each baseline hub entity with its connected component and outgoing edges to other hubs."""
    baseline_paths, _ = _period_files(spark, data_dir)
    return links.export_hub_graph(spark, baseline_paths, scratch_path(spark, "hubs"))


def baseline_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baseline's weighted entity-to-link edges with consecutive vertex IDs."""
    baseline_paths, _ = _period_files(spark, data_dir)
    return links.export_link_graph(spark, baseline_paths, scratch_path(spark, "graph"))


def screen_link_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each named field as a candidate link key, reporting its cardinality, fan-out and alert count."""
    headers = archive.restore_headers(
        load_table(spark, data_dir, "link_headers"), scratch_path(spark, "headers")
    )
    headers_by_dir = {
        archive.layout_key(layout): path for layout, path in headers.items()
    }
    period_paths = _period_files(spark, data_dir, by_layout=True)
    return fields.screen_fields(
        spark, *period_paths, headers_by_dir, scratch_path(spark, "fields")
    )


def ingest_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse link lines by field position and return each with its load status."""
    baseline_paths, detection_paths = _period_files(spark, data_dir)
    return ingest.ingest_link_logs(
        spark, baseline_paths + detection_paths, scratch_path(spark, "links")
    )


def ingest_link_lines_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse link lines by the field names in their layout's header and return each with its load status."""
    headers = archive.restore_headers(
        load_table(spark, data_dir, "link_headers"), scratch_path(spark, "headers")
    )
    lines_path = table_path(data_dir, "link_lines")
    return ingest.ingest_link_lines_by_header(
        spark, lines_path, headers, scratch_path(spark, "links")
    )


def ingest_quoted_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse link lines as quoted CSV and flag those that a naive comma split would misparse."""
    return ingest.ingest_quoted_link_lines(
        spark, table_path(data_dir, "link_lines"), scratch_path(spark, "links")
    )


def load_saved_entity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved entity map as a lookup table, flagging conflicting and chained mappings."""
    return ingest.load_entity_map(
        spark, saved_map_folder(spark, data_dir), scratch_path(spark, "lookup")
    )
