"""Detection and graph export jobs that read raw link logs.

Each job writes to its own ``output`` directory. Lines with too few fields are written to
``output/quarantine``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.jobs.ingest import read_map_with_quarantine
from trailsift.operators import growth, resolution
from trailsift.operators.exposure import trace_exposure
from trailsift.operators.graph import ENTITY_AND_LINK, HUB_DEGREE, build_graph
from trailsift.operators.growth import GROWTH_THRESHOLD
from trailsift.operators.links import combine_periods, entity_links, link_graph_size
from trailsift.operators.paths import MAX_ROUNDS
from trailsift.scaling import materialize, run_together
from trailsift.sources.entity_maps import read_entity_map, write_entity_map
from trailsift.sources.link_logs import (
    DEFAULT_LAYOUT,
    LinkLayout,
    parse_link_lines,
    read_link_lines,
    read_link_log,
)
from trailsift.sources.sinks import (
    ensure_job_manifest,
    require_path_absent,
    load_or_compute,
    write_once,
    write_report,
    write_table,
)
from trailsift.storage import Paths


def _scan_pairs(
    spark: SparkSession,
    baseline: Paths,
    detection: Paths,
    output: str,
    layout: LinkLayout,
) -> DataFrame:
    """Return the materialized equivalent of ``growth.flag_pairs_by_period`` for raw logs, with ``n_lines``.

    To scan the logs only once, malformed lines form separate groups in the aggregation and are quarantined from it.
    """
    lines = combine_periods(
        read_link_lines(spark, baseline), read_link_lines(spark, detection)
    )
    is_malformed = F.col("status") == "short"
    quarantine_columns = [
        F.when(is_malformed, F.col(name)).alias(name)
        for name in ("source_file", "raw_line")
    ]
    line_counts = materialize(
        parse_link_lines(lines, layout)
        .groupBy("entity_id", "link_id", *quarantine_columns)
        .agg(*growth.period_flags(), F.count("*").alias("n_lines"))
    )
    malformed_lines = line_counts.filter(F.col("raw_line").isNotNull()).select(
        "source_file", "raw_line", "n_lines"
    )
    write_once(spark, f"{output}/quarantine", malformed_lines.write.parquet)
    return entity_links(line_counts, keep=["in_baseline", "in_detection", "n_lines"])


def detect_growth(
    spark: SparkSession,
    baseline: Paths,
    detection: Paths,
    output: str,
    threshold: int = GROWTH_THRESHOLD,
    layout: LinkLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Flag the links that gained at least ``threshold`` new entities in the detection period.

    Writes ``alerts``, and the size of both periods' combined graph to ``graph_size.json``.
    """
    require_path_absent(spark, output)
    pairs = _scan_pairs(spark, baseline, detection, output, layout)
    alerts = growth.growing_links(growth.period_degrees(pairs), threshold)
    saved_alerts, _ = run_together(
        spark,
        lambda: write_table(alerts, f"{output}/alerts"),
        lambda: write_report(
            spark, f"{output}/graph_size.json", link_graph_size(pairs).first().asDict()
        ),
    )
    return saved_alerts


def resolve_entities(
    spark: SparkSession,
    baseline: Paths,
    detection: Paths,
    output: str,
    layout: LinkLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Merge entities that are transitively connected by shared baseline links.

    Writes the text ``entity_map``, and the ``baseline`` and ``detection`` rows with canonical entity ids.
    """
    require_path_absent(spark, output)
    pairs = _scan_pairs(spark, baseline, detection, output, layout)
    entity_map = resolution.resolve_entities(pairs.filter("in_baseline"))

    def write_canonical_links(period: str, logs: Paths) -> None:
        links = entity_links(
            read_link_log(spark, logs, layout, on_malformed="drop"), keep=["log_day"]
        )
        canonicalized = resolution.canonicalize(links, entity_map, pairs).withColumn(
            "entity_id", F.col("canonical_id")
        )
        canonicalized.select(*links.columns).write.parquet(f"{output}/{period}")

    run_together(
        spark,
        partial(write_entity_map, entity_map, f"{output}/entity_map"),
        partial(write_canonical_links, "baseline", baseline),
        partial(write_canonical_links, "detection", detection),
    )
    return resolution.with_group_sizes(entity_map)


def detect_resolved_growth(
    spark: SparkSession,
    baseline: Paths,
    detection: Paths,
    output: str,
    threshold: int = GROWTH_THRESHOLD,
    layout: LinkLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Resolve entities on the baseline, then flag links that gained at least ``threshold`` unrelated entities.

    Writes the text ``entity_map`` and the ``alerts``. An interrupted job reuses a completed map when rerun,
    provided that the logs and their layout are unchanged.
    """
    require_path_absent(spark, f"{output}/alerts")
    ensure_job_manifest(
        spark,
        output,
        {"baseline": baseline, "detection": detection},
        layout=layout.located(spark),
    )
    pairs = _scan_pairs(spark, baseline, detection, output, layout)
    write_once(
        spark,
        f"{output}/entity_map",
        lambda staging_path: write_entity_map(
            resolution.resolve_entities(pairs.filter("in_baseline")), staging_path
        ),
    )
    degrees = growth.period_degrees(
        pairs, read_entity_map(spark, f"{output}/entity_map")
    )
    return load_or_compute(
        spark,
        f"{output}/alerts",
        lambda: growth.growing_links(degrees, threshold, keep=["raw_growth"]),
    )


def detect_with_saved_map(
    spark: SparkSession,
    saved_map: str,
    baseline: Paths,
    detection: Paths,
    output: str,
    threshold: int = GROWTH_THRESHOLD,
    layout: LinkLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Apply a saved entity map and flag links with at least ``threshold`` more entities in detection than in baseline.

    Writes ``alerts``, and the map's malformed lines to ``map_quarantine``.
    """
    require_path_absent(spark, output)
    pairs, entity_map = run_together(
        spark,
        lambda: _scan_pairs(spark, baseline, detection, output, layout),
        lambda: read_map_with_quarantine(spark, saved_map, f"{output}/map_quarantine"),
    )
    alerts = growth.growing_links(
        growth.period_degrees(pairs, entity_map), threshold, compare="detection"
    )
    return write_table(alerts, f"{output}/alerts")


def trace_alerts(
    spark: SparkSession,
    baseline: Paths,
    detection: Paths,
    output: str,
    threshold: int = GROWTH_THRESHOLD,
    layout: LinkLayout = DEFAULT_LAYOUT,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Find the entities reachable from links with growth alerts, with their distance and how they were reached.

    Writes the ``alerts`` and the ``entities`` reachable through links from either period. Fails instead of returning
    partial results if the traversal has not converged after ``max_rounds``.
    """
    require_path_absent(spark, output)
    pairs = _scan_pairs(spark, baseline, detection, output, layout)
    alerts = write_table(
        growth.growing_links(growth.period_degrees(pairs), threshold),
        f"{output}/alerts",
    )
    return write_table(trace_exposure(pairs, alerts, max_rounds), f"{output}/entities")


def export_hub_graph(
    spark: SparkSession,
    logs: Paths,
    output: str,
    threshold: int = HUB_DEGREE,
    layout: LinkLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Export the subgraph of hub entities for plotting, as JSON ``nodes`` and ``links``.

    Returns each node with its adjacency list, ``targets``. The export works even if a list is too large for one row.
    """
    require_path_absent(spark, output)
    nodes, links = resolution.hub_graph(
        _scan_pairs(spark, logs, [], output, layout), threshold
    )
    run_together(
        spark,
        lambda: nodes.orderBy("node_id").write.json(f"{output}/nodes"),
        lambda: links.write.json(f"{output}/links"),
    )
    targets = (
        links.groupBy("source")
        .agg(F.sort_array(F.collect_list("target")))
        .toDF("node_id", "targets")
    )
    nodes_with_targets = nodes.join(targets, "node_id", "left")
    return nodes_with_targets.select(
        *nodes.columns, F.coalesce("targets", F.array()).alias("targets")
    )


def export_link_graph(
    spark: SparkSession, logs: Paths, output: str, layout: LinkLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Export the weighted entity-to-link graph with consecutive ids, as ``vertices`` and JSON ``edges``."""
    require_path_absent(spark, output)
    graph = build_graph(
        _scan_pairs(spark, logs, [], output, layout),
        "dense",
        ENTITY_AND_LINK,
        weight="n_lines",
    )
    run_together(
        spark,
        lambda: graph.vertices.write.parquet(f"{output}/vertices"),
        lambda: graph.edges.select("src", "dst", "weight").write.json(
            f"{output}/edges"
        ),
    )
    return graph.edges.withColumnsRenamed(
        {"src_name": "entity_id", "dst_name": "link_id"}
    )
