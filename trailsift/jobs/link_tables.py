"""Jobs that read parsed link tables with ``link_id``, ``entity_id`` and ``log_day`` columns."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.jobs.daily import get_applied_days, apply_days
from trailsift.operators import sketches
from trailsift.operators.critical_links import find_critical_links
from trailsift.operators.forest import merge_evidence
from trailsift.operators.graph import (
    ENTITY_AND_LINK,
    HUB_DEGREE,
    Graph,
    build_graph,
    degree_subgraph,
    graph_size,
    node_link_tables,
    require_distinct_ids,
    triplets,
)
from trailsift.operators.growth import GROWTH_THRESHOLD, validate_threshold
from trailsift.operators.links import entity_links, link_degrees
from trailsift.operators.paths import MAX_ROUNDS
from trailsift.operators.periods import split_at_day
from trailsift.operators.resolution import canonicalize
from trailsift.scaling import materialize, run_together
from trailsift.sources.entity_maps import read_entity_map
from trailsift.sources.sinks import (
    replace_partitions,
    require_path_absent,
    write_report,
    write_table,
)
from trailsift.sources.state import JobState, StateTable
from trailsift.sources.tables import read_validated_parquet
from trailsift.storage import Paths

SEEN_PAIRS = StateTable(
    "seen_pairs", "link_id string, entity_id string", found_by=("link_id", "entity_id")
)
LINK_DEGREES = StateTable(
    "link_degrees", "link_id string, link_degree bigint", key=("link_id",)
)
DAILY_ALERT_SCHEMA = (
    "log_day date, link_id string, prior_degree bigint, new_entities bigint"
)
ENTITY_SKETCH_SCHEMA = "link_id string, sketch binary, log_day date"
PAIR_FILTER_SCHEMA = "block bigint, words array<bigint>, n_blocks bigint"


def read_daily_links(spark: SparkSession, log: Paths) -> DataFrame:
    """Read a Parquet link log as a link table, keeping ``log_day``."""
    return entity_links(
        read_validated_parquet(
            spark, log, "link_id string, entity_id string, log_day date"
        ),
        keep=["log_day"],
    )


def build_hashed_graphs(
    spark: SparkSession, log: Paths, detection_start: date, output: str
) -> DataFrame:
    """Build a separate weighted link graph per period, with hashed vertex ids that are stable across graphs and runs.

    Writes ``vertices`` and ``edges`` under ``baseline`` and ``detection``. Fails before writing on an id collision.
    """
    require_path_absent(spark, output)
    periods = split_at_day(read_daily_links(spark, log), detection_start)
    graphs = run_together(
        spark,
        *(partial(build_graph, links, "hash", ENTITY_AND_LINK) for links in periods),
    )
    require_distinct_ids(*(graph.vertices for graph in graphs))

    def write_graph(period: str, graph: Graph) -> DataFrame:
        graph.vertices.write.parquet(f"{output}/{period}/vertices")
        return write_table(graph.edges, f"{output}/{period}/edges").select(
            F.lit(period).alias("period_name"), "*"
        )

    baseline, detection = run_together(
        spark,
        partial(write_graph, "baseline", graphs[0]),
        partial(write_graph, "detection", graphs[1]),
    )
    return baseline.union(detection).withColumnsRenamed(
        {"src_name": "entity_id", "dst_name": "link_id"}
    )


def export_graph_core(
    spark: SparkSession,
    log: Paths,
    detection_start: date,
    output: str,
    threshold: int = HUB_DEGREE,
) -> DataFrame:
    """Export baseline entities and links with degree above ``threshold`` for plotting, and return these nodes.

    Writes JSON ``nodes``, the weighted ``links`` between them with both endpoint names, and ``graph_size.json``.
    """
    require_path_absent(spark, output)
    baseline, _ = split_at_day(read_daily_links(spark, log), detection_start)
    subgraph = degree_subgraph(
        build_graph(baseline, "hash", ENTITY_AND_LINK), threshold, direction="both"
    )
    require_distinct_ids(subgraph.vertices)
    nodes, links = node_link_tables(subgraph)
    output_graph = Graph(
        nodes.select(F.col("node_id").alias("id"), "name"),
        links.toDF("src", "dst", "weight"),
    )
    run_together(
        spark,
        lambda: nodes.orderBy("node_id").write.json(f"{output}/nodes"),
        lambda: triplets(output_graph)
        .toDF(*links.columns, "entity_id", "link_id")
        .write.json(f"{output}/links"),
        lambda: write_report(
            spark,
            f"{output}/graph_size.json",
            graph_size(output_graph).first().asDict(),
        ),
    )
    return nodes


def explain_merges(
    spark: SparkSession, log: Paths, detection_start: date, output: str
) -> DataFrame:
    """Write the baseline observations that best explain each entity group, at most two per member."""
    require_path_absent(spark, output)
    baseline, _ = split_at_day(read_daily_links(spark, log), detection_start)
    return write_table(merge_evidence(baseline), output)


def audit_merges(
    spark: SparkSession,
    log: Paths,
    detection_start: date,
    output: str,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Write for review each baseline link whose removal would split a group, with the number of dependent entities.

    Fails instead of returning partial results if the computation has not converged after ``max_rounds``.
    """
    require_path_absent(spark, output)
    baseline, _ = split_at_day(read_daily_links(spark, log), detection_start)
    return write_table(find_critical_links(baseline, max_rounds), output)


def rewrite_link_log(
    spark: SparkSession, saved_map: str, log: Paths, output: str
) -> DataFrame:
    """Rewrite a link log with each entity's canonical id from a saved map, partitioned by ``log_day``."""
    require_path_absent(spark, output)
    canonicalized = canonicalize(
        read_daily_links(spark, log), read_entity_map(spark, saved_map)
    )
    columns = ("link_id", "entity_id", "canonical_id", "is_mapped", "log_day")
    return write_table(canonicalized.select(*columns), output, partition_by=["log_day"])


def detect_daily_growth(
    spark: SparkSession, log: Paths, output: str, threshold: int = GROWTH_THRESHOLD
) -> DataFrame:
    """Run the growth detector on each new day against all earlier days. The first day only initializes the state.

    Stores seen pairs and cumulative degrees in ``history``, and writes ``alerts`` partitioned by ``log_day``.
    """
    validate_threshold(threshold)
    state = JobState(spark, f"{output}/history")
    alerts_path = f"{output}/alerts"
    storage.make_folder(spark, alerts_path)

    def process_day(day: date, pairs: DataFrame) -> dict[StateTable, DataFrame]:
        applied_days = list(get_applied_days(state))
        if not applied_days:
            return {SEEN_PAIRS: pairs, LINK_DEGREES: link_degrees(pairs)}
        if day < applied_days[-1]:
            raise ValueError(
                f"{day} comes too late: the history already holds {applied_days[-1]}"
            )
        new_pairs = materialize(state.unseen(SEEN_PAIRS, pairs))
        degree_deltas = link_degrees(new_pairs)
        degrees = materialize(state.accumulated(LINK_DEGREES, degree_deltas))
        flagged = degree_deltas.toDF("link_id", "new_entities").filter(
            F.col("new_entities") >= threshold
        )
        prior_degree = (F.col("link_degree") - F.col("new_entities")).alias(
            "prior_degree"
        )
        alerts = flagged.join(degrees, "link_id").select(
            *flagged.columns, prior_degree, F.lit(day).alias("log_day")
        )
        replace_partitions(alerts, alerts_path, "log_day", [day])
        return {SEEN_PAIRS: new_pairs, LINK_DEGREES: degrees}

    apply_days(state, read_daily_links(spark, log).distinct(), "log_day", process_day)
    alerts = spark.read.schema(DAILY_ALERT_SCHEMA).parquet(alerts_path)
    return alerts.select("log_day", "link_id", "prior_degree", "new_entities")


def sketch_link_days(spark: SparkSession, log: Paths, summaries: str) -> DataFrame:
    """Write one entity cardinality sketch per link and day. Reprocessing a day overwrites its partition."""
    replace_partitions(
        sketches.daily_entity_sketches(read_daily_links(spark, log)),
        summaries,
        "log_day",
    )
    return spark.read.schema(ENTITY_SKETCH_SCHEMA).parquet(summaries)


def estimate_link_fanout(
    spark: SparkSession, summaries: str, detection_start: date
) -> DataFrame:
    """Estimate distinct entities per link, before ``detection_start`` and overall, using only the daily sketches."""
    period_filters = {
        "baseline_estimate": F.col("log_day") < detection_start,
        "union_estimate": F.lit(True),
    }
    return sketches.estimate_fanout(
        spark.read.schema(ENTITY_SKETCH_SCHEMA).parquet(summaries), period_filters
    )


def summarize_baseline(
    spark: SparkSession, log: Paths, detection_start: date, summary: str
) -> DataFrame:
    """Write a Bloom filter of the pairs seen before ``detection_start``, using a few bytes per pair."""
    require_path_absent(spark, summary)
    baseline, _ = split_at_day(read_daily_links(spark, log), detection_start)
    return write_table(sketches.build_pair_bloom_filter(baseline), summary)


def screen_growth(
    spark: SparkSession,
    summary: str,
    log: Paths,
    detection_start: date,
    threshold: int = GROWTH_THRESHOLD,
) -> DataFrame:
    """Screen for growth from ``detection_start`` onward against a saved Bloom filter, with no false-positive alerts."""
    _, detection = split_at_day(read_daily_links(spark, log), detection_start)
    return sketches.screen_growth(
        detection, read_validated_parquet(spark, summary, PAIR_FILTER_SCHEMA), threshold
    )
