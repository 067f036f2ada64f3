"""Access log jobs for period splitting, org community detection and shared-browser alert evaluation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.operators import communities, efficacy, periods
from trailsift.operators.links import combine_periods, typed_links
from trailsift.operators.periods import BASELINE_FILES
from trailsift.operators.propagation import MAX_ROUNDS
from trailsift.scaling import materialize, run_together
from trailsift.sources.access_logs import parse_access_lines, read_access_lines
from trailsift.sources.sinks import require_path_absent, write_report, write_table
from trailsift.sources.tables import ACCESS_LOG_SCHEMA, read_validated_parquet
from trailsift.storage import Paths


def split_access_log(
    spark: SparkSession, log: Paths, output: str, duration: int = BASELINE_FILES
) -> DataFrame:
    """Split an access log into ``baseline`` and ``detection`` tables by file order and return a per-file summary."""
    require_path_absent(spark, output)
    log_df = read_validated_parquet(spark, log, ACCESS_LOG_SCHEMA)
    baseline, detection = periods.split_periods(log_df, duration)
    file_summary, *_ = run_together(
        spark,
        lambda: periods.describe_files(log_df, duration),
        lambda: baseline.write.parquet(f"{output}/baseline"),
        lambda: detection.write.parquet(f"{output}/detection"),
    )
    return file_summary


def export_org_graph(
    spark: SparkSession, log: Paths, output: str, duration: int = BASELINE_FILES
) -> DataFrame:
    """Write the baseline's typed graph of orgs, IPs and browsers as ``vertices`` and ``edges``."""
    require_path_absent(spark, output)
    baseline, _ = periods.split_periods(
        read_validated_parquet(spark, log, ACCESS_LOG_SCHEMA), duration
    )
    vertices, edges = communities.entity_link_graph(typed_links(baseline))
    written_edges, _ = run_together(
        spark,
        lambda: write_table(edges, f"{output}/edges"),
        lambda: vertices.write.parquet(f"{output}/vertices"),
    )
    return written_edges


def find_org_communities(
    spark: SparkSession,
    log: Paths,
    output: str,
    duration: int = BASELINE_FILES,
    settle: bool = False,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Group the baseline's orgs into communities by shared browsers and IPs, and write each org's label.

    Label propagation runs for five rounds, or until convergence if ``settle`` is set. In that case, the job
    fails if the labels have not converged after ``max_rounds``.
    """
    require_path_absent(spark, output)
    baseline, _ = periods.split_periods(
        read_validated_parquet(spark, log, ACCESS_LOG_SCHEMA), duration
    )
    detect_communities = (
        partial(communities.settled_communities, max_rounds=max_rounds)
        if settle
        else communities.entity_communities
    )
    labels = communities.with_community_sizes(detect_communities(typed_links(baseline)))
    return write_table(labels.withColumnRenamed("entity_id", "org_id"), output)


def _scan_sign_ins(
    spark: SparkSession, logs: Paths, output: str, archived: bool
) -> DataFrame:
    """Materialize the distinct sign-ins per raw file and write lines with too few fields to ``quarantine``.

    To scan the logs only once, short lines go through the same aggregation as separate groups with a null org.
    """
    short_line = F.when(F.col("status") == "short", F.col("raw_line")).alias("raw_line")
    parsed_df = parse_access_lines(read_access_lines(spark, logs, archived))
    sign_in_counts = materialize(
        parsed_df.groupBy("file_name", "org_id", "ip", "browser_id", short_line).agg(
            F.count("*").alias("n_lines")
        )
    )
    sign_in_counts.dropna(subset="raw_line").select(
        "file_name", "raw_line", "n_lines"
    ).write.parquet(f"{output}/quarantine")
    return sign_in_counts


def measure_community_drift(
    spark: SparkSession,
    logs: Paths,
    output: str,
    duration: int = BASELINE_FILES,
    archived: bool = False,
) -> DataFrame:
    """Measure the overlap between each org's baseline and detection communities from raw access logs.

    ``logs`` lists the file ``baseline.df`` and globs such as ``baseline/*`` and ``testing/*``. The first ``duration``
    matching files by name are added to the baseline. Writes ``labels`` for both periods, ``drift`` and ``quarantine``.
    """
    require_path_absent(spark, output)
    period_dfs = periods.split_periods(
        _scan_sign_ins(spark, logs, output, archived), duration
    )
    labels = communities.entity_communities(
        combine_periods(*map(typed_links, period_dfs)), by=["in_baseline"]
    )
    labels.withColumnRenamed("entity_id", "org_id").write.parquet(f"{output}/labels")
    drift = communities.community_overlap(labels).withColumnRenamed(
        "entity_id", "org_id"
    )
    return write_table(drift, f"{output}/drift")


def measure_community_efficacy(
    spark: SparkSession,
    logs: Paths,
    output: str,
    duration: int = BASELINE_FILES,
    archived: bool = False,
) -> DataFrame:
    """Report which shared-browser alerts in raw access logs remain when each org community counts as one entity.

    ``logs`` lists the file ``baseline.df`` and directories of daily files. The first ``duration`` daily files by name
    are added to the baseline. Writes ``alerts``, ``alert_counts.json``, ``largest_communities`` and ``quarantine``.
    """
    require_path_absent(spark, output)
    labels, alerts = efficacy.alert_efficacy(
        _scan_sign_ins(spark, logs, output, archived), duration
    )
    written_alerts, *_ = run_together(
        spark,
        lambda: _write_alerts(alerts, output, "n_communities"),
        lambda: efficacy.top_communities(labels).write.json(
            f"{output}/largest_communities"
        ),
    )
    return written_alerts


def measure_component_efficacy(
    spark: SparkSession, log: Paths, output: str, duration: int = BASELINE_FILES
) -> DataFrame:
    """Report which shared-browser alerts remain after merging orgs into connected components by IP and browser.

    Writes ``alerts`` and ``alert_counts.json``.
    """
    require_path_absent(spark, output)
    return _write_alerts(
        efficacy.component_efficacy(
            read_validated_parquet(spark, log, ACCESS_LOG_SCHEMA), duration
        ),
        output,
        "n_groups",
    )


def _write_alerts(alerts: DataFrame, output: str, group_count_col: str) -> DataFrame:
    """Write the alerts sorted by descending org count, plus their three summary counts. Return the sorted alerts."""
    spark = alerts.sparkSession
    alerts = materialize(alerts)
    sorted_alerts = alerts.toDF("browser_id", "n_orgs", group_count_col).orderBy(
        F.desc("n_orgs"), "browser_id"
    )
    run_together(
        spark,
        lambda: sorted_alerts.write.parquet(f"{output}/alerts"),
        lambda: write_report(
            spark,
            f"{output}/alert_counts.json",
            efficacy.efficacy_summary(alerts).first().asDict(),
        ),
    )
    return sorted_alerts
