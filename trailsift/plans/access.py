"""Queries over ``access_log`` and ``access_lines``: org communities and shared-browser alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailsift.jobs import access, ingest
from trailsift.operators import communities, efficacy, growth, risk
from trailsift.operators.links import typed_links
from trailsift.operators.periods import split_periods
from trailsift.plans.sequences import session_scores
from trailsift.scaling import lookup, run_together, scratch_path
from trailsift.sources.access_logs import ACCESS_FIELDS
from trailsift.sources.archive import restore_access_files
from trailsift.sources.tables import load_table, table_path


def _log_files(spark: SparkSession, data_dir: str) -> list[str]:
    return restore_access_files(
        load_table(spark, data_dir, "access_lines"), scratch_path(spark, "logs")
    )


def _load_periods(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_periods(load_table(spark, data_dir, "access_log"))


def _labels_and_detection(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    baseline, detection = _load_periods(spark, data_dir)
    return communities.entity_communities(typed_links(baseline)), detection


def ingest_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every access log line with its five parsed fields and its load status."""
    return ingest.ingest_access_logs(
        spark, _log_files(spark, data_dir), scratch_path(spark, "access"), archived=True
    )


def community_alert_efficacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find browsers shared by multiple orgs in the raw logs, and count the communities those orgs belong to."""
    log_files = _log_files(spark, data_dir)
    return access.measure_community_efficacy(
        spark, log_files, scratch_path(spark, "efficacy"), archived=True
    )


def community_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure from raw logs how much of each org's baseline community persists, to decide when to recompute them."""
    log_files = _log_files(spark, data_dir)
    return access.measure_community_drift(
        spark, log_files, scratch_path(spark, "drift"), archived=True
    )


def split_access_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log file's period, and the rows and orgs that it adds."""
    return access.split_access_log(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "periods")
    )


def browser_and_ip_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the browsers and IP addresses that gained at least three new orgs."""
    return growth.degree_growth(*map(typed_links, _load_periods(spark, data_dir)))


def org_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each org's least likely test session and the browsers it shares with other orgs."""
    browsers = efficacy.browser_links(load_table(spark, data_dir, "access_log"))
    findings = run_together(
        spark,
        lambda: session_scores(spark, data_dir),
        lambda: risk.find_shared_link_usage(browsers),
    )
    return risk.org_overview(*findings)


def org_link_multigraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the typed graph of orgs, IPs and browsers used for community detection."""
    return access.export_org_graph(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "graph")
    )


def org_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each baseline org's community after five rounds of label propagation."""
    return access.find_org_communities(
        spark, table_path(data_dir, "access_log"), scratch_path(spark, "labels")
    )


def settled_org_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each baseline org's community at convergence. Orgs that would swap labels indefinitely share one label."""
    log_path = table_path(data_dir, "access_log")
    return access.find_org_communities(
        spark, log_path, scratch_path(spark, "labels"), settle=True
    )


def label_changes_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that change or oscillate in each round, to check whether five rounds are enough."""
    baseline, _ = _load_periods(spark, data_dir)
    return communities.label_changes(typed_links(baseline))


def largest_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 communities with the most orgs, to check that unrelated orgs have not been merged."""
    labels, _ = _labels_and_detection(spark, data_dir)
    return efficacy.top_communities(labels).withColumnRenamed(
        "community_size", "n_orgs"
    )


def label_detection_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct detection-period sign-in with its org's community. Unknown orgs get singleton communities."""
    labels, detection = _labels_and_detection(spark, data_dir)
    sign_ins = (
        detection.filter(detection.org_id != "")
        .select(*ACCESS_FIELDS)
        .withColumnRenamed("org_id", "entity_id")
    )
    return efficacy.label_activity(
        sign_ins, labels, keep_unknown=True
    ).withColumnRenamed("entity_id", "org_id")


def browser_org_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank detection-period browsers by the number of known orgs that used them (the alerts before grouping)."""
    baseline, detection = _load_periods(spark, data_dir)
    known_orgs = typed_links(baseline).select("entity_id").distinct()
    browsers = efficacy.browser_links(detection)
    fanout = efficacy.entity_fanout(
        lookup(browsers.distinct(), known_orgs, "entity_id", "left_semi", like=browsers)
    )
    return efficacy.rank_alerts(fanout, "fanout").toDF(
        "browser_id", "n_orgs", "org_list", "fanout_rank"
    )


def browser_community_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank detection-period browsers by the number of communities that used them (the alerts after grouping)."""
    labels, detection = _labels_and_detection(spark, data_dir)
    fanout = efficacy.community_fanout(
        efficacy.label_activity(efficacy.browser_links(detection), labels)
    )
    return efficacy.rank_alerts(fanout, "fanout").toDF(
        "browser_id", "n_communities", "label_list", "fanout_rank"
    )


def efficacy_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shared-browser alerts before and after grouping, for baselines of 1, 3, 5, 7 and 9 files."""
    return efficacy.efficacy_by_duration(load_table(spark, data_dir, "access_log"))


def component_alert_efficacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared-browser alerts with orgs grouped by connected component, the coarsest possible grouping."""
    log_path = table_path(data_dir, "access_log")
    return access.measure_component_efficacy(
        spark, log_path, scratch_path(spark, "efficacy")
    )
