"""Streaming jobs for access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailsift.operators.communities import LABEL
from trailsift.operators.efficacy import browser_links
from trailsift.scaling import lookup, materialize, run_together
from trailsift.sources.access_logs import ACCESS_FIELDS, parse_access_lines
from trailsift.sources.state import JobState, StateTable
from trailsift.sources.tables import (
    ACCESS_LINES_SCHEMA,
    ACCESS_LOG_SCHEMA,
    read_validated_parquet,
)
from trailsift.streaming.runner import Changes, read_parquet_stream, start_upserts

SIGN_INS = StateTable(
    "sign_ins",
    "first_line_id bigint, file_name string, org_id string, user_id string, ip string, browser_id string, "
    "chad string, n_lines bigint",
    key=("file_name", *ACCESS_FIELDS),
)
MALFORMED_LINES = StateTable("quarantine", ACCESS_LINES_SCHEMA)

_COUNTS_SCHEMA = "browser_id string, n_orgs bigint, n_communities bigint"
BROWSER_ORGS = StateTable(
    "browser_orgs",
    "link_id string, entity_id string",
    found_by=("link_id", "entity_id"),
)
BROWSER_LABELS = StateTable(
    "browser_labels",
    "link_id string, label_name string, label_kind string",
    found_by=("link_id", *LABEL),
)
BROWSER_COUNTS = StateTable("browser_counts", _COUNTS_SCHEMA, key=("browser_id",))
BROWSER_ALERTS = StateTable("alerts", _COUNTS_SCHEMA, key=("browser_id",))


def ingest_sign_ins(spark: SparkSession, inbox: str, output: str) -> StreamingQuery:
    """Ingest access log lines into a deduplicated sign-in table, quarantining each truncated line exactly once."""
    # Each truncated line forms its own group, so a single streaming aggregation feeds both tables.
    short_line = F.when(
        F.col("status") == "short", F.struct("line_id", "raw_line")
    ).alias("short_line")
    aggregated = (
        parse_access_lines(read_parquet_stream(spark, inbox, ACCESS_LINES_SCHEMA))
        .groupBy(*SIGN_INS.key, short_line)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("n_lines"))
    )

    def compute_changes(
        _state: JobState, updates: DataFrame, _batch_id: int
    ) -> Changes:
        updates = materialize(updates, spark)
        malformed = updates.filter(F.col("short_line").isNotNull()).select(
            "file_name", "short_line.*"
        )
        return {
            SIGN_INS: updates.filter(F.col("short_line").isNull()),
            MALFORMED_LINES: malformed,
        }

    return start_upserts(aggregated, output, compute_changes)


def watch_shared_browsers(
    spark: SparkSession, labels: str, inbox: str, output: str
) -> StreamingQuery:
    """Alert on browsers shared by orgs in different communities, using precomputed org labels."""
    org_labels = read_validated_parquet(
        spark, labels, "org_id string, label_name string, label_kind string"
    )
    communities = org_labels.withColumnRenamed("org_id", "entity_id")

    def compute_changes(state: JobState, links: DataFrame, _batch_id: int) -> Changes:
        labeled_links = materialize(
            lookup(links.distinct(), communities, "entity_id", like=links), spark
        )
        new_orgs, new_labels = run_together(
            spark,
            lambda: materialize(state.unseen(BROWSER_ORGS, labeled_links.drop(*LABEL))),
            lambda: materialize(
                state.unseen(BROWSER_LABELS, labeled_links.drop("entity_id").distinct())
            ),
        )
        grouped = new_orgs.unionByName(new_labels, allowMissingColumns=True).groupBy(
            F.col("link_id").alias("browser_id")
        )
        deltas = grouped.agg(
            F.count("entity_id").alias("n_orgs"),
            F.count("label_name").alias("n_communities"),
        )
        counts = materialize(state.accumulated(BROWSER_COUNTS, deltas))
        alerts = counts.filter(F.col("n_communities") > 1)
        return {
            BROWSER_ORGS: new_orgs,
            BROWSER_LABELS: new_labels,
            BROWSER_COUNTS: counts,
            BROWSER_ALERTS: alerts,
        }

    return start_upserts(
        browser_links(read_parquet_stream(spark, inbox, ACCESS_LOG_SCHEMA)),
        output,
        compute_changes,
    )
