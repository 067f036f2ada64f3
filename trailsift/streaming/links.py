"""Streaming jobs for link logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailsift.functions.times import truncate_to_hour
from trailsift.jobs.entity_map import merge_links
from trailsift.jobs.link_tables import read_daily_links
from trailsift.operators.growth import GROWTH_THRESHOLD, validate_threshold
from trailsift.operators.links import distinct_links, entity_links, link_degrees
from trailsift.operators.periods import split_at_day
from trailsift.scaling import lookup, materialize, scratch_scope
from trailsift.sources.state import JobState, StateTable
from trailsift.sources.tables import LINK_LOG_SCHEMA
from trailsift.storage import Paths
from trailsift.streaming.runner import Changes, read_parquet_stream, start_upserts

_DEGREES_SCHEMA = "link_id string, baseline_degree bigint, union_degree bigint"
KNOWN_PAIRS = StateTable(
    "pairs", "entity_id string, link_id string", found_by=("entity_id", "link_id")
)
LINK_DEGREES = StateTable("degrees", _DEGREES_SCHEMA, key=("link_id",))
GROWTH_ALERTS = StateTable("alerts", _DEGREES_SCHEMA, key=("link_id",))
GROWTH_NOTICES = StateTable("notices", f"{_DEGREES_SCHEMA}, batch_no bigint")

HOURLY_PAIRS = StateTable(
    "hourly_pairs",
    "hour_start timestamp_ntz, link_id string, entity_id string, n_rows bigint",
    timed_by=("link_id", "hour_start"),
)
SHARED_HOURS = StateTable(
    "shared_hours",
    "hour_start timestamp_ntz, link_id string, n_entities bigint, n_rows bigint",
    key=("hour_start", "link_id"),
)


def watch_link_growth(
    spark: SparkSession,
    history: Paths,
    detection_start: date,
    inbox: str,
    output: str,
    threshold: int = GROWTH_THRESHOLD,
) -> StreamingQuery:
    """Emit one notice when a link reaches ``threshold`` new entities, then keep its degree up to date.

    The baseline is the link log ``history`` before ``detection_start``. It is persisted on the first run.
    """
    validate_threshold(threshold)
    initial_state = JobState(spark, output)
    if not initial_state.steps:
        baseline, _ = split_at_day(read_daily_links(spark, history), detection_start)
        with scratch_scope(spark):
            pairs = materialize(distinct_links(baseline))
            degrees = (
                link_degrees(pairs)
                .select("*", "link_degree")
                .toDF("link_id", "baseline_degree", "union_degree")
            )
            initial_state.commit(
                "baseline", {KNOWN_PAIRS: pairs, LINK_DEGREES: degrees}
            )

    def compute_changes(state: JobState, links: DataFrame, batch_id: int) -> Changes:
        batch_pairs = materialize(distinct_links(links), spark)
        new_pairs = materialize(state.unseen(KNOWN_PAIRS, batch_pairs))
        batch_growth = link_degrees(new_pairs).toDF("link_id", "just_gained")
        deltas = batch_growth.toDF("link_id", "union_degree").withColumn(
            "baseline_degree", F.lit(0)
        )
        degrees = materialize(state.accumulated(LINK_DEGREES, deltas))
        growth = F.col("union_degree") - F.col("baseline_degree")
        alerts = degrees.filter(growth >= threshold).join(batch_growth, "link_id")
        notices = alerts.filter(growth - F.col("just_gained") < threshold).withColumn(
            "batch_no", F.lit(batch_id)
        )
        return {
            KNOWN_PAIRS: new_pairs,
            LINK_DEGREES: degrees,
            GROWTH_ALERTS: alerts,
            GROWTH_NOTICES: notices,
        }

    return start_upserts(
        entity_links(read_parquet_stream(spark, inbox, LINK_LOG_SCHEMA)),
        output,
        compute_changes,
    )


def watch_hourly_sharing(
    spark: SparkSession, inbox: str, output: str, min_entities: int = 2
) -> StreamingQuery:
    """Detect links shared by multiple entities within a clock hour, updating the counts when late data arrives."""

    def compute_changes(state: JobState, links: DataFrame, _batch_id: int) -> Changes:
        grouped = links.groupBy(
            truncate_to_hour(F.col("logged_at")).alias("hour_start"),
            "link_id",
            "entity_id",
        )
        batch_pairs = materialize(grouped.agg(F.count("*").alias("n_rows")), spark)
        same_day_pairs = state.read_days(
            HOURLY_PAIRS, batch_pairs.withColumn("day", F.to_date("hour_start"))
        )
        stored = lookup(
            same_day_pairs,
            batch_pairs.select(*SHARED_HOURS.key).distinct(),
            SHARED_HOURS.key,
            "left_semi",
        )
        hourly_counts = (
            stored.unionByName(batch_pairs)
            .groupBy(*SHARED_HOURS.key)
            .agg(
                F.count_distinct("entity_id").alias("n_entities"),
                F.sum("n_rows").alias("n_rows"),
            )
        )
        return {
            HOURLY_PAIRS: batch_pairs,
            SHARED_HOURS: hourly_counts.filter(F.col("n_entities") >= min_entities),
        }

    timestamped_logs = read_parquet_stream(spark, inbox, LINK_LOG_SCHEMA).dropna(
        subset="logged_at"
    )
    return start_upserts(
        entity_links(timestamped_logs, keep=["logged_at"]), output, compute_changes
    )


def track_entity_map(spark: SparkSession, inbox: str, output: str) -> StreamingQuery:
    """Resolve entities incrementally. After each batch, ``entity_groups.current_entity_map`` returns a complete map."""

    def compute_changes(state: JobState, links: DataFrame, _batch_id: int) -> Changes:
        return merge_links(state, materialize(distinct_links(links), spark))

    return start_upserts(
        entity_links(read_parquet_stream(spark, inbox, LINK_LOG_SCHEMA)),
        output,
        compute_changes,
    )
