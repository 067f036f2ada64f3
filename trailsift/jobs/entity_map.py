"""Incrementally update an entity map from daily or streaming link rows.

In addition to the ``entity_groups`` tables, the state stores one anchor entity for each link seen so far. The anchor
is enough to look up the link's group for later rows, so earlier logs are never reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.jobs.daily import apply_days
from trailsift.jobs.entity_groups import current_entity_map, union_entities
from trailsift.jobs.link_tables import read_daily_links
from trailsift.scaling import lookup, materialize
from trailsift.sources.entity_maps import read_entity_map
from trailsift.sources.sinks import ensure_job_manifest
from trailsift.sources.state import JobState, StateTable
from trailsift.storage import Paths

LINK_ANCHORS = StateTable(
    "link_anchors", "link_id string, anchor string", found_by=("link_id",)
)
SAVED_ENTRIES = StateTable("saved_entries", "entity_id string, canonical_id string")

_LOAD_STEP = "saved-map"


def merge_links(state: JobState, pairs: DataFrame) -> dict[StateTable, DataFrame]:
    """Return the state updates for materialized, distinct ``pairs``: new entities, new links and group merges."""
    link_stats = pairs.groupBy("link_id").agg(
        F.min("entity_id").alias("smallest"), F.count("*").alias("degree")
    )
    anchor = F.coalesce("anchor", "smallest")
    links = state.attach(LINK_ANCHORS, link_stats).select(
        "link_id",
        anchor.alias("anchor"),
        F.col("anchor").isNull().alias("is_new"),
        ((F.col("degree") > 1) | (anchor != F.col("smallest"))).alias("is_shared"),
    )
    links = materialize(links.filter(F.col("is_new") | F.col("is_shared")))
    anchored = lookup(pairs, links.filter("is_shared"), "link_id", "left")
    edges = materialize(
        anchored.select("entity_id", F.coalesce("anchor", "entity_id"))
        .toDF("src", "dst")
        .distinct()
    )
    return union_entities(state, edges) | {LINK_ANCHORS: links.filter("is_new")}


def update_entity_map(
    spark: SparkSession, saved_map: str, log: Paths, state_path: str
) -> DataFrame:
    """Update a saved entity map one day at a time, inserting new entities and merging groups that share a link.

    Returns the map, with a ``change_kind`` of ``inserted``, ``updated`` or ``unchanged`` relative to the saved map.
    """
    ensure_job_manifest(spark, state_path, {"saved_map": saved_map})
    state = JobState(spark, state_path)
    if _LOAD_STEP not in state.steps:
        entries = read_entity_map(spark, saved_map).select("entity_id", "canonical_id")
        state.commit(
            _LOAD_STEP,
            {SAVED_ENTRIES: entries}
            | union_entities(state, entries.toDF("src", "dst")),
        )
    apply_days(
        state,
        read_daily_links(spark, log).distinct(),
        "log_day",
        lambda _, pairs: merge_links(state, pairs),
    )
    saved_id = F.col("saved_id")
    change_kind = F.when(saved_id.isNull(), "inserted").when(
        saved_id == F.col("canonical_id"), "unchanged"
    )
    return (
        current_entity_map(state)
        .join(
            state.read(SAVED_ENTRIES).toDF("entity_id", "saved_id"), "entity_id", "left"
        )
        .select(
            "entity_id",
            "canonical_id",
            change_kind.otherwise("updated").alias("change_kind"),
        )
    )
