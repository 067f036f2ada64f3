"""Streaming jobs for page views and session sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailsift.functions.tokens import geometric_mean
from trailsift.operators.sequences import score_sequences
from trailsift.operators.sessions import (
    EVENT_COLUMNS,
    is_usable_event,
    session_transitions,
    usable_events,
)
from trailsift.scaling import lookup, materialize
from trailsift.sources.sequences import load_transitions
from trailsift.sources.state import JobState, StateTable
from trailsift.sources.tables import (
    DAILY_SEQUENCES_SCHEMA,
    PAGE_EVENTS_SCHEMA,
    PAGE_TRANSITIONS_SCHEMA,
)
from trailsift.streaming.runner import Changes, read_parquet_stream, start_upserts

SCORES = StateTable(
    "scores", "session_key string, n_pairs bigint, score double", key=("session_key",)
)

_EVENT_SCHEMA = "event_time timestamp_ntz, event_id bigint, page string"
EVENTS = StateTable(
    "events",
    f"session_key string, {_EVENT_SCHEMA}",
    timed_by=("session_key", "event_time"),
)
SESSION_INDEX = StateTable(
    "session_index",
    f"session_key string, last_event struct<{_EVENT_SCHEMA}>, days array<date>",
    key=("session_key",),
)
TRANSITIONS = StateTable("transitions", PAGE_TRANSITIONS_SCHEMA, key=("event_id",))
INCOMPLETE_EVENTS = StateTable("quarantine", PAGE_EVENTS_SCHEMA)


def score_arriving_sessions(
    spark: SparkSession, model: str, inbox: str, output: str
) -> StreamingQuery:
    """Score incoming sessions against a saved model, updating a score when its session continues.

    Each micro-batch is scored as a static DataFrame, so skewed pairs are detected and spread across partitions
    even if they are not in the model.
    """
    transitions = load_transitions(spark, model)

    def merge_scores(column: str) -> Column:
        return geometric_mean(
            F.sum(F.col("n_pairs") * F.log2(column)), F.sum("n_pairs")
        )

    def compute_changes(
        state: JobState, sessions: DataFrame, _batch_id: int
    ) -> Changes:
        scores = materialize(
            score_sequences(sessions, transitions).drop("n_unseen"), spark
        )
        return {SCORES: state.accumulated(SCORES, scores, score=merge_scores)}

    return start_upserts(
        read_parquet_stream(spark, inbox, DAILY_SEQUENCES_SCHEMA).drop("batch_day"),
        output,
        compute_changes,
    )


def track_page_transitions(
    spark: SparkSession, inbox: str, output: str
) -> StreamingQuery:
    """Maintain each session's page transitions, handling late, duplicate and out-of-order page views.

    A transition is keyed by its earlier event, so a new event between its endpoints updates it and inserts another.
    """

    def merge_days(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(column)))

    def compute_changes(state: JobState, events: DataFrame, _batch_id: int) -> Changes:
        batch_events = state.stage(EVENTS, usable_events(events).distinct())
        spans = materialize(_spans(batch_events))
        deltas = spans.groupBy("session_key").agg(
            F.max("end").alias("last_event"), F.collect_list("day").alias("days")
        )
        if state.steps:
            session_index = materialize(
                state.read(SESSION_INDEX, spans.select("session_key"))
            )
            transitions = _recompute_transitions(
                state, batch_events, spans, session_index
            )
        else:
            session_index = None
            transitions = session_transitions(batch_events, spans)
        return {
            EVENTS: batch_events,
            SESSION_INDEX: state.accumulated(
                SESSION_INDEX, deltas, session_index, last_event=F.max, days=merge_days
            ),
            TRANSITIONS: transitions,
            INCOMPLETE_EVENTS: events.filter(~is_usable_event()),
        }

    return start_upserts(
        read_parquet_stream(spark, inbox, PAGE_EVENTS_SCHEMA), output, compute_changes
    )


def _spans(events: DataFrame) -> DataFrame:
    """Aggregate events into one span per session and ``day``, with ``start`` time, ``end`` event and ``n_events``."""
    return events.groupBy("session_key", F.to_date("event_time").alias("day")).agg(
        F.min("event_time").alias("start"),
        F.max(F.struct(*EVENT_COLUMNS)).alias("end"),
        F.count("*").alias("n_events"),
    )


def _recompute_transitions(
    state: JobState, events: DataFrame, spans: DataFrame, session_index: DataFrame
) -> DataFrame:
    """Recompute the transitions into, within and out of each span, using the index rows for the affected sessions."""
    adjacent_events = materialize(_read_adjacent_events(state, spans, session_index))
    event_counts = spans.select("session_key", "n_events").union(
        adjacent_events.select("session_key", F.lit(1))
    )
    transitions = session_transitions(
        events.unionByName(adjacent_events.drop("only_follows")), event_counts
    )
    # If an event only follows a span, its successor was not read, so leave its stored transition unchanged.
    return transitions.join(
        adjacent_events.filter("only_follows"), "event_id", "left_anti"
    )


def _read_adjacent_events(
    state: JobState, spans: DataFrame, session_index: DataFrame
) -> DataFrame:
    """Read the stored events within each span and the nearest event on either side.

    ``only_follows`` flags events that were selected only as the successor of a span.

    A span later than all stored events needs only the session's last event. Any other span needs its own day and the
    session's previous and next active days from the index, so it reads at most three days of one session regardless
    of how late it is.
    """
    indexed_spans = materialize(spans.join(session_index, "session_key"))
    is_late = F.col("start") <= F.col("last_event.event_time")
    day = F.col("day")
    last_events = indexed_spans.filter(~is_late).select(
        "session_key", "last_event.*", F.lit(False).alias("follows")
    )
    earlier_days = F.filter("days", lambda d: d < day)
    later_days = F.filter("days", lambda d: d > day)
    day_to_read = F.explode(
        F.array_intersect(
            F.array(F.array_max(earlier_days), day, F.array_min(later_days)), "days"
        )
    )
    late_span_days = indexed_spans.filter(is_late).select(
        "session_key", "start", "end", day_to_read.alias("day")
    )

    stored_events = state.read_days(EVENTS, late_span_days).withColumn(
        "day", F.to_date("event_time")
    )
    is_after_span = F.col("event_time") > F.col("end.event_time")
    event = F.struct(*EVENT_COLUMNS)
    in_span_event_id = F.when(
        (F.col("event_time") >= F.col("start")) & ~is_after_span, F.col("event_id")
    )
    adjacent_events = (
        lookup(stored_events, late_span_days, ["session_key", "day"])
        .withColumn("follows", is_after_span)
        .groupBy("session_key", "start", "follows", in_span_event_id)
        .agg(
            F.when(F.col("follows"), F.min(event))
            .otherwise(F.max(event))
            .alias("event")
        )
        .select("session_key", "event.*", "follows")
    )
    by_event = last_events.unionByName(adjacent_events).groupBy(
        "session_key", *EVENT_COLUMNS
    )
    return by_event.agg(F.bool_and("follows").alias("only_follows"))
