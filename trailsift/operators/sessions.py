"""Build per-session transitions and daily sequences from raw page views.

A session's events are its distinct rows with a non-null page and timestamp, ordered by ``event_time``, then
``event_id``. Sessions never time out, so a single bot session can account for an arbitrarily large share of the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.functions.times import seconds_between
from trailsift.operators import sequences
from trailsift.scaling import hot_key_test, materialize, number_rows

# The sort keys for a session's events, followed by the payload.
EVENT_COLUMNS = ("event_time", "event_id", "page")

# Skewed sessions are split into slices of this many events, which are distributed across all tasks.
SLICE_EVENTS = 4096

# percentile_approx accuracy: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def is_usable_event() -> Column:
    """Return a predicate for page views with a non-null session key, page and timestamp."""
    return (
        F.col("session_key").isNotNull()
        & F.col("page").isNotNull()
        & F.col("event_time").isNotNull()
    )


def usable_events(events: DataFrame) -> DataFrame:
    """Select ``session_key`` and ``EVENT_COLUMNS`` from valid page views, without deduplicating redelivered events."""
    return events.filter(is_usable_event()).select("session_key", *EVENT_COLUMNS)


def session_transitions(
    events: DataFrame, session_sizes: DataFrame | None = None
) -> DataFrame:
    """Return one row per pair of consecutive events in a session, with the ``lapse_seconds`` between them.

    Non-skewed sessions need a single shuffle. Events of skewed sessions are numbered and split into slices that overlap
    by one event, so every pair falls within a slice, even if all events have the same timestamp.

    ``session_sizes`` holds ``n_events`` counts by ``session_key``, with any number of rows per key. If given, it is
    used to detect skewed sessions, which avoids a scan of the events. It does not affect the result.
    """
    non_skewed, skewed = _split_skewed_sessions(events, session_sizes)
    pairs = _pair_consecutive_events(non_skewed, ["session_key"])
    if skewed is not None:
        slices = F.sequence(
            _slice_index(F.col("place") - 1), _slice_index(F.col("place"))
        )
        pairs = pairs.union(
            _pair_consecutive_events(
                skewed.withColumn("slice", F.explode(slices)), ["session_key", "slice"]
            )
        )
    # Drop each session's last event, which has no successor, and any event paired with its own duplicate.
    return pairs.filter(F.col("event.event_id") != F.col("next.event_id")).select(
        "event.event_id",
        F.col("next.event_id").alias("next_event_id"),
        "session_key",
        "event.event_time",
        F.col("event.page").alias("from_page"),
        F.col("next.page").alias("to_page"),
        seconds_between(F.col("event.event_time"), F.col("next.event_time")).alias(
            "lapse_seconds"
        ),
    )


def _split_skewed_sessions(
    events: DataFrame, session_sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split valid events into non-skewed and skewed sessions. The latter are deduplicated and numbered in ``place``."""
    valid_events = usable_events(events)
    skew_source, weight_col = (
        (valid_events, None) if session_sizes is None else (session_sizes, "n_events")
    )
    is_skewed = hot_key_test(skew_source, ["session_key"], weight_col)
    if is_skewed is None:
        return valid_events, None
    return valid_events.filter(~is_skewed), number_rows(
        valid_events.filter(is_skewed).distinct(),
        ["session_key", *EVENT_COLUMNS],
        "place",
    )


def _slice_index(row_number: Column) -> Column:
    return F.floor(row_number / SLICE_EVENTS)


def _pair_consecutive_events(events: DataFrame, group: Sequence[str]) -> DataFrame:
    event = F.struct(*EVENT_COLUMNS)
    window = Window.partitionBy(*group).orderBy("event_time", "event_id")
    return events.select(
        "session_key", event.alias("event"), F.lead(event).over(window).alias("next")
    )


def daily_sequences(events: DataFrame) -> DataFrame:
    """Collect the pages of each session and calendar ``batch_day`` into ``token``, in event order.

    All of a day's pages must fit in one row. Skewed sessions are sorted slice by slice, so the task
    that builds the row only concatenates presorted arrays.
    """
    non_skewed, skewed = _split_skewed_sessions(events)
    day = F.to_date("event_time").alias("batch_day")
    pages = F.sort_array(F.collect_list(F.struct(*EVENT_COLUMNS)))["page"].alias(
        "token"
    )
    daily_pages = (
        non_skewed.repartition("session_key")
        .distinct()
        .groupBy("session_key", day)
        .agg(pages)
    )
    if skewed is not None:
        slices = skewed.groupBy(
            "session_key", day, _slice_index(F.col("place")).alias("slice")
        ).agg(pages)
        concatenated = F.flatten(
            F.sort_array(F.collect_list(F.struct("slice", "token")))["token"]
        )
        daily_pages = daily_pages.union(
            slices.groupBy("session_key", "batch_day").agg(concatenated)
        )
    return daily_pages


def transition_profiles(transitions: DataFrame, test_start: date) -> DataFrame:
    """Compute ``n_transitions`` and ``mean_lapse`` per session and distinct transition, with the session's ``split``.

    Sessions that start before ``test_start`` are ``train``, the others ``test``. Each session has at most
    one row per page pair, regardless of its length.
    """
    # Integer microseconds sum exactly in any order, so the means don't depend on partitioning.
    total_microseconds = F.sum(F.rint(F.col("lapse_seconds") * 1e6).cast("bigint"))
    profiles = transitions.groupBy("session_key", "from_page", "to_page").agg(
        F.count("*").alias("n_transitions"),
        (total_microseconds / F.count("*") / 1e6).alias("mean_lapse"),
        F.min(F.to_date("event_time")).alias("first_day"),
    )
    is_train = F.min("first_day").over(Window.partitionBy("session_key")) < test_start
    return profiles.withColumn(
        "split", F.when(is_train, "train").otherwise("test")
    ).drop("first_day")


def score_page_sessions(profiles: DataFrame) -> DataFrame:
    """Fit a model on the train sessions from ``transition_profiles`` and return each test session's likelihood."""
    counts = profiles.select(
        "session_key", "split", "from_page", "to_page", "n_transitions"
    )
    counts = materialize(
        counts.toDF("session_key", "split", *sequences.PAIR, "n_pairs")
    )
    train_counts = (
        counts.filter(F.col("split") == "train")
        .groupBy(*sequences.PAIR)
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )
    model = materialize(sequences.transition_probabilities(train_counts))
    scored = sequences.lookup_transitions(
        counts.filter(F.col("split") == "test"), model
    )
    return sequences.session_likelihood(scored, F.col("n_pairs"))


def lapse_quantiles(transitions: DataFrame) -> DataFrame:
    """Compute ``n_transitions``, ``mean_lapse`` and the approximate ``p05``, ``p50`` and ``p95`` per page pair."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "lapse_seconds", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return transitions.groupBy("from_page", "to_page").agg(
        F.count("*").alias("n_transitions"),
        F.avg("lapse_seconds").alias("mean_lapse"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )
