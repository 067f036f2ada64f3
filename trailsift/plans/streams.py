"""Queries that replay a table through a streaming job in micro-batches and return the job's final table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailsift.jobs.access import find_org_communities
from trailsift.jobs.entity_groups import current_entity_map
from trailsift.operators.periods import split_at_day, split_periods
from trailsift.plans.raw_links import DETECTION_START
from trailsift.plans.sequences import stored_model
from trailsift.plans.vectors import OUTLIER_RMSE
from trailsift.scaling import scratch_path
from trailsift.sources.state import JobState
from trailsift.sources.tables import load_table, table_path
from trailsift.streaming import access, links, sessions, vectors
from trailsift.streaming.replay import replay


def _run_replay(
    df: DataFrame,
    arrival_order: Column,
    job: Callable[..., StreamingQuery],
    *settings: object,
) -> JobState:
    """Replay ``df`` through ``job(spark, *settings, inbox, output)`` and return the final job state."""
    spark = df.sparkSession
    output_path = scratch_path(spark, "stream")
    replay(df, arrival_order, partial(job, spark, *settings, output=output_path))
    return JobState(spark, output_path)


def _synthetic_arrival_order(df: DataFrame) -> Column:
    """Return a hash-based arrival order for data without an arrival column."""
    return F.hash(*df.columns)


def stream_access_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest access log lines as a stream and return the deduplicated sign-ins of each file."""
    lines = load_table(spark, data_dir, "access_lines")
    return _run_replay(lines, F.col("line_id"), access.ingest_sign_ins).read(
        access.SIGN_INS
    )


def stream_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each session's page transitions, handling late, duplicate and out-of-order page views."""
    events = load_table(spark, data_dir, "page_events")
    state = _run_replay(
        events, F.unix_date(F.to_date("received_at")), sessions.track_page_transitions
    )
    return state.read(sessions.TRANSITIONS).drop("event_time")


def stream_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test sessions, updating a session's score whenever more of its data arrives."""
    test_df = load_table(spark, data_dir, "testing_seqs")
    model = stored_model(spark, data_dir)
    return _run_replay(
        test_df, F.unix_date("batch_day"), sessions.score_arriving_sessions, model
    ).read(sessions.SCORES)


def stream_link_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detection period and alert on links that gain at least three new entities."""
    _, detection_df = split_at_day(
        load_table(spark, data_dir, "link_log"), DETECTION_START
    )
    history_path = table_path(data_dir, "link_log")
    state = _run_replay(
        detection_df,
        _synthetic_arrival_order(detection_df),
        links.watch_link_growth,
        history_path,
        DETECTION_START,
    )
    return state.read(links.GROWTH_ALERTS)


def stream_hourly_shared_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links used by multiple entities within the same hour, including arbitrarily late data."""
    link_log = load_table(spark, data_dir, "link_log")
    return _run_replay(
        link_log, F.unix_date("log_day"), links.watch_hourly_sharing
    ).read(links.SHARED_HOURS)


def stream_entity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each entity to its canonical ID, merging groups as incoming link rows connect them."""
    link_log = load_table(spark, data_dir, "link_log")
    return current_entity_map(
        _run_replay(link_log, F.unix_date("log_day"), links.track_entity_map)
    )


def stream_shared_browser_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detection period and alert on browsers shared by orgs from different baseline communities."""
    labels_path = scratch_path(spark, "labels")
    find_org_communities(spark, table_path(data_dir, "access_log"), labels_path)
    _, detection_df = split_periods(load_table(spark, data_dir, "access_log"))
    return _run_replay(
        detection_df,
        _synthetic_arrival_order(detection_df),
        access.watch_shared_browsers,
        labels_path,
    ).read(access.BROWSER_ALERTS)


def stream_vector_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming vector's reconstruction error and verdict, using the stored autoencoder."""
    vectors_df = load_table(spark, data_dir, "session_vectors")
    network_path = table_path(data_dir, "autoencoder_weights")
    state = _run_replay(
        vectors_df,
        F.col("vector_id"),
        vectors.score_arriving_vectors,
        network_path,
        OUTLIER_RMSE,
    )
    return vectors.read_verdicts(spark, state.path).drop("features")


def stream_autoencoder_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the autoencoder online and return each valid vector's reconstruction error at arrival time.

    ``batch_no`` is the vector's micro-batch, and ``n_learned`` is the number of vectors trained on before it.
    """
    vectors_df = load_table(spark, data_dir, "session_vectors")
    network_path = table_path(data_dir, "autoencoder_weights")
    return _run_replay(
        vectors_df, F.col("vector_id"), vectors.learn_from_arrivals, network_path
    ).read(vectors.ONLINE_ERRORS)
