"""Queries over the raw page views in ``page_events``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailsift.jobs import pages
from trailsift.operators import sessions
from trailsift.operators.sequences import rank_sessions
from trailsift.scaling import scratch_path
from trailsift.sources.tables import load_table, table_path

# Train/test cutoff: sessions starting on or after this date are scored against earlier sessions.
TEST_START = date(2025, 3, 8)

REPORTED_SESSIONS = 20


def _load_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_transitions(load_table(spark, data_dir, "page_events"))


def extract_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each session's page-to-page transitions and their durations."""
    return pages.extract_transitions(
        spark, table_path(data_dir, "page_events"), scratch_path(spark, "transitions")
    )


def page_events_to_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page views into daily session sequences for transition model training and scoring."""
    return pages.assemble_sequences(
        spark, table_path(data_dir, "page_events"), scratch_path(spark, "sequences")
    )


def build_session_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autoencoder's input: per-session vectors of mean transition durations, in long format."""
    staging_dir = scratch_path(spark, "transitions")
    pages.extract_transitions(spark, table_path(data_dir, "page_events"), staging_dir)
    features_df = pages.build_vectors(
        spark, f"{staging_dir}/transitions", TEST_START, scratch_path(spark, "vectors")
    )
    return features_df.select(
        "session_key", "cell", "split", "from_page", "to_page", "cell_value"
    )


def session_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-session transition count vectors in long format, for timing-independent anomaly detection."""
    path = scratch_path(spark, "vectors")
    features_df = pages.store_vectors(
        _load_transitions(spark, data_dir), TEST_START, path, measure="n_transitions"
    )
    return features_df.select(
        "session_key", "cell", "split", "n_transitions", "cell_value"
    )


def page_events_to_session_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test session's reconstruction error using an autoencoder fitted on the training sessions."""
    events_path = table_path(data_dir, "page_events")
    return pages.detect_odd_sessions(
        spark, events_path, TEST_START, scratch_path(spark, "detector")
    )


def least_likely_page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 test sessions whose page sequences are least likely given the training sessions."""
    scores = sessions.score_page_sessions(
        sessions.transition_profiles(_load_transitions(spark, data_dir), TEST_START)
    )
    return rank_sessions(
        scores.select("session_key", "score", "n_pairs"), REPORTED_SESSIONS
    )


def approx_lapse_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles per page transition to distinguish automation and idling from normal use."""
    return sessions.lapse_quantiles(_load_transitions(spark, data_dir))
