"""Tests for feature hashing of page transitions, using synthetic sites and sessions."""

import math
import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, run_sql, crash_on_nth_call
from trailsift.jobs import pages, wide_site
from trailsift.operators import training, vectorize
from trailsift.operators.training import TrainingConfig
from trailsift.plans.sequences import wide_site_session_errors

SEQUENCE_SCHEMA = "session_key string, token array<string>"
FAST_SETTINGS = TrainingConfig(0.01, 2, 64)


def reference_feature_index(pair, width):
    return zlib.crc32(" ".join(pair).encode()) % width


def pairs_by_session(rows):
    pairs = defaultdict(set)
    for key, tokens in rows:
        for pair in pairwise(tokens or ()):
            if None not in pair:
                pairs[key].add(pair)
    return pairs


def reference_report(train, test, width):
    """Yield ``(session_key, n_pairs, n_cells, n_lookalikes, plain_rmse)`` for each test session with a token pair."""
    train_sessions = list(pairs_by_session(train).values())
    index_by_pair = {
        pair: reference_feature_index(pair, width)
        for pairs in train_sessions
        for pair in pairs
    }
    session_counts = Counter(
        index
        for pairs in train_sessions
        for index in {index_by_pair[pair] for pair in pairs}
    )
    for key, pairs in pairs_by_session(test).items():
        indices = {reference_feature_index(pair, width) for pair in pairs}
        n_collisions = sum(
            index in indices and pair not in pairs
            for pair, index in index_by_pair.items()
        )
        residuals = [
            (index in indices) - session_counts[index] / len(train_sessions)
            for index in range(width)
        ]
        yield key, len(pairs), len(indices), n_collisions, math.sqrt(
            fmean(residual**2 for residual in residuals)
        )


def test_wide_site_session_errors(spark, data_dir):
    tables = ("training_seqs", "testing_seqs")
    train, test = (
        run_sql(data_dir, f"SELECT session_key, token FROM {name}") for name in tables
    )
    errors = wide_site_session_errors(spark, data_dir)
    assert errors.columns == [
        "session_key",
        "n_pairs",
        "n_cells",
        "n_lookalikes",
        "rmse",
        "plain_rmse",
    ]
    assert_rows(errors.drop("rmse"), reference_report(train, test, 1024))
    rmse, plain_rmse = errors.agg(F.avg("rmse"), F.avg("plain_rmse")).first()
    assert rmse <= 1.5 * plain_rmse


def test_job_writes_vectors_and_pair_counts_and_skips_training_on_rerun(
    spark, tmp_path, monkeypatch
):
    train = [
        ("s", ["a b", "c"]),
        ("s", ["x", "y", None, "z"]),
        ("t", ["a", "b c"]),
        ("t", ["a", "b c"]),
        ("u", None),
    ]
    test = [("v", ["a b", "c", "é"]), ("w", ["lone"])]
    for name, rows in {"train": train, "test": test, "pairless": test[1:]}.items():
        create_df(spark, SEQUENCE_SCHEMA, *rows).write.parquet(f"{tmp_path}/{name}")

    def detect(train_dir="train", output="out"):
        paths = (f"{tmp_path}/{name}" for name in (train_dir, "test", output))
        return wide_site.detect_odd_sequences(
            spark, *paths, width=7, settings=FAST_SETTINGS
        )

    errors = detect()
    assert_rows(errors.drop("rmse"), reference_report(train, test, 7))
    pair_counts = Counter(
        reference_feature_index(pair, 7)
        for pair in [("a b", "c"), ("a", "b c"), ("x", "y")]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/cells"),
        ((index, pair_counts[index]) for index in range(7)),
    )
    widths = spark.read.parquet(f"{tmp_path}/out/vectors/*").select(
        "session_key", "features.size"
    )
    assert_rows(widths, [("s", 7), ("t", 7), ("v", 7)])
    crash_on_nth_call(monkeypatch, training, "train_epoch", 1)
    assert_rows(detect(), errors.collect())
    with pytest.raises(ValueError, match="no training session has a pair"):
        detect("pairless", "other")


def test_feature_hashing_scores_large_site_without_dropping_transitions(
    spark, tmp_path
):
    n_sessions, n_views, width = 1200, 81, 256
    session = F.expr(f"id div {n_views}")
    is_test = F.col("id") >= 1000 * n_views
    timestamp = (
        F.when(is_test, "2025-03-09").otherwise("2025-03-01").cast("timestamp_ntz")
    )
    page = F.pmod(F.xxhash64("id"), F.lit(1000)).cast("string")
    views = spark.range(n_sessions * n_views).select(
        "id", session.cast("string"), page, timestamp, timestamp, F.lit("agent")
    )
    views.toDF(
        "event_id", "session_key", "page", "event_time", "received_at", "agent"
    ).write.parquet(f"{tmp_path}/in")

    def detect(output, **kwargs):
        return pages.detect_odd_sessions(
            spark, f"{tmp_path}/in", date(2025, 3, 8), output, FAST_SETTINGS, **kwargs
        )

    with pytest.raises(ValueError, match="fold the vectors"):
        detect(f"{tmp_path}/refused")
    errors = detect(f"{tmp_path}/out", folded_width=width)
    assert_rows(errors.groupBy("n_transitions").count(), [(n_views - 1, 200)])

    transitions = spark.read.parquet(f"{tmp_path}/out/transitions")
    train_pairs = (
        transitions.filter("day(event_time) = 1")
        .select("from_page", "to_page")
        .distinct()
        .collect()
    )
    pair_counts = spark.read.parquet(f"{tmp_path}/out/vocabulary").select(
        "cell", "n_pairs"
    )
    assert_rows(
        pair_counts,
        Counter(reference_feature_index(pair, width) for pair in train_pairs).items(),
    )


def test_hashed_features_aggregate_collisions_and_include_unseen_transitions(spark):
    profiles = create_df(
        spark,
        "session_key string, split string, from_page string, to_page string, n_transitions bigint, mean_lapse double",
        *[("old", "train", "a b", "c", 3, 2.0), ("old", "train", "a", "b c", 1, 10.0)],
        *[("new", "test", "a", "b c", 1, 1.0), ("new", "test", "x", "y", 2, 0.0)],
    )
    vocabulary = vectorize.fit_folded_vocabulary(profiles, "mean_lapse", 100)
    features = vectorize.scale_folded_cells(profiles, vocabulary, "mean_lapse", 100)
    shared_index = reference_feature_index(("a", "b c"), 100)
    unseen_index = reference_feature_index("xy", 100)
    expected = [
        ("old", shared_index, 1.0),
        ("new", shared_index, 0.25),
        ("new", unseen_index, 1.0),
    ]
    assert_rows(features.select("session_key", "cell", "cell_value"), expected)
