"""Jobs that turn raw page views into transitions, session vectors and autoencoder reconstruction errors."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.functions.vectors import to_dense_vector
from trailsift.jobs.training import is_finished, run_and_evaluate
from trailsift.operators import sessions, vectorize
from trailsift.operators.shards import DEFAULT_SHARDING, ShardingConfig
from trailsift.operators.training import DEFAULT_TRAINING_CONFIG, TrainingConfig
from trailsift.scaling import materialize, run_together
from trailsift.sources.sinks import (
    ensure_job_manifest,
    require_path_absent,
    load_or_compute,
    write_once,
    write_table,
)
from trailsift.sources.tables import (
    PAGE_EVENTS_SCHEMA,
    PAGE_TRANSITIONS_SCHEMA,
    read_validated_parquet,
)
from trailsift.storage import Paths

SESSION_ERROR_SCHEMA = (
    "session_key string, n_transitions bigint, rmse double, plain_rmse double"
)


def _quarantine_invalid_events(events: DataFrame, output: str) -> None:
    write_once(
        events.sparkSession,
        f"{output}/quarantine",
        events.filter(~sessions.is_usable_event()).write.parquet,
    )


def _store_transitions(spark: SparkSession, events: Paths, output: str) -> DataFrame:
    page_views = read_validated_parquet(spark, events, PAGE_EVENTS_SCHEMA)
    transitions, _ = run_together(
        spark,
        lambda: load_or_compute(
            spark,
            f"{output}/transitions",
            lambda: sessions.session_transitions(page_views),
        ),
        lambda: _quarantine_invalid_events(page_views, output),
    )
    return transitions


def store_vectors(
    transitions: DataFrame,
    test_start: date,
    output: str,
    measure: str = "mean_lapse",
    dense: bool = False,
    folded_width: int = 0,
) -> DataFrame:
    """Write the ``vocabulary`` and the resulting ``vectors``, partitioned by ``split``. Return the scaled features."""
    spark = transitions.sparkSession
    profiles = materialize(sessions.transition_profiles(transitions, test_start))
    fit, scale = vectorize.fit_vocabulary, vectorize.scale_cells
    if folded_width:
        fit = partial(vectorize.fit_folded_vocabulary, width=folded_width)
        scale = partial(vectorize.scale_folded_cells, width=folded_width)
    vocabulary = load_or_compute(
        spark, f"{output}/vocabulary", lambda: fit(profiles, measure)
    )
    scaled_features = scale(profiles, vocabulary, measure)
    vectors = vectorize.assemble_vectors(scaled_features, vocabulary.count())
    if dense:
        vectors = vectors.withColumn("features", to_dense_vector(F.col("features")))
    write_once(spark, f"{output}/vectors", vectors.write.partitionBy("split").parquet)
    return scaled_features.dropna(subset="cell")


def extract_transitions(spark: SparkSession, events: Paths, output: str) -> DataFrame:
    """Write each session's page ``transitions`` with elapsed times. Incomplete page views go to ``quarantine``."""
    require_path_absent(spark, output)
    return _store_transitions(spark, events, output)


def assemble_sequences(spark: SparkSession, events: Paths, output: str) -> DataFrame:
    """Build daily ``sequences`` from page views for training and scoring. Invalid page views go to ``quarantine``."""
    require_path_absent(spark, output)
    page_views = read_validated_parquet(spark, events, PAGE_EVENTS_SCHEMA)
    sequences = sessions.daily_sequences(page_views)
    saved_sequences, _ = run_together(
        spark,
        lambda: write_table(sequences, f"{output}/sequences", ["batch_day"]),
        lambda: _quarantine_invalid_events(page_views, output),
    )
    return saved_sequences.withColumn("n_tokens", F.size("token").cast("bigint"))


def build_vectors(
    spark: SparkSession,
    transitions: Paths,
    test_start: date,
    output: str,
    measure: str = "mean_lapse",
    dense: bool = False,
    folded_width: int = 0,
) -> DataFrame:
    """Build a ``vocabulary`` and train and test ``vectors`` of the same dimension from saved transitions.

    Sessions that start before ``test_start`` form the training set. ``measure`` is ``mean_lapse`` or ``n_transitions``.
    Vectors are sparse unless ``dense`` is set. Each training transition is a separate feature, unless ``folded_width``
    is set: all transitions are then hashed into that many buckets, and the vocabulary records how many share each one.
    """
    require_path_absent(spark, output)
    saved_transitions = read_validated_parquet(
        spark, transitions, PAGE_TRANSITIONS_SCHEMA
    )
    return store_vectors(
        saved_transitions, test_start, output, measure, dense, folded_width
    )


def detect_odd_sessions(
    spark: SparkSession,
    events: Paths,
    test_start: date,
    output: str,
    settings: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    sharding: ShardingConfig = DEFAULT_SHARDING,
    folded_width: int = 0,
) -> DataFrame:
    """Train an autoencoder on page view sessions before ``test_start`` and score the remaining sessions.

    Transitions, vectors and the training run are saved in order, so an interrupted job resumes from the last completed
    stage. Set ``folded_width`` to use feature hashing if there are too many distinct transitions (see
    ``build_vectors``). Only ``settings`` may change between runs that share an output directory.
    """
    parameters = {
        "test_start": test_start,
        "folded_width": folded_width,
        **asdict(sharding),
    }
    ensure_job_manifest(spark, output, {"events": events}, **parameters)
    if not is_finished(spark, output, settings):
        if not storage.exists(spark, f"{output}/vectors"):
            store_vectors(
                _store_transitions(spark, events, output),
                test_start,
                output,
                folded_width=folded_width,
            )
        n_features = spark.read.parquet(f"{output}/vocabulary").count()
        if n_features == 0:
            raise ValueError(
                f"the vocabulary is empty: no session with a transition starts before {test_start}"
            )
        vectors = spark.read.parquet(f"{output}/vectors")
        train, test = (
            vectors.filter(F.col("split") == split).drop("split")
            for split in ("train", "test")
        )
        run_and_evaluate(
            train, test, n_features, output, [settings], "session_key", sharding
        )
    return spark.read.schema(SESSION_ERROR_SCHEMA).parquet(
        f"{output}/test_errors/run_tag={settings.tag}"
    )
