"""Reconstruction-based anomaly detection for sites whose transitions are feature-hashed into fixed-width vectors."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailsift.jobs.training import is_finished, run_and_evaluate
from trailsift.operators import folding
from trailsift.operators.shards import DEFAULT_SHARDING, ShardingConfig
from trailsift.operators.training import DEFAULT_TRAINING_CONFIG, TrainingConfig
from trailsift.scaling import run_together
from trailsift.sources.sequences import read_sequences
from trailsift.sources.sinks import ensure_job_manifest, load_or_compute
from trailsift.storage import Paths

HASHED_WIDTH = 1024

_ERROR_SCHEMA = "session_key string, rmse double, plain_rmse double"


def detect_odd_sequences(
    spark: SparkSession,
    train: Paths,
    test: Paths,
    output: str,
    width: int = HASHED_WIDTH,
    settings: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    sharding: ShardingConfig = DEFAULT_SHARDING,
) -> DataFrame:
    """Hash each session's event pairs into ``width`` buckets, train an autoencoder and score the test sessions.

    Returns one row per test session with at least one pair: ``n_pairs``, ``n_cells``, ``n_lookalikes``, ``rmse`` and
    ``plain_rmse`` (the distance from the mean training vector). In addition to the run's tables, ``output`` contains
    ``vectors`` (by split), ``pairs`` (distinct training pairs), ``cells`` (their count per bucket) and ``collisions``
    (per session). A restarted job reuses completed outputs and rejects a directory created with different sessions
    or a different width.
    """
    splits = {"train": train, "test": test}
    ensure_job_manifest(spark, output, splits, width=width, **asdict(sharding))
    hashed_pairs = {
        split: folding.hash_pairs_to_buckets(read_sequences(spark, paths), width)
        for split, paths in splits.items()
    }

    def materialize_vectors(split: str) -> DataFrame:
        return load_or_compute(
            spark,
            f"{output}/vectors/{split}",
            lambda: folding.build_presence_vectors(hashed_pairs[split], width),
        )

    def materialize_collisions() -> DataFrame:
        train_pairs_df = load_or_compute(
            spark, f"{output}/pairs", hashed_pairs["train"].drop("session_key").distinct
        )
        bucket_counts_df = load_or_compute(
            spark,
            f"{output}/cells",
            lambda: folding.count_pairs_per_bucket(train_pairs_df, width),
        )
        count_collisions = partial(
            folding.session_collisions,
            hashed_pairs["test"],
            train_pairs_df,
            bucket_counts_df,
        )
        return load_or_compute(spark, f"{output}/collisions", count_collisions)

    def materialize_errors() -> DataFrame:
        if not is_finished(spark, output, settings):
            vector_dfs = run_together(
                spark,
                partial(materialize_vectors, "train"),
                partial(materialize_vectors, "test"),
            )
            if vector_dfs[0].isEmpty():
                raise ValueError(
                    "there is no usable training vector: no training session has a pair"
                )
            run_and_evaluate(
                *vector_dfs, width, output, [settings], "session_key", sharding
            )
        return spark.read.schema(_ERROR_SCHEMA).parquet(
            f"{output}/test_errors/run_tag={settings.tag}"
        )

    collisions_df, errors_df = run_together(
        spark, materialize_collisions, materialize_errors
    )
    return collisions_df.join(errors_df, "session_key")
