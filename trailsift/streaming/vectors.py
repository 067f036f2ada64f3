"""Streaming jobs for session vectors."""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailsift.frames import create_local_df
from trailsift.operators.reconstruction import (
    classify_vectors,
    reconstruction_error,
    filter_invalid_vectors,
    filter_valid_vectors,
)
from trailsift.operators.shards import DEFAULT_SHARDING, ShardingConfig, sharded
from trailsift.operators.training import TrainingConfig, TrainingState, train_epoch
from trailsift.sources.state import JobState, StateTable
from trailsift.sources.tables import SESSION_VECTORS_SCHEMA
from trailsift.sources.vectors import (
    VECTOR_WIDTH,
    decode_training_state,
    encode_training_state,
    load_network,
)
from trailsift.streaming.runner import Changes, read_parquet_stream, start_upserts

VERDICTS_SCHEMA = "vector_id bigint, features array<float>, rmse double, verdict string"

ONLINE_ERRORS = StateTable(
    "errors", "vector_id bigint, batch_no bigint, n_learned bigint, rmse double"
)
UNUSABLE_VECTORS = StateTable("quarantine", f"{SESSION_VECTORS_SCHEMA}, status string")
LEARNER_STATE = StateTable(
    "learner",
    "name string, n_learned bigint, n_shards int, local_steps int, state binary",
    key=("name",),
)


def score_arriving_vectors(
    spark: SparkSession,
    network: str,
    threshold: float,
    inbox: str,
    output: str,
    width: int = VECTOR_WIDTH,
) -> StreamingQuery:
    """Score incoming vectors with a saved autoencoder, appending each verdict exactly once.

    ``output/verdicts`` is partitioned by verdict: ``normal``, ``outlier`` or ``unusable``.
    """
    vectors = read_parquet_stream(spark, inbox, SESSION_VECTORS_SCHEMA).drop("split")
    verdicts = classify_vectors(vectors, load_network(spark, network, width), threshold)
    writer = verdicts.writeStream.partitionBy("verdict").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return writer.start(f"{output}/verdicts", format="parquet")


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read the verdicts that ``score_arriving_vectors`` has committed to ``output``."""
    return spark.read.schema(VERDICTS_SCHEMA).parquet(f"{output}/verdicts")


def load_learner_state(state: JobState) -> tuple[TrainingState, int] | None:
    """Return the training state and training vector count of ``learn_from_arrivals``, or ``None`` before training."""
    row = state.read(LEARNER_STATE).first()
    return row and (decode_training_state(row.state), row.n_learned)


def learn_from_arrivals(
    spark: SparkSession,
    network: str,
    inbox: str,
    output: str,
    rate: float = 0.001,
    batch_size: int = 256,
    width: int = VECTOR_WIDTH,
    sharding: ShardingConfig = DEFAULT_SHARDING,
) -> StreamingQuery:
    """Train a saved autoencoder online, scoring each incoming vector before training on it.

    Every error is therefore a held-out error. A batch's errors and the updated network are committed together. The
    learning rate is lower than for training from scratch, since every intermediate model is used for scoring.
    """
    config = TrainingConfig(rate, 1, batch_size)
    initial_state = TrainingState.starting_from(load_network(spark, network, width))

    def compute_changes(state: JobState, vectors: DataFrame, batch_id: int) -> Changes:
        valid = filter_valid_vectors(vectors, width).drop("split")
        invalid = filter_invalid_vectors(vectors, width)
        if valid.isEmpty():
            return {UNUSABLE_VECTORS: invalid}
        previous_state, n_learned = load_learner_state(state) or (initial_state, 0)
        errors = reconstruction_error(valid, previous_state.network)
        with sharded(valid, width, batch_size, sharding) as shards:
            new_state = replace(
                train_epoch(shards, previous_state, config, seed=batch_id), losses=()
            )
        state_row = (
            "autoencoder",
            n_learned + shards.n_vectors,
            *astuple(sharding),
            encode_training_state(new_state),
        )
        return {
            ONLINE_ERRORS: errors.withColumns(
                {"batch_no": F.lit(batch_id), "n_learned": F.lit(n_learned)}
            ),
            UNUSABLE_VECTORS: invalid,
            LEARNER_STATE: create_local_df(spark, [state_row], LEARNER_STATE.schema),
        }

    return start_upserts(
        read_parquet_stream(spark, inbox, SESSION_VECTORS_SCHEMA),
        output,
        compute_changes,
    )
