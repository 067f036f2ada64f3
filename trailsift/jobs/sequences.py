"""Train the transition model, update it incrementally and use it to score sessions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.jobs.daily import apply_days
from trailsift.operators import evidence, sequences
from trailsift.operators.sequences import PAIR, UNSEEN_PROBABILITY
from trailsift.sources.sequences import (
    MODEL_FILES,
    SCORE_FILES,
    load_transitions,
    read_sequences,
    save_transitions,
    write_ranked_scores,
)
from trailsift.sources.sinks import require_path_absent, write_table
from trailsift.sources.state import JobState, StateTable
from trailsift.sources.tables import DAILY_SEQUENCES_SCHEMA, read_validated_parquet
from trailsift.storage import Paths

PAIR_COUNTS = StateTable(
    "pair_counts",
    "unigram string, next_token string, n_pairs bigint, first_day date, last_day date",
    key=PAIR,
)


def train_model(
    spark: SparkSession,
    sessions: Paths,
    model: str,
    key: str = "session_key",
    files: int = MODEL_FILES,
) -> DataFrame:
    """Fit event transition probabilities and save them as a new model."""
    require_path_absent(spark, model)
    save_transitions(
        sequences.fit_transitions(read_sequences(spark, sessions, key)), model, files
    )
    return load_transitions(spark, model)


def train_owner_models(spark: SparkSession, sessions: Paths, output: str) -> DataFrame:
    """Fit one transition model per session owner and write all models to a single table."""
    require_path_absent(spark, output)
    return write_table(
        sequences.fit_owner_transitions(read_sequences(spark, sessions)).drop("bigram"),
        output,
    )


def merge_training_days(
    spark: SparkSession, sessions: Paths, state_path: str
) -> DataFrame:
    """Merge each new day's bigram counts into a saved model without rereading earlier days."""
    state = JobState(spark, state_path)

    def process_day(day: date, counts: DataFrame) -> dict[StateTable, DataFrame]:
        daily_counts = counts.withColumns(
            {"first_day": F.lit(day), "last_day": F.lit(day)}
        )
        return {
            PAIR_COUNTS: state.accumulated(
                PAIR_COUNTS, daily_counts, first_day=F.min, last_day=F.max
            )
        }

    bigrams = sequences.bigrams(
        read_validated_parquet(spark, sessions, DAILY_SEQUENCES_SCHEMA).select(
            "batch_day", "token"
        )
    )
    apply_days(
        state, sequences.bigram_counts(bigrams, ["batch_day"]), "batch_day", process_day
    )
    model = sequences.transition_probabilities(state.read(PAIR_COUNTS))
    return model.select(*PAIR, "n_pairs", "cp", "first_day", "last_day")


def score_sessions(
    spark: SparkSession,
    model: str,
    sessions: Paths,
    output: str,
    key: str = "session_key",
    floor: float = UNSEEN_PROBABILITY,
    files: int = SCORE_FILES,
) -> DataFrame:
    """Score sessions against a saved model and write the scores as text, most anomalous first."""
    require_path_absent(spark, output)
    scores = sequences.score_sequences(
        read_sequences(spark, sessions, key), load_transitions(spark, model), floor
    )
    ranked_scores = sequences.rank_sessions(scores.select("session_key", "score"))
    write_ranked_scores(ranked_scores, output, files)
    return ranked_scores


def list_pair_probabilities(
    spark: SparkSession, model: str, sessions: Paths, output: str
) -> DataFrame:
    """Write each session's transitions with their probabilities under a saved model."""
    bigrams = sequences.bigrams(read_sequences(spark, sessions))
    return write_table(
        sequences.lookup_transitions(bigrams, load_transitions(spark, model)), output
    )


def explain_scores(
    spark: SparkSession, model: str, sessions: Paths, output: str
) -> DataFrame:
    """Write each session's score with its events and their probabilities, sorted by ascending score."""
    require_path_absent(spark, output)
    explanations = evidence.score_evidence(
        read_sequences(spark, sessions), load_transitions(spark, model)
    )
    return write_table(explanations, output)


def explain_scores_by_owner(
    spark: SparkSession, model: str, sessions: Paths, output: str
) -> DataFrame:
    """Write session scores and their transitions, sorting each file by owner to speed up per-owner queries."""
    require_path_absent(spark, output)
    explanations = evidence.owner_evidence(
        read_sequences(spark, sessions), load_transitions(spark, model)
    )
    return write_table(
        explanations.sortWithinPartitions("owner_id", "session_key"), output
    )
