"""Queries that train event transition models on ``training_seqs`` and use them to score ``testing_seqs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.jobs import sequences as jobs
from trailsift.jobs.wide_site import detect_odd_sequences
from trailsift.operators import evidence, sequences
from trailsift.scaling import materialize, run_together, scratch_path
from trailsift.sources.tables import load_table, table_path


def stored_model(spark: SparkSession, data_dir: str) -> str:
    """Train on all training sessions and return the path of the model."""
    model_path = scratch_path(spark, "model")
    jobs.train_model(spark, table_path(data_dir, "training_seqs"), model_path)
    return model_path


def session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test session's likelihood under a model fitted on all training sessions."""
    model_df = train_transition_model(spark, data_dir)
    return sequences.score_sequences(
        load_table(spark, data_dir, "testing_seqs"), model_df
    )


def train_transition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit event transition probabilities, save them for the scoring job and return them."""
    return jobs.train_model(
        spark, table_path(data_dir, "training_seqs"), scratch_path(spark, "model")
    )


def score_and_rank_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test sessions and rank them from most to least anomalous."""
    test_path = table_path(data_dir, "testing_seqs")
    return jobs.score_sessions(
        spark, stored_model(spark, data_dir), test_path, scratch_path(spark, "scores")
    )


def session_bigram_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transition in the test sessions with its probability."""
    test_path = table_path(data_dir, "testing_seqs")
    output_path = scratch_path(spark, "pairs")
    return jobs.list_pair_probabilities(
        spark, stored_model(spark, data_dir), test_path, output_path
    )


def compress_repeated_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive events in the training sessions so that reloads and retries count once."""
    compressed_df = sequences.compress_repeats(
        load_table(spark, data_dir, "training_seqs")
    )
    return compressed_df.select("session_key", "batch_day", "token", "n_removed")


def session_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test session's perplexity and number of unseen transitions."""
    return sequences.perplexity(session_scores(spark, data_dir))


def session_score_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test session's score with its events and sequence of transition probabilities."""
    test_path = table_path(data_dir, "testing_seqs")
    output_path = scratch_path(spark, "evidence")
    return jobs.explain_scores(
        spark, stored_model(spark, data_dir), test_path, output_path
    )


def owner_bigram_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session scores and their transition probabilities by owning org."""
    test_path = table_path(data_dir, "testing_seqs")
    output_path = scratch_path(spark, "evidence")
    return jobs.explain_scores_by_owner(
        spark, stored_model(spark, data_dir), test_path, output_path
    )


def compressed_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session with and without deduplicating consecutive events in both the training and test sets."""
    split_dfs = [
        load_table(spark, data_dir, name) for name in ("training_seqs", "testing_seqs")
    ]

    def fit_and_score(
        train_df: DataFrame, test_df: DataFrame, score_col: str
    ) -> DataFrame:
        model_df = materialize(sequences.fit_transitions(train_df))
        return sequences.score_sequences(test_df, model_df).select(
            "session_key", F.col("score").alias(score_col)
        )

    raw_scores_df, compressed_scores_df = run_together(
        spark,
        lambda: fit_and_score(*split_dfs, "score"),
        lambda: fit_and_score(
            *map(sequences.compress_repeats, split_dfs), "compressed_score"
        ),
    )
    return raw_scores_df.join(compressed_scores_df, "session_key", "left")


def add_one_smoothed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions with add-one (Laplace) smoothing, penalizing unseen transitions more after frequent events."""
    test_df, train_df = (
        load_table(spark, data_dir, name) for name in ("testing_seqs", "training_seqs")
    )
    return sequences.add_one_scores(test_df, train_df).select(
        "session_key", "n_pairs", "score"
    )


def owner_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test session against both the global model and its own org's model."""
    train_path = table_path(data_dir, "training_seqs")
    owner_models_df = jobs.train_owner_models(
        spark, train_path, scratch_path(spark, "owner-models")
    )
    global_counts_df = owner_models_df.groupBy(*sequences.PAIR).agg(
        F.sum("n_pairs").alias("n_pairs")
    )
    global_model_df = materialize(sequences.transition_probabilities(global_counts_df))
    return sequences.score_against_owners(
        load_table(spark, data_dir, "testing_seqs"), global_model_df, owner_models_df
    )


def unseen_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test transitions unseen in training, distinguishing new events from new orderings of known events."""
    test_df, train_df = (
        load_table(spark, data_dir, name) for name in ("testing_seqs", "training_seqs")
    )
    return evidence.find_unseen_pairs(test_df, train_df)


def transition_model_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model incrementally by merging each training day into the stored counts."""
    return jobs.merge_training_days(
        spark, table_path(data_dir, "training_seqs"), scratch_path(spark, "state")
    )


def transition_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training day's perplexity under a model of the preceding days, to assess the history needed."""
    return evidence.backtest(load_table(spark, data_dir, "training_seqs"))


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds that flag 0.1%, 1%, 5% and 50% of test sessions, to set an alert budget."""
    return evidence.score_cutoffs(session_scores(spark, data_dir))


def wide_site_session_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash bigrams into 1,024 features and return each test session's autoencoder error and hash collisions."""
    split_paths = (
        table_path(data_dir, name) for name in ("training_seqs", "testing_seqs")
    )
    return detect_odd_sequences(spark, *split_paths, scratch_path(spark, "detector"))
