"""Reports that explain session scores and show how well the transition model fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsift.functions.tokens import format_bigram, geometric_mean, session_owner
from trailsift.operators.sequences import (
    PAIR,
    UNSEEN_PROBABILITY,
    bigram_counts,
    bigrams,
    context_counts,
    known_tokens,
    lookup_transitions,
    score_sequences,
    session_likelihood,
)
from trailsift.scaling import lookup, materialize, run_together

# Accuracy for percentile_approx: a cutoff's relative rank error is at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 20_000


def score_evidence(
    sequences: DataFrame, model: DataFrame, floor: float = UNSEEN_PROBABILITY
) -> DataFrame:
    """Return each row of a scored session with the session ``score`` and the row's ``token``, ``bigrams`` and ``cps``.

    Rows are sorted by ascending score. Transitions are collected per input row rather than per session, so each array
    is bounded by the length of its row.
    """
    with_row_ids = sequences.select(
        "session_key", "token", F.monotonically_increasing_id().alias("row_id")
    )
    rows, scores = run_together(
        sequences.sparkSession,
        lambda: materialize(with_row_ids),
        lambda: materialize(
            score_sequences(sequences, model, floor).select("session_key", "score")
        ),
    )
    transitions = lookup_transitions(
        bigrams(rows.select("row_id", "token")), model, floor
    )
    per_row = transitions.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "cp"))).alias("trail")
    )
    row_transitions = F.coalesce("trail", F.array())
    texts = F.transform(
        row_transitions["pos"],
        lambda pos: format_bigram(F.get("token", pos), F.get("token", pos + 1)),
    )
    return (
        lookup(rows, scores, "session_key")
        .join(per_row, "row_id", "left")
        .orderBy("score", "session_key", "row_id")
        .select(
            "session_key",
            "score",
            "token",
            texts.alias("bigrams"),
            row_transitions["cp"].alias("cps"),
        )
    )


def owner_evidence(
    sequences: DataFrame,
    model: DataFrame,
    floor: float = UNSEEN_PROBABILITY,
    separator: str = "-",
) -> DataFrame:
    """Return each session's distinct bigrams with ``n_pairs`` and ``cp``, plus its ``score`` and ``owner_id``."""
    pairs = lookup_transitions(
        bigrams(sequences.select("session_key", "token")), model, floor
    )
    scored = materialize(bigram_counts(pairs, ["session_key", "cp", "is_seen"]))
    scores = session_likelihood(scored, F.col("n_pairs")).select("session_key", "score")
    owner = session_owner(separator=separator).alias("owner_id")
    return lookup(scored, scores, "session_key").select(
        owner, "session_key", *PAIR, "n_pairs", "cp", "score"
    )


def find_unseen_pairs(sequences: DataFrame, training: DataFrame) -> DataFrame:
    """Return bigrams in daily ``sequences`` but not in ``training``, with their count, session count and first day.

    ``tokens_known`` distinguishes a new ordering of known events from a bigram that contains a new event.
    """
    training_pairs, tokens = run_together(
        sequences.sparkSession,
        lambda: materialize(bigrams(training.select("token")).select(*PAIR).distinct()),
        lambda: materialize(known_tokens(training)),
    )
    unseen = materialize(
        lookup(
            bigrams(sequences.select("session_key", "batch_day", "token")),
            training_pairs,
            PAIR,
            "left_anti",
        )
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("session_key").alias("n_sessions"),
            F.min("batch_day").alias("first_day"),
        )
    )
    flagged = unseen
    for token_col in PAIR:
        known_flags = tokens.select(
            F.col("token").alias(token_col), F.lit(True).alias(f"{token_col}_known")
        )
        flagged = lookup(flagged, known_flags, token_col, "left", like=unseen)
    tokens_known = (
        F.col("unigram_known").isNotNull() & F.col("next_token_known").isNotNull()
    )
    return flagged.select(*unseen.columns, tokens_known.alias("tokens_known"))


def backtest(sequences: DataFrame, floor: float = UNSEEN_PROBABILITY) -> DataFrame:
    """Score each ``batch_day`` with a model trained on the preceding days, in a single pass over the sequences.

    The models are running totals of daily counts, so every window partition holds one row per day.
    """

    def sum_prior_days(column: str, *partition_cols: str):
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("batch_day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.sum(column).over(window)

    daily_counts = materialize(
        bigram_counts(bigrams(sequences.select("batch_day", "token")), ["batch_day"])
    )
    pairs = daily_counts.withColumn("prior_pairs", sum_prior_days("n_pairs", *PAIR))
    contexts = context_counts(daily_counts, ["batch_day"]).select(
        "batch_day",
        "unigram",
        sum_prior_days("n_context", "unigram").alias("prior_context"),
    )
    cp = F.coalesce(F.col("prior_pairs") / F.col("prior_context"), F.lit(floor))
    daily_metrics = (
        lookup(pairs, contexts, ["batch_day", "unigram"], like=daily_counts)
        .groupBy("batch_day")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum(
                F.when(F.col("prior_pairs").isNull(), F.col("n_pairs")).otherwise(0)
            ).alias("n_unseen"),
            (
                1
                / geometric_mean(F.sum(F.col("n_pairs") * F.log2(cp)), F.sum("n_pairs"))
            ).alias("perplexity"),
        )
    )
    history_pairs = F.coalesce(sum_prior_days("n_pairs"), F.lit(0)).alias(
        "history_pairs"
    )
    return daily_metrics.select(
        "batch_day", history_pairs, "n_pairs", "n_unseen", "perplexity"
    )


def score_cutoffs(
    scores: DataFrame, per_mille: Sequence[int] = (1, 10, 50, 500)
) -> DataFrame:
    """Return the approximate ``cutoff`` score that would flag each ``per_mille`` fraction of ``n_sessions``."""
    quantiles = F.percentile_approx(
        "score", [rate / 1000 for rate in per_mille], CUTOFF_ACCURACY
    )
    return (
        scores.agg(F.count("*").alias("n_sessions"), quantiles.alias("cutoffs"))
        .select("n_sessions", F.posexplode("cutoffs").alias("index", "cutoff"))
        .select(
            F.get(F.lit(list(per_mille)), F.col("index")).alias("per_mille"),
            "n_sessions",
            "cutoff",
        )
    )
