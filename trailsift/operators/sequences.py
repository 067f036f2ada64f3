"""Fit a first-order Markov model of event transitions and score sessions with it.

Sequences have the columns ``session_key`` and ``token``. A pair (bigram) is two adjacent non-null tokens in one
row. Pairs are stored in the separate columns ``unigram`` and ``next_token``, so tokens may contain any text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.functions.tokens import (
    adjacent_pairs,
    format_bigram,
    collapse_runs,
    geometric_mean,
    session_owner,
)
from trailsift.scaling import (
    fits_broadcast,
    lookup,
    materialize,
    oversized_key_test,
    run_together,
    shuffle_width,
    spread,
    top_rows,
)

PAIR = ("unigram", "next_token")
OWNER_PAIR = ("owner_id", *PAIR)

# Probability assigned to bigrams not seen in training.
UNSEEN_PROBABILITY = 0.000001

# Round scores to this precision for ranking, so floating-point summation order cannot affect ranks.
RANK_DECIMALS = 9


def bigrams(sequences: DataFrame, spread_first: bool = True) -> DataFrame:
    """Explode ``token`` into one row per bigram occurrence, replacing it with ``pos``, ``unigram`` and ``next_token``.

    ``spread_first`` repartitions a small input across all cores. Callers that shuffle the rows anyway can disable it.
    """
    other_cols = [name for name in sequences.columns if name != "token"]
    return (
        (spread(sequences) if spread_first else sequences)
        .select(*other_cols, F.posexplode(adjacent_pairs("token")).alias("pos", "pair"))
        .select(*other_cols, "pos", "pair.*")
        .filter(F.col("unigram").isNotNull() & F.col("next_token").isNotNull())
    )


def known_tokens(sequences: DataFrame) -> DataFrame:
    """Return the vocabulary as column ``token``: all distinct non-null tokens, including those not in any bigram."""
    return (
        sequences.select(F.explode("token").alias("token"))
        .filter(F.col("token").isNotNull())
        .distinct()
    )


def compress_repeats(sequences: DataFrame) -> DataFrame:
    """Collapse consecutive duplicate tokens and record the number dropped in ``n_removed``."""
    n_removed = F.coalesce(F.array_size("token") - F.array_size("_kept"), F.lit(0))
    compressed = sequences.withColumn("_kept", collapse_runs("token"))
    return compressed.withColumns(
        {"n_removed": n_removed, "token": F.col("_kept")}
    ).drop("_kept")


def bigram_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each bigram as ``n_pairs``, within each ``by`` group."""
    return pairs.groupBy(*by, *PAIR).agg(F.count("*").alias("n_pairs"))


def context_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts of the bigrams that start with each ``unigram`` as ``n_context``."""
    return counts.groupBy(*by, "unigram").agg(F.sum("n_pairs").alias("n_context"))


def transition_probabilities(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``cp``, the conditional probability of ``next_token`` given ``unigram``, to bigram counts."""
    counts = materialize(counts)
    cp = F.col("n_pairs") / F.col("n_context")
    return lookup(counts, context_counts(counts, by), [*by, "unigram"]).select(
        *counts.columns, cp.alias("cp")
    )


def fit_transitions(sequences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit a maximum-likelihood model, optionally per ``by`` group: each pair with ``n_pairs``, ``cp`` and ``bigram``."""
    counts = bigram_counts(bigrams(sequences.select(*by, "token")), by)
    return transition_probabilities(counts, by).withColumn("bigram", format_bigram())


def lookup_transitions(
    pairs: DataFrame,
    model: DataFrame,
    unseen_prob: float = UNSEEN_PROBABILITY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each bigram's ``cp`` and ``is_seen``. Unseen bigrams get ``unseen_prob``, without renormalisation."""
    if not 0 < unseen_prob <= 1:
        raise ValueError(
            f"the probability of an unseen pair must lie in (0, 1], not {unseen_prob}"
        )
    joined = lookup(pairs, model.select(*by, *PAIR, "cp"), [*by, *PAIR], "left")
    return joined.select(
        *pairs.columns,
        F.coalesce("cp", F.lit(unseen_prob)).alias("cp"),
        F.col("cp").isNotNull().alias("is_seen"),
    )


def session_likelihood(
    scored_pairs: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Compute ``n_pairs``, ``n_unseen`` and ``score`` (the geometric mean of ``cp``) per ``session_key``.

    ``weight`` is the number of occurrences each row represents, one by default. Low scores indicate anomalies.
    """
    weight = F.lit(1) if weight is None else weight
    return scored_pairs.groupBy("session_key").agg(
        F.sum(weight).alias("n_pairs"),
        F.sum(F.when(F.col("is_seen"), 0).otherwise(weight)).alias("n_unseen"),
        geometric_mean(F.sum(weight * F.log2("cp")), F.sum(weight)).alias("score"),
    )


def score_sequences(
    sequences: DataFrame, model: DataFrame, unseen_prob: float = UNSEEN_PROBABILITY
) -> DataFrame:
    """Compute ``session_likelihood`` for each session with a bigram. Rows that share a key are scored together."""
    pairs = bigrams(sequences.select("session_key", "token")).drop("pos")
    return session_likelihood(lookup_transitions(pairs, model, unseen_prob))


def perplexity(scores: DataFrame) -> DataFrame:
    """Replace ``score`` with its reciprocal, ``perplexity``. High values indicate anomalies."""
    return scores.withColumn("perplexity", 1 / F.col("score")).drop("score")


def rank_sessions(scores: DataFrame, k: int | None = None) -> DataFrame:
    """Add ``score_rank``, starting at 1 for the least likely session, and optionally keep only the first ``k``."""
    return top_rows(
        scores, [F.round("score", RANK_DECIMALS), "session_key"], "score_rank", k
    )


def add_one_scores(sequences: DataFrame, training: DataFrame) -> DataFrame:
    """Compute ``session_likelihood`` with add-one smoothing over the training vocabulary plus one unknown token."""
    vocab_size, counts = run_together(
        training.sparkSession,
        lambda: known_tokens(training).count() + 1,
        lambda: materialize(bigram_counts(bigrams(training.select("token")))),
    )
    pairs = bigrams(sequences.select("session_key", "token")).drop("pos")
    joined = lookup(
        lookup(pairs, counts, PAIR, "left"),
        context_counts(counts),
        "unigram",
        "left",
        like=pairs,
    )
    cp = (F.coalesce("n_pairs", F.lit(0)) + 1) / (
        F.coalesce("n_context", F.lit(0)) + vocab_size
    )
    return session_likelihood(
        joined.withColumns({"cp": cp, "is_seen": F.col("n_pairs").isNotNull()})
    )


def _repartition_by_owner(df: DataFrame) -> DataFrame:
    # Set the partition count explicitly: these rows compress so well that their size understates the work.
    return df.repartition(shuffle_width(df.sparkSession), "owner_id")


def _owner_sizes(sessions: DataFrame) -> DataFrame:
    return sessions.select("owner_id", F.array_size("token").alias("size"))


def fit_owner_transitions(sequences: DataFrame) -> DataFrame:
    """Fit one model per ``owner_id``, using only that owner's sessions.

    A non-skewed owner's sessions are shuffled once and its model is fitted within that partition. For owners too
    large for a single task, bigram counting is distributed across all tasks.
    """
    sessions = sequences.select(session_owner().alias("owner_id"), "token").dropna(
        subset="owner_id"
    )
    is_skewed = oversized_key_test(_owner_sizes(sessions), "owner_id", "size")
    counts = bigram_counts(
        bigrams(_repartition_by_owner(sessions.filter(~is_skewed)), spread_first=False),
        ["owner_id"],
    )
    cp = F.col("n_pairs") / F.sum("n_pairs").over(
        Window.partitionBy("owner_id", "unigram")
    )
    non_skewed = counts.withColumns({"cp": cp, "bigram": format_bigram()})
    return non_skewed.unionByName(
        fit_transitions(sessions.filter(is_skewed), by=["owner_id"])
    )


def _join_owner_cp(
    sessions: DataFrame, model: DataFrame, owner_cp: DataFrame, unseen_prob: float
) -> DataFrame:
    """Return each bigram with its ``cp`` and, if in its owner's model, its ``owner_cp``. Handles owners of any size."""
    pairs = bigrams(sessions).drop("pos")
    return lookup(
        lookup_transitions(pairs, model, unseen_prob),
        owner_cp,
        OWNER_PAIR,
        "left",
        like=pairs,
    )


def _colocate_owner_cp(
    sessions: DataFrame, model: DataFrame, owner_cp: DataFrame, unseen_prob: float
) -> DataFrame:
    """Return the same rows as ``_join_owner_cp`` for non-skewed owners, co-locating each owner's bigrams and model.

    A join would shuffle by owner and bigram, splitting each session across partitions. A window only needs a shuffle
    by owner, after which each session's bigrams can be aggregated without another shuffle.
    """
    pairs = bigrams(sessions.drop("owner_id"), spread_first=False).drop("pos")
    scored = lookup_transitions(pairs, model, unseen_prob).withColumn(
        "owner_id", session_owner()
    )
    combined = _repartition_by_owner(
        scored.unionByName(owner_cp, allowMissingColumns=True)
    )
    with_owner_cp = combined.withColumn(
        "owner_cp", F.max("owner_cp").over(Window.partitionBy(*OWNER_PAIR))
    )
    return with_owner_cp.filter(F.col("cp").isNotNull())


def score_against_owners(
    sequences: DataFrame,
    model: DataFrame,
    owner_models: DataFrame,
    unseen_prob: float = UNSEEN_PROBABILITY,
) -> DataFrame:
    """Compute each session's ``score`` under ``model`` and its ``owner_score`` under its owner's model.

    ``owner_pairs`` is the number of bigrams the owner's model was fitted on. If it is zero, ``owner_score`` is null.
    """
    sessions = sequences.select(
        "session_key", session_owner().alias("owner_id"), "token"
    )
    owner_cp = owner_models.select(*OWNER_PAIR, F.col("cp").alias("owner_cp"))
    owner_stats = materialize(
        owner_models.groupBy("owner_id").agg(
            F.sum("n_pairs").alias("owner_pairs"), F.count("*").alias("size")
        )
    )
    if fits_broadcast(owner_cp):
        joined = _join_owner_cp(sessions, model, owner_cp, unseen_prob)
    else:
        is_skewed = oversized_key_test(
            _owner_sizes(sessions).union(owner_stats.select("owner_id", "size")),
            "owner_id",
            "size",
        )
        non_skewed = _colocate_owner_cp(
            sessions.filter(~is_skewed), model, owner_cp.filter(~is_skewed), unseen_prob
        )
        joined = non_skewed.unionByName(
            _join_owner_cp(
                sessions.filter(is_skewed),
                model,
                owner_cp.filter(is_skewed),
                unseen_prob,
            )
        )
    scores = joined.groupBy("session_key", "owner_id").agg(
        geometric_mean(F.sum(F.log2("cp")), F.count("*")).alias("score"),
        geometric_mean(
            F.sum(F.log2(F.coalesce("owner_cp", F.lit(unseen_prob)))), F.count("*")
        ).alias("owner_score"),
    )
    return lookup(
        scores, owner_stats.drop("size"), "owner_id", "left", like=sessions
    ).select(
        "session_key",
        "owner_id",
        "score",
        F.coalesce("owner_pairs", F.lit(0)).alias("owner_pairs"),
        F.when(F.col("owner_pairs").isNotNull(), F.col("owner_score")).alias(
            "owner_score"
        ),
    )
