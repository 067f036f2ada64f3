"""Toxicity scoring with a classifier chain (Read et al., "Classifier chains for multi-label classification", 2011).

There is one logistic regression model per category. Its inputs are binary word and prefix features, plus the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so a later model learns how reliable
an earlier one is on unseen texts.

Spark counts all features in a bounded sample and selects the most informative. The models are then fitted in memory on
at most ``max_examples * max_features`` bits, and scoring is a single narrow transformation over each full text. Without
``max_features``, Spark also checks all remaining features against the models' residuals, and any that would get a
non-zero weight is added to the next fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trailsift.frames import create_local_df
from trailsift.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    pack_rows,
    find_run_offsets,
    unpack_binary_column,
)
from trailsift.llm.joins import join_numeric_lookup
from trailsift.llm.logistic import SparseFeature, fit_weights, sigmoid
from trailsift.llm.words import Words, prepare_for_python_workers, text_batches
from trailsift.scaling import materialize, release, spread
from trailsift.sources.sinks import require_path_absent

MAX_EXAMPLES = 20_000
MAX_FEATURES = 2048
THRESHOLD = 0.5

# Prefix lengths in bytes. Prefixes act as stems, matching the inflected forms of a word.
STEM_BYTES = range(4, 9)

# English keywords that ``split_label`` uses to categorise texts already labelled as toxic.
CATEGORY_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
}

_PREFILTER_BITS = 18

_CHAIN_SCHEMA = (
    "link int, category string, vocabulary binary, intercept double, "
    "feature_weights array<double>, category_weights array<double>"
)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and feature hashes, first for whole words and then for each prefix length."""
    words = Words.between_punctuation(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    prefixes = words.heads()
    lengths = words.lengths
    yield rows, words.hashes()
    for n_bytes in STEM_BYTES:
        long_words = np.flatnonzero(lengths >= n_bytes)
        rows = rows[long_words]
        prefixes = prefixes[long_words]
        lengths = lengths[long_words]
        yield rows, mix64((prefixes << 64 - 8 * n_bytes) ^ GOLDEN_GAMMA)


def _find_feature_occurrences(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(text, feature)`` pairs as indices into ``texts`` and the sorted ``vocabulary``."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
    matches = []
    for rows, hashes in _extract_features(texts):
        candidates = np.flatnonzero(
            prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        vocab_idx = np.searchsorted(vocabulary, hashes[candidates], side="right") - 1
        matches.append(
            (rows[candidates] << 32 | vocab_idx)[
                vocabulary[vocab_idx] == hashes[candidates]
            ]
        )
    return np.divmod(distinct(np.concatenate(matches)), 1 << 32)


@dataclass(frozen=True, eq=False)
class ClassifierChain:
    """A fitted classifier chain. Row ``i`` of each weight array corresponds to ``categories[i]``."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    intercepts: np.ndarray
    feature_weights: np.ndarray
    category_weights: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with shape ``(n_categories, n_texts)``."""
        rows, features = _find_feature_occurrences(texts, self.vocabulary)
        probabilities = np.zeros((len(self.categories), len(texts)))
        for i, intercept in enumerate(self.intercepts):
            feature_scores = np.bincount(
                rows, self.feature_weights[i, features], len(texts)
            )
            probabilities[i] = sigmoid(
                intercept + feature_scores + self.category_weights[i] @ probabilities
            )
        return probabilities

    def probabilities(self, text: str | Column = "text") -> Column:
        """Return a struct column with each category's probability. Null text is scored as an empty string."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                self.predict(batch["text"])
                for batch in text_batches([pa.record_batch({"text": texts})])
            ]
            return pa.StructArray.from_arrays(
                list(np.hstack(predictions)), self.categories
            )

        return F.arrow_udf(
            predict_batch,
            StructType([StructField(n, DoubleType()) for n in self.categories]),
        )(text)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, returning ``text`` and the 0/1 ``categories``.

    Label rows with no matching document or only null values are ignored. Conflicting labels resolve to 1.
    """
    doc_labels = labels.dropna("all", subset=list(categories)).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        *(F.max(F.col(name).cast("int")).alias(name) for name in categories)
    )
    doc_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return join_numeric_lookup(
        documents.select("doc_id", "text"), sample, "doc_id"
    ).select("text", *categories)


def split_label(
    examples: DataFrame,
    label: str,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_WORDS,
) -> DataFrame:
    """Split a single 0/1 ``label`` into categories, returning ``text``, the category columns, and ``label`` last.

    A positive example is assigned to every category whose ``keywords`` it matches, or to ``other`` if it matches none.
    A keyword match alone never makes an example positive.
    """
    matches = {
        name: F.coalesce(F.col("text"), F.lit("")).rlike(
            rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"
        )
        for name, words in keywords.items()
    }
    matches["other"] = ~F.array_contains(F.array(*matches.values()), True)
    value = F.col(label).cast("int")
    categories = (
        F.when(value == 1, cond.cast("int")).otherwise(value).alias(name)
        for name, cond in matches.items()
    )
    return examples.select("text", *categories, label)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        rows, hashes = map(np.concatenate, zip(*_extract_features(batch["text"])))
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        features, rows = np.divmod(
            distinct(encoded.indices.to_numpy().astype(np.int64) << 32 | rows), 1 << 32
        )
        offsets = find_run_offsets(features)
        counts = {"feature": encoded.dictionary, "n_texts": np.diff(offsets)}
        for name in batch.schema.names[1:]:
            counts[name] = np.add.reduceat(
                batch[name].fill_null(0).to_numpy()[rows], offsets[:-1], dtype=float
            )
        yield pa.record_batch(counts)


def _sum_by_feature(texts: DataFrame) -> DataFrame:
    """For each ``feature``, count the texts containing it (``n_texts``) and sum each column after ``text`` over them."""
    value_cols = texts.columns[1:]
    schema = ", ".join(
        ["feature bigint, n_texts bigint", *(f"{name} double" for name in value_cols)]
    )
    counts = texts.mapInArrow(_count_features, schema).groupBy("feature")
    return counts.agg(*(F.sum(name).alias(name) for name in ("n_texts", *value_cols)))


def _select_top_features(counts: DataFrame, score: Column, limit: int) -> np.ndarray:
    """Return the sorted hashes of up to ``limit`` features with the highest positive ``score``."""
    candidates = counts.select("feature", score.alias("merit")).filter("merit > 0")
    top_rows = candidates.orderBy(F.desc("merit"), "feature").take(limit)
    return np.sort(
        np.array([row.feature for row in top_rows], np.int64).view(np.uint64)
    )


def _select_vocabulary(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in any category, ranked by Poisson log-likelihood ratio."""
    labels = examples.columns[1:]
    positive_rates = examples.agg(
        *(F.avg(F.coalesce(name, F.lit(0))) for name in labels)
    ).first()

    def poisson_llr(observed: Column, expected: Column) -> Column:
        ratio = observed * F.log(observed / expected) - observed + expected
        return F.when((observed > 1) & (observed > expected), ratio)

    scores = (
        poisson_llr(F.col(name), F.col("n_texts") * rate)
        for name, rate in zip(labels, positive_rates)
        if rate
    )
    return _select_top_features(
        _sum_by_feature(examples),
        F.array_max(F.array(F.lit(0.0), *scores)),
        max_features,
    )


def _find_missed_features(
    examples: DataFrame, residuals: np.ndarray, vocabulary: np.ndarray, penalty: float
) -> np.ndarray:
    """Find features outside ``vocabulary`` whose residual sum exceeds ``penalty`` in absolute value for any model.

    ``residuals`` has one row per model, with examples ordered as in ``_collect_sample``.
    """
    hashed = examples.withColumn("draw", F.xxhash64(*examples.columns))
    names = [f"e{n}" for n in range(len(residuals))]
    row_hashes = hashed.select("draw").toArrow()["draw"].sort()
    residuals_df = examples.sparkSession.createDataFrame(
        pa.table([row_hashes, *residuals], ["draw", *names])
    )
    sums = _sum_by_feature(
        join_numeric_lookup(hashed, residuals_df, "draw").select("text", *names)
    )
    score = F.array_max(F.array(*map(F.abs, names))) - penalty
    return np.setdiff1d(
        _select_top_features(sums, score, len(vocabulary) + MAX_FEATURES), vocabulary
    )


def _collect_sample(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[list[SparseFeature], np.ndarray]:
    """Collect the sparse features and per-category labels (NaN for null) to the driver, ordered by row hash."""
    hashed = examples.withColumn("draw", F.xxhash64(*examples.columns))

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows, features = _find_feature_occurrences(batch["text"], vocabulary)
            bitmaps = np.zeros((len(batch), len(vocabulary) // 8 + 1), np.uint8)
            np.add.at(
                bitmaps, (rows, features // 8), (1 << features % 8).astype(np.uint8)
            )
            yield batch.drop_columns("text").append_column("marks", pack_rows(bitmaps))

    sample = (
        hashed.mapInArrow(
            encode_features, hashed.drop("text").schema.add("marks", "binary")
        )
        .toArrow()
        .sort_by("draw")
    )
    bitmaps = (
        unpack_binary_column(sample["marks"].combine_chunks())[0]
        .reshape(-1, len(vocabulary) // 8 + 1)
        .T.copy()
    )
    rows_by_feature = (
        np.flatnonzero(bitmaps[feature // 8] >> feature % 8 & 1)
        for feature in range(len(vocabulary))
    )
    labels = np.array([sample[name].to_numpy() for name in examples.columns[1:]], float)
    return [
        SparseFeature(rows, np.ones(len(rows), np.float32)) for rows in rows_by_feature
    ], labels


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    penalty: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_features: int | None = MAX_FEATURES,
) -> ClassifierChain:
    """Fit a chain on ``text`` and the 0/1 ``categories`` columns, in that order, using up to ``max_examples`` rows.

    Texts are deduplicated to prevent leakage between folds; conflicting labels resolve to 1. A null label excludes the
    example from that category only. A category with no positive examples, as with an empty input, predicts a
    probability of 0 for every text.

    With ``max_features=None``, any feature in the sample can get a positive or negative weight. This takes a few more
    passes and, with noisy labels, memory proportional to the number of features that overfit the noise.
    """
    labels = (
        F.max((F.col(name).cast("int") > 0).cast("int")).alias(f"label_{n}")
        for n, name in enumerate(categories)
    )
    texts = materialize(
        spread(examples)
        .groupBy(F.coalesce("text", F.lit("")).alias("text"))
        .agg(*labels)
    )
    hashes = (
        texts.select(F.xxhash64("text").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = prepare_for_python_workers(
        texts.filter(F.xxhash64("text") <= F.lit(hashes.agg(F.max("draw")).first()[0]))
    )
    vocabulary = _select_vocabulary(sample, max_features or MAX_FEATURES)
    while True:
        chain, residuals = _fit_classifiers(
            categories, vocabulary, *_collect_sample(sample, vocabulary), folds, penalty
        )
        if (
            max_features
            or not residuals.size
            or not len(
                missed := _find_missed_features(sample, residuals, vocabulary, penalty)
            )
        ):
            release(texts)
            return chain
        vocabulary = np.union1d(vocabulary, missed)


def _fit_classifiers(
    categories: Sequence[str],
    vocabulary: np.ndarray,
    features: list[SparseFeature],
    labels: np.ndarray,
    folds: int,
    penalty: float,
) -> tuple[ClassifierChain, np.ndarray]:
    """Fit the chain on ``features`` and return it with the training residuals of every model, including fold models."""
    n_examples = labels.shape[1]
    fold_ids = np.arange(n_examples) % folds
    residuals = []
    inputs = [SparseFeature(slice(None), np.ones(n_examples)), *features]

    def fit(
        targets: np.ndarray, train_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        fitted_weights, probabilities = fit_weights(
            inputs, targets, train_mask, penalty
        )
        residuals.append((targets - probabilities) * train_mask)
        return fitted_weights, probabilities

    weights = np.zeros((len(categories), len(inputs) + len(categories)))
    for i, label in enumerate(labels):
        has_label, targets, out_of_fold = (
            ~np.isnan(label),
            (label == 1).astype(float),
            np.zeros(n_examples),
        )
        if targets.any():
            weights[i, : len(inputs)], _ = fit(targets, has_label)
        else:
            weights[i, 0] = -np.inf
        if targets.any() and i + 1 < len(categories):
            for held_out in (fold_ids == fold for fold in range(folds)):
                out_of_fold[held_out] = fit(targets, has_label & ~held_out)[1][held_out]
        inputs.append(SparseFeature(slice(None), out_of_fold))

    intercepts, feature_weights, category_weights = np.split(
        weights, [1, 1 + len(features)], axis=1
    )
    nonzero = feature_weights.any(axis=0)
    chain = ClassifierChain(
        tuple(categories),
        vocabulary[nonzero],
        intercepts.ravel(),
        feature_weights[:, nonzero],
        category_weights,
    )
    return chain, np.array(residuals)


def save_chain(spark: SparkSession, chain: ClassifierChain, path: str) -> None:
    """Write a chain to a new Parquet table at ``path``, one row per category, to score later corpora consistently."""
    require_path_absent(spark, path)
    vocabulary = chain.vocabulary.astype("<u8").tobytes()
    classifiers = zip(
        chain.categories,
        chain.intercepts,
        chain.feature_weights,
        chain.category_weights,
    )
    rows = [
        (i, category, vocabulary, *weights)
        for i, (category, *weights) in enumerate(classifiers)
    ]
    create_local_df(spark, rows, _CHAIN_SCHEMA).write.parquet(path)


def load_chain(spark: SparkSession, path: str) -> ClassifierChain:
    """Load a chain written by ``save_chain``."""
    _, categories, vocabularies, *weights = zip(
        *sorted(spark.read.schema(_CHAIN_SCHEMA).parquet(path).collect())
    )
    return ClassifierChain(
        categories, np.frombuffer(vocabularies[0], "<u8"), *map(np.array, weights)
    )


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, name: str = "toxicity"
) -> DataFrame:
    """Add or replace the struct column ``name``, which holds each category's probability.

    Each row is scored independently on its full text, so duplicates are preserved and other columns have no effect.
    """
    return prepare_for_python_workers(documents).withColumn(name, chain.probabilities())


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows, unchanged, whose probability for the chain's last category is strictly below ``threshold``.

    Each row is scored independently on its full text, with null treated as an empty string, so duplicates are kept or
    dropped together and other columns have no effect. An empty input gives an empty result.
    """
    return prepare_for_python_workers(documents).filter(
        chain.probabilities()[chain.categories[-1]] < threshold
    )
