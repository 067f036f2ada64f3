"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. Every n-gram in the
training texts is counted, without pruning. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailsift import storage
from trailsift.llm import bloom
from trailsift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    pack_binary_column,
    ragged_range,
    find_run_offsets,
    value_counts,
    unpack_binary_column,
)
from trailsift.llm.sharded import (
    BROADCAST_BYTES,
    ShardBuffer,
    ShardedModel,
    assign_shards,
)
from trailsift.llm.words import (
    TRANSFER_BYTES,
    Words,
    prepare_for_python_workers,
    text_batches,
)
from trailsift.scaling import lookup, materialize, rebatch
from trailsift.sources.sinks import require_path_absent, write_report

ORDER = 2

# Additive smoothing pseudocount for every word, and for one extra token that represents all unknown words.
WORD_PRIOR = 0.1

# A context seen c times has interpolation weight CONTEXT_WEIGHT * c / (c + CONTEXT_PRIOR).
CONTEXT_WEIGHT = 0.3
CONTEXT_PRIOR = 2.0

# Counts are pre-aggregated over this many bytes of text before the shuffle.
COUNT_BYTES = 8 << 20

# A shard buffers about this many bytes of keys before merging their counts.
MERGE_BYTES = 32 << 20

# Target shard size: about as many n-grams as there are tokens in this many bytes of text.
SHARD_BYTES = 16 << 20
MIN_SHARDS = 32

# The key of the end token: any even number that no word hashes to.
_END_TOKEN_HASH = GOLDEN_GAMMA - 1


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model of the given ``order``, trained on ``n_tokens`` tokens with vocabulary size ``n_types``.

    ``levels`` is the Bloom filter of all n-grams. ``word_counts`` holds exact unigram counts for the baseline.
    """

    order: int
    n_tokens: int
    n_types: int
    levels: ShardedModel
    word_counts: ShardedModel

    @property
    def word_mass(self) -> float:
        """The total unigram count, including smoothing pseudocounts."""
        return self.n_tokens + WORD_PRIOR * (self.n_types + 1)


class _Ngrams:
    """Hash keys of the n-grams ending at each token in a batch of texts. Only unigram keys are even."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = Words.between_spaces(texts)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self._n_before = ragged_range(np.diff(self.bounds))
        self.keys = [
            np.insert(words.hashes() >> 1 << 1, words.bounds[1:], _END_TOKEN_HASH)
        ]
        while len(self.keys) < order:
            # Each text follows the previous text's end token, which doubles as the start token.
            self.keys.append(
                mix64(np.roll(self.keys[-1], 1) * GOLDEN_GAMMA + self.keys[0]) | 1
            )

    def within_text(self, length: int) -> np.ndarray:
        """Return a mask of the n-grams of ``length`` that do not extend back past the start token."""
        return self._n_before >= length - 2


def _key_bytes(rows: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(rows["keys"]).to_numpy()


def _count_ngrams(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, COUNT_BYTES):
            keys_by_length = [[] for _ in range(order)]
            for sub_batch in text_batches([batch]):
                ngrams = _Ngrams(sub_batch["text"], order)
                for length, keys in enumerate(ngrams.keys, 1):
                    keys_by_length[length - 1].append(keys[ngrams.within_text(length)])
            while keys_by_length:
                keys, counts = value_counts(np.concatenate(keys_by_length.pop()))
                shards = assign_shards(keys, n_shards)
                offsets = find_run_offsets(shards)
                columns = {
                    "keys": pack_binary_column(keys, offsets),
                    "counts": pack_binary_column(counts.astype(np.uint32), offsets),
                }
                partial_counts = pa.record_batch(
                    {"shard": shards[offsets[:-1]], **columns}
                )
                yield from rebatch([partial_counts], TRANSFER_BYTES, _key_bytes)

    return texts.mapInArrow(count_partition, "shard int, keys binary, counts binary")


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in rebatch(batches, MERGE_BYTES, _key_bytes):
        batch_keys = unpack_binary_column(batch["keys"], np.uint64)[0]
        batch_counts = unpack_binary_column(batch["counts"], np.uint32)[0]
        keys, counts = value_counts(
            np.concatenate([keys, batch_keys]), np.concatenate([counts, batch_counts])
        )
    unigram_indices = np.flatnonzero(keys & 1 == 0)
    contents = {
        "levels": [bloom.build_filter(keys, counts).tobytes()],
        "word_counts": [
            np.column_stack(
                [keys[unigram_indices], counts[unigram_indices].view(np.uint64)]
            ).tobytes()
        ],
    }
    totals = {
        "n_tokens": [int(counts[unigram_indices].sum())],
        "n_types": [len(unigram_indices)],
    }
    yield pa.record_batch({"shard": pa.array([key[0]]), **contents, **totals})


def _read_levels(contents: ShardBuffer, keys: np.ndarray) -> np.ndarray:
    return bloom.probe_levels(contents.words, keys, contents.extents(keys)).astype(
        np.int64
    )


def _read_word_counts(contents: ShardBuffer, keys: np.ndarray) -> np.ndarray:
    """Look up unigram counts by binary search. Shards hold ascending key ranges, so their concatenation is sorted."""
    word_keys, counts = contents.words.reshape(-1, 2).T
    if not len(word_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(word_keys, keys, side="right") - 1
    return np.where(word_keys[indices] == keys, counts[indices].view(np.int64), 0)


_READERS = {"levels": _read_levels, "word_counts": _read_word_counts}


def fit_ngram_model(documents: DataFrame, order: int = ORDER) -> NgramModel:
    """Count the n-grams of up to ``order`` tokens in every ``text``, and store them in shards of a bounded size.

    A null or empty text contributes only an end token. Duplicate rows are all counted and other columns are ignored.
    Empty input yields a model that contains only the unknown token, with probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = documents.select("text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(MIN_SHARDS, math.ceil(order * n_bytes / SHARD_BYTES))
    counts = _count_ngrams(prepare_for_python_workers(texts), order, n_shards).groupBy(
        "shard"
    )
    schema = (
        "shard int, levels binary, word_counts binary, n_tokens bigint, n_types bigint"
    )
    shards = materialize(counts.applyInArrow(_build_shard, schema))
    totals = shards.agg(
        F.sum("n_tokens"),
        F.sum("n_types"),
        *(F.sum(F.length(name)) for name in _READERS),
    ).first()
    n_tokens, n_types, *sizes = (total or 0 for total in totals)
    tables = (
        ShardedModel(
            shards.select("shard", F.col(name).alias("content")), n_shards, size, reader
        )
        for (name, reader), size in zip(_READERS.items(), sizes)
    )
    return NgramModel(order, n_tokens, n_types, *tables)


def save_ngram_model(model: NgramModel, path: str) -> None:
    """Save a model to the directory ``path``, which must not exist yet. The summary is written last."""
    spark = model.levels.shards.sparkSession
    tables = {name: getattr(model, name) for name in _READERS}
    require_path_absent(spark, path)
    for name, table in tables.items():
        table.shards.write.parquet(f"{path}/{name}")
    sizes = {
        name: {"n_shards": table.n_shards, "n_bytes": table.n_bytes}
        for name, table in tables.items()
    }
    totals = {
        "order": model.order,
        "n_tokens": model.n_tokens,
        "n_types": model.n_types,
    }
    write_report(spark, f"{path}/summary.json", totals | sizes)


def load_ngram_model(spark: SparkSession, path: str) -> NgramModel:
    """Load a model written by ``save_ngram_model``. Shards are read lazily, when texts are scored."""
    summary = json.loads(storage.read_bytes(spark, f"{path}/summary.json"))
    for name, reader in _READERS.items():
        shards = spark.read.schema("shard int, content binary").parquet(
            f"{path}/{name}"
        )
        summary[name] = ShardedModel(shards, **summary[name], answer=reader)
    return NgramModel(**summary)


def _interpolate(ngrams: _Ngrams, levels: np.ndarray, word_mass: float) -> np.ndarray:
    """Compute each token's probability by interpolating its unigram estimate with successively longer contexts."""
    counts = bloom.LEVEL_COUNTS[levels[0]]
    probabilities = np.minimum(1, (counts + WORD_PRIOR) / word_mass)
    for length, level in enumerate(levels[1:], 2):
        context_counts = np.roll(counts, 1) * ngrams.within_text(length)
        # An n-gram cannot be more frequent than its prefix or suffix; capping removes many Bloom filter false positives.
        counts = np.minimum(
            bloom.LEVEL_COUNTS[level], np.minimum(counts, context_counts)
        )
        probabilities += (
            CONTEXT_WEIGHT
            * (counts - context_counts * probabilities)
            / (context_counts + CONTEXT_PRIOR)
        )
    return probabilities


def _sum_over_tokens(
    documents: DataFrame,
    table: ShardedModel,
    order: int,
    compute_terms: Callable[[_Ngrams, np.ndarray], list[np.ndarray]],
    sums_ddl: str,
    broadcast_bytes: int,
) -> DataFrame:
    """Look up each document's n-grams in ``table`` and sum the per-token values from ``compute_terms``.

    Returns ``doc_id``, ``n_tokens`` and the sum columns declared in ``sums_ddl``.
    """
    schema = StructType(
        [
            documents.select("doc_id").schema[0],
            *StructType.fromDDL(f"n_tokens bigint, {sums_ddl}"),
        ]
    )

    def prepare_lookup(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]:
        ngrams = _Ngrams(batch["text"], order)

        def aggregate_results(results: np.ndarray) -> pa.RecordBatch:
            sums = (
                np.add.reduceat(term, ngrams.bounds[:-1])
                for term in compute_terms(ngrams, results.reshape(order, -1))
            )
            return pa.record_batch(
                [batch["doc_id"], np.diff(ngrams.bounds), *sums], schema.names
            )

        return np.concatenate(ngrams.keys), aggregate_results

    return table.consult(
        prepare_for_python_workers(documents.select("doc_id", "text")),
        prepare_lookup,
        schema,
        broadcast_bytes,
    )


def score_texts(
    documents: DataFrame, model: NgramModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of its whole text.

    A null text is scored as empty. Duplicate rows and null ids are preserved, and other columns are ignored. The
    Bloom filter is broadcast if its size is at most ``broadcast_bytes``; the scores are the same either way.
    """
    word_mass = model.word_mass

    def compute_terms(ngrams: _Ngrams, levels: np.ndarray) -> list[np.ndarray]:
        return [np.log10(_interpolate(ngrams, levels, word_mass))]

    return _sum_over_tokens(
        documents,
        model.levels,
        model.order,
        compute_terms,
        "score double",
        broadcast_bytes,
    )


def score_with_baseline(
    documents: DataFrame, model: NgramModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the output of ``score_texts`` plus ``n_known``, the in-vocabulary token count, and ``base_score``.

    ``base_score`` is the unigram log10 probability from exact counts, so its difference from ``score`` measures the
    effect of word order. It is computed in a separate pass so that no worker holds both tables.
    """
    word_mass = model.word_mass

    def compute_terms(_ngrams: _Ngrams, counts: np.ndarray) -> list[np.ndarray]:
        return [np.sign(counts[0]), np.log10((counts[0] + WORD_PRIOR) / word_mass)]

    keyed_texts = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc_id"), "text"
    )
    baseline = _sum_over_tokens(
        keyed_texts,
        model.word_counts,
        1,
        compute_terms,
        "n_known bigint, base_score double",
        broadcast_bytes,
    )
    baseline = baseline.groupBy("doc_id").agg(
        *(F.min(name).alias(name) for name in ("n_known", "base_score"))
    )
    joined = lookup(
        materialize(score_texts(keyed_texts, model, broadcast_bytes)),
        materialize(baseline),
        "doc_id",
    )
    return joined.select("doc_id.doc_id", "n_tokens", "n_known", "base_score", "score")
