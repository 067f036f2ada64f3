"""Look up the keys of each text in a model that is sharded by key.

A model within the broadcast limit is broadcast. For a larger model, lookup requests are shuffled to the shards: each
batch of texts emits its distinct keys, each shard processes them as a stream, and the results are joined back. The
model is shuffled once, so the cost is linear in corpus size plus model size. Both strategies return the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from trailsift.llm.arrays import (
    counts_to_offsets,
    pack_binary_column,
    find_run_offsets,
    unpack_binary_column,
)
from trailsift.llm.words import text_batches
from trailsift.scaling import materialize, part_counts, rebatch, skew

BROADCAST_BYTES = 256 << 20
BATCH_BYTES = 3 << 19

# Approximate size in bytes of each batch of lookup requests that a shard processes.
QUESTION_BYTES = 8 << 20

_REQUESTS_SCHEMA = "bundle bigint, shard int, keys binary"

# Takes a batch of texts and returns its lookup keys, plus a callback that builds output rows from the lookup results.
PrepareLookupFn = Callable[
    [pa.RecordBatch], tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]
]


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit hash. Shard ids are monotonically non-decreasing in the hash."""
    return ((keys >> 32) * n_shards >> 32).astype(np.int32)


@dataclass(frozen=True)
class ShardBuffer:
    """Shards concatenated into one array of 64-bit words, for vectorized lookups across all shards.

    Shard ``i`` is ``words[bounds[i] : bounds[i + 1]]``, which is empty if the shard is missing.
    """

    words: np.ndarray
    bounds: np.ndarray

    def extents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each key's shard."""
        shards = assign_shards(keys, len(self.bounds) - 1)
        starts = self.bounds.take(shards)
        return starts, self.bounds[1:].take(shards) - starts


# Returns one bigint per key.
LookupFn = Callable[[ShardBuffer, np.ndarray], np.ndarray]


class _LookupRequests:
    """Lookup keys sorted by shard, with consecutive duplicates removed."""

    def __init__(self, keys: np.ndarray, n_shards: int) -> None:
        # Replacing each key's low bits with its index and sorting is faster than an argsort.
        n_bits = len(keys).bit_length()
        indexed_keys = np.sort(
            keys >> n_bits << n_bits | np.arange(len(keys), dtype=np.uint64)
        )
        self._order = indexed_keys.view(np.int64) & (1 << n_bits) - 1
        sorted_keys = keys[self._order]
        run_offsets = find_run_offsets(sorted_keys)
        self.keys = sorted_keys[run_offsets[:-1]]
        self._repeats = np.diff(run_offsets)
        shards = assign_shards(self.keys, n_shards)
        self.bounds = find_run_offsets(shards)
        self.shards = shards[self.bounds[:-1]]

    def hand_out(self, results: np.ndarray) -> np.ndarray:
        """Scatter the results for ``self.keys`` back to the input key order, including duplicates."""
        scattered = np.empty(len(self._order), results.dtype)
        scattered[self._order] = np.repeat(results, self._repeats)
        return scattered


@dataclass(frozen=True)
class ShardedModel:
    """A materialized ``(shard, content)`` table totalling ``n_bytes``, with its lookup function ``answer``."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    answer: LookupFn

    def consult(
        self,
        texts: DataFrame,
        enquire: PrepareLookupFn,
        schema: StructType,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Look up the keys that ``enquire`` extracts from each batch of ``texts`` and return its rows as ``schema``."""
        total_bytes = self.n_bytes + 8 * self.n_shards
        strategy = (
            _lookup_by_broadcast
            if total_bytes <= broadcast_bytes
            else _lookup_by_shuffle
        )
        return strategy(
            self.shards.select("shard", "content"),
            self.n_shards,
            self.answer,
            texts,
            enquire,
            schema,
        )


def _concat_shards(shards: DataFrame, n_shards: int) -> ShardBuffer:
    content_by_shard = dict(shards.toLocalIterator(prefetchPartitions=True))
    buffer = bytearray()
    sizes = np.zeros(n_shards, np.int64)
    for shard in sorted(content_by_shard):
        sizes[shard] = len(content_by_shard[shard]) // 8
        buffer += content_by_shard.pop(shard)
    return ShardBuffer(np.frombuffer(buffer, np.uint64), counts_to_offsets(sizes))


def _lookup_by_broadcast(
    shards: DataFrame,
    n_shards: int,
    answer: LookupFn,
    texts: DataFrame,
    enquire: PrepareLookupFn,
    schema: StructType,
) -> DataFrame:
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        _concat_shards(shards, n_shards)
    )

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            keys, build_output = enquire(batch)
            requests = _LookupRequests(keys, n_shards)
            yield build_output(
                requests.hand_out(answer(broadcast_shards.value, requests.keys))
            )

    return texts.mapInArrow(lookup_batches, schema)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from (
            batch[start:stop]
            for start, stop in pairwise(find_run_offsets(batch["shard"].to_numpy()))
        )


def _lookup_by_shuffle(
    shards: DataFrame,
    n_shards: int,
    answer: LookupFn,
    texts: DataFrame,
    enquire: PrepareLookupFn,
    schema: StructType,
) -> DataFrame:
    def bundle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            yield pa.record_batch(
                {
                    "texts": pa.ListArray.from_arrays(
                        [0, len(batch)], batch.to_struct_array()
                    )
                }
            )

    def prepare_lookups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.StructScalar, _LookupRequests, Callable]]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            keys, build_output = enquire(
                pa.RecordBatch.from_struct_array(row["texts"].values)
            )
            yield row, _LookupRequests(keys, n_shards), build_output

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, requests, _ in prepare_lookups(batches):
            bundle_ids = pa.repeat(row["bundle"], len(requests.shards))
            keys = pack_binary_column(requests.keys, requests.bounds)
            yield pa.record_batch(
                {"bundle": bundle_ids, "shard": requests.shards, "keys": keys}
            )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            _split_batches_by_shard(batches), lambda run: run["shard"][0]
        ):
            first_run = next(runs)
            words = np.frombuffer(first_run["content"][0].as_py() or b"", np.uint64)
            requests = (
                run.drop_columns("content").drop_null()
                for run in chain([first_run], runs)
            )
            for batch in rebatch(
                requests,
                QUESTION_BYTES,
                lambda rows: pc.binary_length(rows["keys"]).to_numpy(),
            ):
                keys, offsets = unpack_binary_column(batch["keys"], np.uint64)
                results = answer(
                    ShardBuffer(words, counts_to_offsets([len(words)])), keys
                )
                yield batch.select(["bundle", "shard"]).append_column(
                    "answers", pack_binary_column(results, offsets)
                )

    def emit_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, requests, build_output in prepare_lookups(batches):
            yield build_output(
                requests.hand_out(
                    unpack_binary_column(
                        row["replies"].values.field("answers"), np.int64
                    )[0]
                )
            )

    bundles = texts.mapInArrow(
        bundle_texts, StructType().add("texts", ArrayType(texts.schema))
    )
    bundles = materialize(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    # Every batch hits the shards of the most common words, so replicate only those hot shards, by their share of requests.
    sample = bundles.sample(skew.SAMPLE_FRACTION, seed=0).mapInArrow(
        emit_requests, _REQUESTS_SCHEMA
    )
    n_replicas = part_counts(
        sample.withColumn("n_rows", F.lit(1 / skew.SAMPLE_FRACTION)), "shard", "n_rows"
    )("shard")
    salted_requests = bundles.mapInArrow(emit_requests, _REQUESTS_SCHEMA).withColumn(
        "copy", F.pmod(F.hash("bundle"), n_replicas)
    )
    replicas = shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    colocated = (
        replicas.unionByName(salted_requests, allowMissingColumns=True)
        .repartition("shard", "copy")
        .drop("copy")
    )
    content_first = colocated.sortWithinPartitions("shard", F.col("content").isNull())
    responses = content_first.mapInArrow(
        process_requests, "bundle bigint, shard int, answers binary"
    )
    responses = responses.groupBy("bundle").agg(
        F.sort_array(F.collect_list(F.struct("shard", "answers"))).alias("replies")
    )
    return bundles.join(responses.hint("merge"), "bundle").mapInArrow(
        emit_output, schema
    )
