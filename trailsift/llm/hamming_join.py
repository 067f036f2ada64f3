"""A self-join of signatures by Hamming distance (Norouzi, Punjani and Fleet, "Multi-index hashing", CVPR 2012).

Each signature is split into ``m`` chunks. By the pigeonhole principle, two signatures that differ in fewer than
``m * (e + 1)`` symbols have a chunk with at most ``e`` mismatches. Each chunk is therefore indexed once for every
combination of ``e`` omitted positions, which guarantees that all such pairs share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.llm.arrays import deterministic_randoms, unpack_rows
from trailsift.llm.joins import join_numeric_lookup
from trailsift.llm.minhash import SYMBOL_DTYPE
from trailsift.llm.tiles import deal_tiles, tile_pairs, rebatch_by_tile
from trailsift.scaling import first_per_group, lookup, materialize

# Target number of bucket keys per task, sized so that aggregation does not spill.
KEYS_PER_TASK = 1_000_000

# These only affect which step connects two rows, never whether they are connected. A bucket is large above
# MAX_SMALL_BUCKET_SIZE members, and is prefiltered if more than SIEVED_ANCHORS are outside its dominant label.
MAX_SMALL_BUCKET_SIZE = 3
CLUSTER_KEYS = 12
REPRESENTATIVES_TRIED = 2
SIEVED_ANCHORS = 512

PAIR_SCHEMA = "src bigint, dst bigint"

_SMALL_MEMBERS = ("low", "middle", "high")

# Takes a record batch and returns a predicate over pairs of its row indices.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Takes materialized bucket members and returns those still to compare in their buckets, plus candidate pairs for
# the rest.
PairFilter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class MultiIndex:
    """Indexes signatures of ``chunks * chunk_length`` symbols, allowing ``chunk_errors`` mismatches per chunk."""

    chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        """The number of symbols per signature."""
        return self.chunks * self.chunk_length

    @property
    def n_keys(self) -> int:
        """The number of bucket keys per signature."""
        return self.chunks * math.comb(self.chunk_length, self.chunk_errors)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance with guaranteed full recall."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of bucket keys per signature, one key per chunk and combination of omitted positions."""
        terms = (signatures[:, : self.length].astype(np.uint64) + 1) * (
            deterministic_randoms(self.length, seed=1) | 1
        )
        terms = terms.reshape(len(signatures), self.chunks, self.chunk_length)
        position_sets = combinations(
            range(self.chunk_length), self.chunk_length - self.chunk_errors
        )
        return np.hstack(
            [sum(terms[:, :, pos] for pos in positions) for positions in position_sets]
        ).view(np.int64)


def assign_buckets(
    signatures: DataFrame, index: MultiIndex, n_rows: int, n_keys: int
) -> DataFrame:
    """Explode each ``signature`` into its first ``n_keys`` ``bucket`` keys. ``n_rows`` is the estimated input size."""

    def explode_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = index.buckets(unpack_rows(batch["signature"], SYMBOL_DTYPE))[
                :, :n_keys
            ]
            members = batch.drop_columns("signature").take(
                np.repeat(np.arange(len(batch)), buckets.shape[1])
            )
            yield members.append_column("bucket", pa.array(buckets.ravel()))

    n_tasks = max(
        signatures.sparkSession.sparkContext.defaultParallelism,
        n_rows * n_keys // KEYS_PER_TASK,
    )
    schema = signatures.drop("signature").schema.add("bucket", "long")
    return signatures.repartition(n_tasks).mapInArrow(explode_buckets, schema)


class HammingJoin:
    """Finds ``(src, dst)`` pairs within ``index.radius`` in a materialized table of ``doc_id`` and ``signature``.

    A cluster of near-duplicates has a quadratic number of pairs, but only enough to connect it are needed.
    ``representative_pairs`` therefore first links the members of large buckets to a few representatives. Given the
    resulting component labels, ``pairs`` returns every matching pair across components. ``also`` is an additional
    predicate on all pairs, evaluated before the distance.
    """

    def __init__(
        self,
        signatures: DataFrame,
        index: MultiIndex,
        also: PairPredicate | None = None,
    ) -> None:
        self._signatures = signatures
        self._index = index
        self._n_rows = signatures.count()
        self._is_close = partial(_build_distance_predicate, index, also)

    def representative_pairs(self) -> DataFrame:
        """Return matching pairs that link each row to at most ``REPRESENTATIVES_TRIED`` representatives.

        Near-duplicates share most of their buckets, so a few keys are enough to find a cluster.
        """
        members = materialize(
            self._members(self._signatures.select("doc_id", "signature"), CLUSTER_KEYS)
        )
        large_buckets = materialize(
            members.groupBy("bucket")
            .count()
            .filter(F.col("count") > MAX_SMALL_BUCKET_SIZE)
        )
        pairs = _with_representatives(
            materialize(lookup(members, large_buckets, "bucket"))
        )
        return self._close_ones(
            pairs, self._signatures.withColumn("label", F.col("doc_id"))
        )

    def pairs(
        self, labels: DataFrame, prefilter: PairFilter | None = None
    ) -> DataFrame:
        """Return all distinct matching pairs of rows with different labels, smaller id first.

        ``labels`` is a materialized table of ``doc_id`` and ``label``; a missing label defaults to the row's id. In a
        large bucket, members with the dominant label are never compared with each other, so a cluster's cost is linear
        in its size, and it is compared with the other members once across all its buckets. Buckets with very many
        other members go through ``prefilter`` first.
        """
        labelled = with_label(self._signatures, labels)
        members = self._members(
            labelled.select("doc_id", "label", "signature"), self._index.n_keys
        )
        buckets = members.groupBy("bucket").agg(
            (F.min("label") < F.max("label")).alias("mixed"), collect_small_bucket()
        )
        mixed = materialize(buckets.filter("mixed"))
        candidates = small_bucket_pairs(mixed)
        large_buckets = mixed.filter(F.col("few").isNull()).select("bucket")
        if large_buckets.isEmpty():
            return self._close_ones(candidates, labelled)

        tile_members = _merge_cluster_buckets(
            _with_dominant_label(
                materialize(
                    join_numeric_lookup(members, large_buckets, "bucket", "left_semi")
                )
            )
        )
        skewed, regular = (
            tile_members.filter((F.col("n_anchors") > SIEVED_ANCHORS) == flag)
            for flag in (True, False)
        )
        if prefilter and not skewed.isEmpty():
            remaining, prefilter_pairs = prefilter(skewed)
            tile_members = materialize(regular.unionByName(remaining))
            candidates = candidates.union(prefilter_pairs)
        return (
            self._close_ones(candidates, labelled)
            .union(self._in_tiles(tile_members, labelled))
            .distinct()
        )

    def _members(self, signatures: DataFrame, n_keys: int) -> DataFrame:
        return assign_buckets(signatures, self._index, self._n_rows, n_keys)

    def _close_ones(self, pairs: DataFrame, labelled: DataFrame) -> DataFrame:
        build_predicate = self._is_close

        def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                stacked = pa.RecordBatch.from_struct_array(
                    pa.concat_arrays([batch["sketch"], batch["other"]])
                )
                yield batch.select(["src", "dst"]).filter(
                    build_predicate(stacked)(*np.arange(len(stacked)).reshape(2, -1))
                )

        sketches = labelled.select(
            "doc_id", F.struct(*labelled.drop("doc_id").columns).alias("sketch")
        )
        return with_endpoint_values(
            pairs.filter("src < dst").distinct(), sketches, "sketch"
        ).mapInArrow(filter_pairs, PAIR_SCHEMA)

    def _in_tiles(self, members: DataFrame, labelled: DataFrame) -> DataFrame:
        index = self._index
        build_predicate = self._is_close

        def compare_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_tile(batches):
                ids = batch["doc_id"].to_numpy()
                row_keys = batch["bucket"].to_numpy()
                predicate = build_predicate(batch)
                buckets = index.buckets(unpack_rows(batch["signature"], SYMBOL_DTYPE))
                in_merged_bucket = (buckets != row_keys[:, None]).all(axis=1)
                for left, right in tile_pairs(batch):
                    is_match = predicate(left, right)
                    left, right = left[is_match], right[is_match]
                    # Emit a pair only from its first shared bucket, or from a merged bucket that may have replaced it.
                    emit = (
                        buckets[left, (buckets[left] == buckets[right]).argmax(axis=1)]
                        == row_keys[left]
                    )
                    emit |= in_merged_bucket[left]
                    if emit.any():
                        yield pa.record_batch(
                            list(np.sort([ids[left[emit]], ids[right[emit]]], 0)),
                            ["src", "dst"],
                        )

        return deal_tiles(
            members.select("bucket", "doc_id", "anchor"), labelled, "doc_id"
        ).mapInArrow(compare_pairs, PAIR_SCHEMA)


def with_label(df: DataFrame, labels: DataFrame, name: str = "label") -> DataFrame:
    """Add column ``name`` from a materialized table of ``doc_id`` and label, defaulting to ``doc_id`` if unmatched."""
    joined = join_numeric_lookup(df, labels.toDF("doc_id", name), "doc_id", "left")
    return joined.withColumn(name, F.coalesce(name, "doc_id"))


def with_endpoint_values(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` for both endpoints of each pair, as ``column`` for ``src`` and ``other`` for ``dst``."""
    endpoints = materialize(
        pairs.withColumn("doc_id", F.explode(F.array("src", "dst")))
    )
    matched = join_numeric_lookup(
        table.select("doc_id", column),
        endpoints.select("doc_id"),
        "doc_id",
        "left_semi",
    )
    values = {
        side: F.collect_set(F.when(F.col("doc_id") == F.col(side), F.col(column)))
        for side in ("src", "dst")
    }
    pair_values = lookup(endpoints, matched, "doc_id").groupBy("src", "dst")
    pair_values = pair_values.agg(
        values["src"].alias(column), values["dst"].alias("other")
    )
    return pair_values.withColumn(column, F.explode(column)).withColumn(
        "other", F.explode("other")
    )


def _build_distance_predicate(
    index: MultiIndex, also: PairPredicate | None, batch: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    symbols = unpack_rows(batch["signature"], SYMBOL_DTYPE)
    labels = batch["label"].to_numpy()
    extra_predicate = also and also(batch)

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = (labels[left] != labels[right]) & (
            extra_predicate(left, right) if extra_predicate else True
        )
        mask[mask] = (
            np.count_nonzero(symbols[left[mask]] != symbols[right[mask]], axis=1)
            <= index.radius
        )
        return mask

    return is_match


def _with_representatives(members: DataFrame) -> DataFrame:
    """Pair each member with the representatives it shares the most buckets with.

    ``members`` must include the bucket size as ``count``. A bucket's representative is the member with the largest
    sum of bucket sizes. In a cluster this is the least edited copy, which is within the radius of the most members.
    """
    priority = F.struct(
        F.sum("count").over(Window.partitionBy("doc_id")), F.xxhash64("doc_id")
    )
    representatives = (
        members.withColumn("standing", priority)
        .groupBy("bucket")
        .agg(F.max_by("doc_id", "standing"))
    )
    pairs = lookup(
        members, materialize(representatives.toDF("bucket", "other")), "bucket"
    ).filter("doc_id != other")
    pairs = pairs.groupBy("doc_id", "other").count()
    top_pairs = first_per_group(
        pairs, ["doc_id"], [F.desc("count"), "other"], REPRESENTATIVES_TRIED
    )
    return top_pairs.select(
        F.least("doc_id", "other").alias("src"),
        F.greatest("doc_id", "other").alias("dst"),
    )


def collect_small_bucket() -> Column:
    """Aggregate ``doc_id`` into an array for groups of up to ``MAX_SMALL_BUCKET_SIZE`` rows, or null for larger ones.

    The ids are recovered from their min, max and XOR, which need only fixed-size aggregation state, unlike a list.
    """
    low = F.min("doc_id")
    high = F.max("doc_id")
    size = F.count("*")
    middle = F.bit_xor("doc_id").bitwiseXOR(low).bitwiseXOR(high)
    one_or_two = F.when(size == 1, F.array(low)).when(size == 2, F.array(low, high))
    return one_or_two.when(
        size == MAX_SMALL_BUCKET_SIZE, F.array(low, middle, high)
    ).alias("few")


def small_bucket_pairs(groups: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` pairs within each array produced by ``collect_small_bucket``."""
    index_pairs = combinations(range(MAX_SMALL_BUCKET_SIZE), 2)
    pair_structs = (
        F.struct(F.get("few", i).alias("src"), F.get("few", j).alias("dst"))
        for i, j in index_pairs
    )
    return groups.select(F.inline(F.array(*pair_structs))).filter("src < dst")


def _with_dominant_label(members: DataFrame) -> DataFrame:
    """Add each bucket's most common label as ``crowd`` and materialize the result.

    Members with any other label are flagged as ``anchor`` and counted in ``n_anchors``.
    """
    dominant_label = F.max(F.struct("count", "label"))["label"]
    n_anchors = F.sum("count") - F.max("count")
    buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(dominant_label, n_anchors)
    )
    joined = lookup(
        members, materialize(buckets.toDF("bucket", "crowd", "n_anchors")), "bucket"
    )
    return materialize(
        joined.withColumn("anchor", F.col("label") != F.col("crowd")).drop("label")
    )


def _merge_cluster_buckets(bucket_members: DataFrame) -> DataFrame:
    """Merge each cluster's buckets into one where that reduces the pair count, and materialize the result.

    Takes the output of ``_with_dominant_label``. Near-duplicates share most of their buckets and would otherwise be
    shuffled and compared again in each one.
    """
    members = materialize(
        bucket_members.groupBy("crowd", "doc_id", "anchor").agg(
            F.sum("n_anchors").alias("n_met")
        )
    )
    n_anchors = F.count_if("anchor")
    reduces_pairs = F.count("*") * n_anchors < F.sum("n_met")
    clusters = members.groupBy("crowd").agg(
        n_anchors.alias("n_anchors"), reduces_pairs.alias("pays")
    )
    clusters = materialize(clusters.filter("pays").drop("pays"))
    merged = (
        join_numeric_lookup(members, clusters, "crowd")
        .withColumn("bucket", F.xxhash64("crowd"))
        .drop("n_met")
    )
    unmerged = join_numeric_lookup(
        bucket_members, clusters.select("crowd"), "crowd", "left_anti"
    )
    return materialize(unmerged.unionByName(merged).drop("crowd"))
