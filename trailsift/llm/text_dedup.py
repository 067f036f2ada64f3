"""Near-duplicate detection: a multi-index Hamming join of MinHash signatures, verified on the full shingle sets.

Each component only needs enough edges to be connected, so the stages run from cheapest to most exhaustive:

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that one continues.
2. Members of oversized index buckets are clustered around a few representatives.
3. The join finds every close pair that is still in different components. Documents that land in an oversized bucket
   only because they share boilerplate, or are heavily edited copies, are pruned first by an exact rare-shingle filter.

With the default index the radius is 47 of 120 symbols. A pair with a similarity of exactly 75% falls outside it about
2 times in 10,000, and a pair at 80% less than once in a million. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.llm.arrays import counts_to_offsets, distinct
from trailsift.llm.hamming_join import (
    PAIR_SCHEMA,
    HammingJoin,
    MultiIndex,
    collect_small_bucket,
    small_bucket_pairs,
    with_endpoint_values,
    with_label,
)
from trailsift.llm.joins import get_columns, join_numeric_lookup
from trailsift.llm.minhash import OverlapBounds, hash_shingles, sketch_texts
from trailsift.llm.words import prepare_for_python_workers, text_batches
from trailsift.operators.components import connected_components
from trailsift.scaling import lookup, materialize, materialize_alone


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    The radius of ``index`` should exceed ``100 - percent`` percent of its length by a few standard deviations.
    """

    shingle_words: int = 5
    percent: int = 75
    index: MultiIndex = MultiIndex()


def _confirm(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Materialize the candidate pairs whose full shingle sets meet the Jaccard threshold."""

    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            left_sets, right_sets = (
                hash_shingles(batch[column], likeness.shingle_words)
                for column in ("text", "other")
            )
            n_total = np.array(
                [len(left) + len(right) for left, right in zip(left_sets, right_sets)]
            )
            n_union = np.array(
                [
                    len(distinct(np.concatenate(set_pair)))
                    for set_pair in zip(left_sets, right_sets)
                ]
            )
            is_similar = (n_union > 0) & (
                100 * (n_total - n_union) >= likeness.percent * n_union
            )
            yield batch.select(["src", "dst"]).filter(is_similar)

    return materialize(
        with_endpoint_values(pairs, texts, "text").mapInArrow(
            filter_by_jaccard, PAIR_SCHEMA
        )
    )


def _filter_by_rare_shingles(
    texts: DataFrame, likeness: SimilarityConfig, suspects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates that could match in their bucket on common shingles alone, and the pairs sharing a rare one."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            hashes = hash_shingles(batch["text"], likeness.shingle_words)
            shingles = pa.ListArray.from_arrays(
                counts_to_offsets(list(map(len, hashes))),
                np.concatenate(hashes).view(np.int64),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    candidate_texts = join_numeric_lookup(
        texts, materialize(suspects.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    shingle_sets = materialize(
        candidate_texts.mapInArrow(
            compute_shingles, "doc_id bigint, shingles array<bigint>"
        )
    )
    postings = (
        shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(collect_small_bucket())
    )
    rare_postings = materialize(postings.dropna().groupBy("few").count())
    rare_counts = (
        rare_postings.select(F.explode("few").alias("doc_id"), "count")
        .groupBy("doc_id")
        .agg(F.sum("count").alias("rare"))
    )
    # When rows share an id, compare the common shingle count across all their texts with the smallest set size.
    size = F.size("shingles").cast("bigint")
    sizes = (
        shingle_sets.filter(size > 0)
        .groupBy("doc_id")
        .agg(F.sum(size).alias("all"), F.min(size).alias("least"))
    )
    sizes = sizes.join(rare_counts, "doc_id", "left").withColumn(
        "common", F.col("all") - F.coalesce("rare", F.lit(0))
    )
    percent = likeness.percent
    n_common = F.col("common")
    min_size = F.col("least")
    sizes = materialize(
        sizes.filter(100 * n_common >= percent * min_size).select(
            "doc_id", "common", "least"
        )
    )
    eligible = materialize(join_numeric_lookup(suspects, sizes, "doc_id"))
    # The required overlap is proportional to the sum of both set sizes, and the bucket minimum bounds the other size below.
    bucket_min_sizes = materialize(
        eligible.groupBy("bucket").agg(F.min(min_size).alias("smallest"))
    )
    can_match = (100 + percent) * n_common >= percent * (min_size + F.col("smallest"))
    return join_numeric_lookup(eligible, bucket_min_sizes, "bucket").filter(
        can_match
    ).select(*suspects.columns), small_bucket_pairs(rare_postings)


def _link_similar_sets(
    sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges between the distinct ``sketches`` to give the same components as the full join."""
    join = HammingJoin(
        sketches,
        likeness.index,
        lambda batch: partial(OverlapBounds(batch).may_reach, likeness.percent),
    )
    initial_components = connected_components(
        _confirm(join.representative_pairs(), texts, likeness)
    )
    candidates = join.pairs(
        initial_components, partial(_filter_by_rare_shingles, texts, likeness)
    )
    return _confirm(candidates, texts, likeness).union(initial_components)


def _group_texts(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        sketch_texts(
            prepare_for_python_workers(texts),
            likeness.shingle_words,
            likeness.index.length,
        )
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "parities")
    )
    unique_sketches = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"), *sketch_aggs
    )
    unique_sketches = materialize(unique_sketches)
    canonical_ids = unique_sketches.filter(F.col("n_rows") > 1).select(
        "digest", F.col("doc_id").alias("dst")
    )
    exact_edges = lookup(
        valid_sketches.select("digest", F.col("doc_id").alias("src")),
        canonical_ids,
        "digest",
    ).select("src", "dst")

    edges = exact_edges.union(
        _link_similar_sets(unique_sketches.drop("digest", "n_rows"), texts, likeness)
    )
    components = connected_components(edges.filter("src != dst").distinct())
    grouped = with_label(
        sketches.select("doc_id", "n_shingles"), components, "component_id"
    )
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def group_similar_texts(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and nothing is truncated. A text with too few words
    forms a single shingle. Rows with a null text, no words or a null id match nothing and are kept. Rows that share
    an id count as one document, which can match on any of its texts. The threshold is inclusive. Other columns are
    ignored, and empty input returns no rows.
    """
    return materialize_alone(
        documents.sparkSession, lambda: _group_texts(documents, likeness)
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per ``group_similar_texts`` component: the one with the smallest id, breaking ties by text."""
    grouped = (
        group_similar_texts(documents, likeness)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
    )
    duplicates = materialize(
        grouped.count().filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_rows = join_numeric_lookup(
        documents, duplicates.select("doc_id"), "doc_id", "left_anti"
    ).select(*get_columns(documents))
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_rows
    first_row = F.min_by(
        F.struct(*get_columns(documents)), F.coalesce("text", F.lit(""))
    ).alias("row")
    deduplicated = (
        join_numeric_lookup(documents, repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_rows.union(deduplicated.select("row.*"))
