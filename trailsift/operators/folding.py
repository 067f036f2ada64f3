"""Fixed-width session vectors for sites with too many transitions to give each its own feature.

Each event bigram is hashed to a bucket, the ``cell`` column (Weinberger et al., "Feature hashing for large scale
multitask learning", 2009). No vocabulary is needed, and bigrams unseen in training are still represented. The
trade-off is hash collisions, which are counted per bucket and per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.functions.vectors import hashed_feature_index, sparse_vector
from trailsift.operators.sequences import PAIR, bigrams
from trailsift.scaling import lookup, materialize


def hash_pairs_to_buckets(sequences: DataFrame, width: int) -> DataFrame:
    """Return each bigram occurrence with its ``session_key`` and ``cell``, one of ``width`` hash buckets."""
    return (
        bigrams(sequences.select("session_key", "token"))
        .drop("pos")
        .withColumn("cell", hashed_feature_index(*PAIR, width))
    )


def build_presence_vectors(cells: DataFrame, width: int) -> DataFrame:
    """Build each session's sparse ``features`` from ``hash_pairs_to_buckets``, with 1 in every occupied bucket."""
    entries = F.transform(
        F.collect_set("cell"),
        lambda cell: F.struct(cell.alias("cell"), F.lit(1).alias("cell_value")),
    )
    return cells.groupBy("session_key").agg(
        sparse_vector(width, entries).alias("features")
    )


def count_pairs_per_bucket(known: DataFrame, width: int) -> DataFrame:
    """Count the distinct ``known`` bigrams in each ``cell`` as ``n_pairs``, including empty buckets."""
    bucket_counts = known.groupBy("cell").agg(F.count("*").alias("n_pairs"))
    return (
        known.sparkSession.range(width)
        .toDF("cell")
        .join(bucket_counts, "cell", "left")
        .fillna(0)
    )


def session_collisions(
    cells: DataFrame, known: DataFrame, loads: DataFrame
) -> DataFrame:
    """Count each session's distinct bigrams, buckets and collisions from the output of ``hash_pairs_to_buckets``.

    ``n_lookalikes`` counts the ``known`` bigrams that are absent from the session but hash to one of its buckets, so
    its vector cannot distinguish them from its own. ``loads`` is the output of ``count_pairs_per_bucket`` for
    ``known``; both must be materialized.
    """
    pairs = materialize(cells.distinct())
    flagged = lookup(
        pairs, known.select(*PAIR, F.lit(True).alias("is_known")), PAIR, "left"
    )
    per_bucket = flagged.groupBy("session_key", "cell").agg(
        F.count("*").alias("own"), F.count("is_known").alias("known")
    )
    return (
        lookup(per_bucket, loads.toDF("cell", "load"), "cell", like=pairs)
        .groupBy("session_key")
        .agg(
            F.sum("own").alias("n_pairs"),
            F.count("*").alias("n_cells"),
            F.sum(F.col("load") - F.col("known")).alias("n_lookalikes"),
        )
    )
