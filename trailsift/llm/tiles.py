"""Tiled pairwise comparison within hash buckets, so no task holds a whole bucket and no pair is materialized as a row.

Some members of a bucket are *anchors*. Each anchor is paired with every other member in exactly one tile. A large
bucket is split into anchor stripes and non-anchor stripes; a tile is a pair of stripes, at least one with anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.llm.arrays import ragged_range, find_run_offsets
from trailsift.scaling import lookup, materialize

STRIPE_ROWS = 512
PAIRS_AT_ONCE = 16_384

_TILE_KEY = ("bucket", "low", "high")


def deal_tiles(members: DataFrame, payloads: DataFrame, id_column: str) -> DataFrame:
    """Join materialized ``members`` ``(bucket, <id>, anchor)`` to ``payloads`` and partition them for ``rebatch_by_tile``.

    Buckets with no anchor or only one member are filtered out before any payload is shuffled.
    """
    n_anchors = F.count_if("anchor")
    n_members = F.count("*")
    sizes = members.groupBy("bucket").agg(
        n_anchors.alias("n_anchors"), (n_members - n_anchors).alias("n_others")
    )
    sizes = materialize(
        sizes.filter(
            (F.col("n_anchors") > 0) & (F.col("n_anchors") + F.col("n_others") > 1)
        )
    )

    is_small = F.col("n_anchors") + F.col("n_others") <= STRIPE_ROWS
    n_anchor_stripes = F.ceil(F.col("n_anchors") / STRIPE_ROWS)
    n_other_stripes = F.when(is_small, 0).otherwise(
        F.ceil(F.col("n_others") / STRIPE_ROWS)
    )
    id_hash = F.xxhash64(id_column)
    stripe = F.when(is_small | F.col("anchor"), F.pmod(id_hash, n_anchor_stripes))
    stripe = stripe.otherwise(n_anchor_stripes + F.pmod(id_hash, n_other_stripes))
    n_paired_stripes = n_anchor_stripes + F.when(
        F.col("anchor"), n_other_stripes
    ).otherwise(0)
    paired_stripe = F.explode(F.sequence(F.lit(0), n_paired_stripes - 1))
    assignments = lookup(members, sizes, "bucket").select(
        "bucket", id_column, stripe.alias("stripe"), paired_stripe.alias("other")
    )
    assignments = assignments.withColumns(
        {"low": F.least("stripe", "other"), "high": F.greatest("stripe", "other")}
    )
    return (
        assignments.drop("other")
        .join(payloads, id_column)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "stripe")
    )


def _bounds(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    return find_run_offsets(*(batch[column].to_numpy() for column in columns))


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition of ``deal_tiles`` output so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _bounds(combined, *_TILE_KEY)[-2]
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare in a batch of complete tiles, in chunks of bounded size."""
    row_indices = np.arange(len(tiles))
    tile_end, stripe_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            _bounds(tiles, *_TILE_KEY),
            _bounds(tiles, *_TILE_KEY, "stripe"),
        )
    )
    right_start = np.where(
        tiles["low"].to_numpy() == tiles["high"].to_numpy(), row_indices + 1, stripe_end
    )
    n_pairs = tile_end - right_start
    for start, stop in pairwise(find_run_offsets(np.cumsum(n_pairs) // PAIRS_AT_ONCE)):
        counts = n_pairs[start:stop]
        yield np.repeat(row_indices[start:stop], counts), np.repeat(
            right_start[start:stop], counts
        ) + ragged_range(counts)
