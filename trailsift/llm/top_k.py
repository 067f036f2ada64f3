"""Exact top-k search by integer inner product, on a bit-sliced index.

The index is a table of blocks. Queries are dealt into blocks too, and a task takes one block of each at a time, so
neither side is broadcast or passes through one task. Each block's best rows are then merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.llm import bit_slices
from trailsift.llm.arrays import ragged_range
from trailsift.scaling import materialize, rebatch, shuffle_width

SCALE = 256

# A block of the index and one of queries are about equally large, which copies least of both.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2048

# Queries are evaluated together until a bitmap has this many words: enough to hide call costs, few enough to cache.
WORDS_AT_ONCE = 2048

INDEX = "ids array<bigint>, minima array<double>, slices binary"

# A score of this size or more, either way, is passed on as just this size, and cannot be reported.
SCORE_LIMIT = 2**63 - 1


def quantise(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``cells``, which has ``floor(scale * x)`` for each component ``x`` of ``embedding``.

    Cells are whole numbers held as doubles, so no finite vector is too large. Left out are only rows without an id, and
    vectors that are null or hold a null or non-finite component. Of the usable rows that share an id, the smallest
    vector counts. Other columns are ignored.
    """

    def floored(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: F.abs(x) < math.inf
    )
    by_id = vectors.filter(usable).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min(F.transform("embedding", floored)).alias("cells"))


def _unbounded(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)


def _matrix(cells: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """The rows as 64-bit integers, or as Python's own where sums of them might not fit those."""
    widths = cells.value_lengths().to_numpy()
    matrix = np.zeros((len(cells), widths.max(initial=min_width)))
    matrix[np.repeat(np.arange(len(cells)), widths), ragged_range(widths)] = (
        cells.flatten().to_numpy()
    )
    return (
        matrix.astype(np.int64) if np.abs(matrix).max() < 2**31 else _unbounded(matrix)
    )


def build_index(quantised: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A row per block of vectors: their ``ids`` in order, each attribute's minimum, and the slices of the rest."""

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, block_rows):
            block = batch.sort_by("vec_id")
            values = _matrix(block["cells"])
            minima = values.min(axis=0)
            slices = bit_slices.slice_values(values - minima).tobytes()
            ids = block["vec_id"].to_numpy()
            yield pa.record_batch(
                {"ids": [ids], "minima": [minima.astype(float)], "slices": [slices]}
            )

    return quantised.mapInArrow(index_blocks, INDEX)


def _search_block(
    block: pa.StructScalar, k: int, exclude_own: bool
) -> Iterator[pa.RecordBatch]:
    ids = block["ids"].values.to_numpy()
    minima = block["minima"].values.to_numpy()
    queries = block["queries"].values
    n_words = math.ceil(len(ids) / 64)
    slices = np.frombuffer(block["slices"].as_py(), "<u8").reshape(
        -1, len(minima), n_words
    )
    step = math.ceil(WORDS_AT_ONCE / n_words)
    for start in range(0, len(queries), step):
        some = queries[start : start + step]
        query_ids = some.field("vec_id").to_numpy()
        weights = _matrix(some.field("cells"), len(minima))[:, : len(minima)]
        sums, excess = bit_slices.weighted_sums(slices, weights)
        eligible = bit_slices.to_bitmaps(
            (ids != query_ids[:, None]) | (not exclude_own)
        )
        query, row = bit_slices.select_top(sums, eligible, k)
        exact = (
            bit_slices.read_values(sums, query, row)
            + (weights @ _unbounded(minima) - excess)[query]
        )
        scores = np.clip(exact, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
        yield pa.record_batch(
            {"query_id": query_ids[query], "vec_id": ids[row], "score": scores}
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` best rows of a stored index under each quantised query."""
    queries = materialize(queries)
    n_stripes = max(1, index.count())
    n_groups = max(1, math.ceil(queries.count() / block_queries))
    grid = ["stripe", "group"]
    n_tasks = min(n_stripes * n_groups, shuffle_width(index.sparkSession))

    stripes = index.withColumn(
        "stripe", F.pmod(F.hash(F.col("ids")[0]), F.lit(n_stripes))
    )
    stripes = stripes.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    )
    groups = queries.groupBy(F.pmod(F.hash("vec_id"), F.lit(n_groups)).alias("group"))
    groups = groups.agg(F.collect_list(F.struct("vec_id", "cells")).alias("queries"))
    groups = groups.withColumn(
        "stripe", F.explode(F.sequence(F.lit(0), F.lit(n_stripes - 1)))
    )
    tiles = stripes.repartition(n_tasks, *grid).join(
        groups.repartition(n_tasks, *grid).hint("merge"), grid
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield from _search_block(block, k, exclude_own)

    found = tiles.mapInArrow(
        search_tiles, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    best = found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    too_large = F.raise_error(
        F.format_string(
            "the score of %s under %s does not fit a bigint", "vec_id", "query_id"
        )
    )
    return best.withColumn(
        "score",
        F.when(F.abs("score") < SCORE_LIMIT, F.col("score")).otherwise(too_large),
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, scale: int = SCALE
) -> DataFrame:
    """Each query's ``k`` highest inner products with the other vectors: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; ``quantise`` says which rows take part. Ties go to the smaller
    id, and the shorter of two vectors is filled up with zeros. With fewer than ``k`` other vectors a query gets
    them all, so an empty table on either side gives no rows. The job fails if a score that it has to report does not
    fit a bigint.
    """
    return search_index(
        materialize(build_index(quantise(vectors, scale))), quantise(queries, scale), k
    )
