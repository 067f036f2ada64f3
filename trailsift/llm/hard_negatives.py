"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive.

Candidates are sorted by label and indexed in blocks, each with its own ``cover_tree``. Anchors are partitioned into
groups of the same size, and a task processes one block and one group at a time, so nothing is broadcast and a skewed
label simply spans more blocks. Only blocks that contain the anchor's label are searched for positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.llm.arrays import ragged_range
from trailsift.llm.cover_tree import (
    SCORE_LIMIT,
    CoverTree,
    TopKSearch,
    Vectors,
    ScoreWindows,
)
from trailsift.scaling import (
    first_per_group,
    lookup,
    materialize,
    number_rows,
    rebatch,
    shuffle_width,
)

SCALE = 256
BLOCK_ROWS = 4096

# Number of anchors searched in one tree traversal.
ANCHOR_BATCH_SIZE = 512

INDEX_SCHEMA = "block bigint, first_label bigint, last_label bigint, tree binary"

_SEARCH_RESULT_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negatives' score range in percent of the positive's."""

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError(f"{self} needs at least one positive and one negative")


DEFAULT_MINING_CONFIG = MiningConfig()


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``label`` and ``embedding`` from rows where none is null and every element is finite.

    Rows are deduplicated by id, keeping the smallest label and then the smallest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < np.inf)
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding"
    )
    by_id = rows.dropna(subset=["vec_id", "label"]).filter(is_finite).groupBy("vec_id")
    return by_id.agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )


def _quantise(rows: pa.StructArray, scale: int, width: int | None = None) -> Vectors:
    """Quantise ``select_valid_vectors`` rows as ``floor(scale * x)``, truncating or zero-padding to ``width``."""
    embeddings = rows.field("embedding")
    dims = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), dims.max(initial=width or 1)))
    matrix[np.repeat(np.arange(len(rows)), dims), ragged_range(dims)] = (
        embeddings.flatten().to_numpy()
    )
    if np.abs(matrix).max() > np.finfo(np.float32).max:
        raise OverflowError("a component is beyond the range of a float")
    return Vectors(
        rows.field("vec_id").to_numpy(),
        rows.field("label").to_numpy(),
        np.floor(scale * matrix[:, :width]),
    )


def build_index(
    valid_vectors: DataFrame, scale: int = SCALE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build a cover tree index from the output of ``select_valid_vectors``.

    Returns one row per ``block``, keyed by its first id, with its label range and serialized ``tree``.
    """

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_rows):
            vectors = _quantise(block.to_struct_array(), scale)
            metadata = {
                "block": vectors.ids[:1],
                "first_label": vectors.labels[:1],
                "last_label": vectors.labels[-1:],
            }
            yield pa.record_batch(
                metadata | {"tree": [CoverTree.build(vectors).to_bytes()]}
            )

    partitioned = valid_vectors.repartitionByRange(
        "label", "vec_id"
    ).sortWithinPartitions("label", "vec_id")
    return partitioned.mapInArrow(index_blocks, INDEX_SCHEMA)


def _build_tiles(index: DataFrame, anchors: DataFrame, same_label: bool) -> DataFrame:
    """Return a ``tree`` and a list of ``anchors`` for each block and group whose label ranges allow a match."""
    label_ranges = anchors.groupBy("group").agg(
        F.min("label").alias("lowest"), F.max("label").alias("highest")
    )
    first, last, lowest, highest = map(
        F.col, ("first_label", "last_label", "lowest", "highest")
    )
    may_match = (
        (first <= highest) & (lowest <= last)
        if same_label
        else (first < highest) | (lowest < last)
    )
    group_ids = F.explode(
        F.sequence(F.lit(0), F.lit(anchors.agg(F.max("group")).first()[0] or 0))
    )
    tile_keys = (
        index.withColumn("group", group_ids)
        .join(label_ranges, "group")
        .filter(may_match)
    )
    tile_keys = materialize(tile_keys.select("block", "group"))

    def replicate(df: DataFrame, join_key: str) -> DataFrame:
        return lookup(df, tile_keys, join_key).repartition(
            shuffle_width(df.sparkSession), *tile_keys.columns
        )

    anchor = F.struct("vec_id", "label", "embedding", "windows")
    groups = anchors.groupBy("group").agg(F.collect_list(anchor).alias("anchors"))
    return (
        replicate(index, "block")
        .join(replicate(groups, "group").hint("merge"), tile_keys.columns)
        .select("tree", "anchors")
    )


def _search(
    index: DataFrame, anchors: DataFrame, k: int, same_label: bool, scale: int
) -> DataFrame:
    """Return each block's top ``k`` rows for each of the score ``windows`` of the materialized ``anchors``."""

    def search_tile(tree: CoverTree, anchor_batch: pa.StructArray) -> pa.RecordBatch:
        specs = anchor_batch.field("windows").flatten()
        queries = _quantise(anchor_batch, scale, tree.cells.shape[1])
        query_idx = np.repeat(
            np.arange(len(anchor_batch)), anchor_batch.field("windows").value_lengths()
        )
        windows = ScoreWindows(
            query_idx, specs.field("low").to_numpy(), specs.field("high").to_numpy()
        )
        window_idx, ids, scores = TopKSearch(
            tree, queries, windows, k, same_label
        ).run()
        positives = {
            name: specs.field(name).take(window_idx)
            for name in ("positive_id", "positive_score")
        }
        return pa.record_batch(
            {
                "anchor_id": queries.ids[query_idx[window_idx]],
                **positives,
                "vec_id": ids,
                "score": scores,
            }
        )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in chain.from_iterable(batch.to_struct_array() for batch in batches):
            tree = CoverTree.from_bytes(tile["tree"].as_py())
            group = tile["anchors"].values
            for start in range(0, len(group), ANCHOR_BATCH_SIZE):
                yield search_tile(tree, group[start : start + ANCHOR_BATCH_SIZE])

    return _build_tiles(index, anchors, same_label).mapInArrow(
        search_tiles, _SEARCH_RESULT_SCHEMA
    )


def _score_window(
    low: Column, high: Column, positive_id: Column, positive_score: Column
) -> Column:
    fields = {
        "low": low,
        "high": high,
        "positive_id": positive_id,
        "positive_score": positive_score,
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in fields.items())
    )


def _checked_score() -> Column:
    error_message = F.format_string(
        "the score of %s under anchor %s does not fit a bigint", "vec_id", "anchor_id"
    )
    return F.when(F.abs("score") < SCORE_LIMIT, F.col("score")).otherwise(
        F.raise_error(error_message)
    )


def find_positives(
    index: DataFrame, anchors: DataFrame, k: int, scale: int = SCALE
) -> DataFrame:
    """Return ``anchor_id``, ``vec_id`` and ``score`` for the top ``k`` other rows with each grouped anchor's label."""
    full_range = F.array(
        _score_window(F.lit(-SCORE_LIMIT), F.lit(SCORE_LIMIT), F.lit(None), F.lit(None))
    )
    candidates = _search(
        index, anchors.withColumn("windows", full_range), k, True, scale
    )
    top_k = first_per_group(candidates, ["anchor_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("anchor_id", "vec_id", _checked_score().alias("score"))


def find_negatives(
    index: DataFrame,
    anchors: DataFrame,
    positives: DataFrame,
    config: MiningConfig,
    scale: int = SCALE,
) -> DataFrame:
    """For each row of ``positives``, return the top-scoring rows with a different label within its score window."""

    def compute_bound(percent: int, round_fn: Callable[[Column], Column]) -> Column:
        exact = F.col("score").cast("decimal(20, 0)") * F.lit(Decimal(percent) / 100)
        return F.greatest(
            F.least(round_fn(exact), F.lit(SCORE_LIMIT)), F.lit(-SCORE_LIMIT)
        )

    low = compute_bound(config.min_percent, F.ceil)
    high = compute_bound(config.max_percent, F.floor)
    window = _score_window(low, high, F.col("vec_id"), F.col("score"))
    windows = (
        positives.filter(low <= high).groupBy("anchor_id").agg(F.collect_list(window))
    )
    queries = materialize(anchors.join(windows.toDF("vec_id", "windows"), "vec_id"))
    rank_spec = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = _search(index, queries, config.n_negatives, False, scale).withColumn(
        "rank", F.row_number().over(rank_spec)
    )
    return ranked.filter(F.col("rank") <= config.n_negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        _checked_score().alias("negative_score"),
    )


def group_anchors(valid_vectors: DataFrame, group_rows: int = BLOCK_ROWS) -> DataFrame:
    """Materialize the output of ``select_valid_vectors`` and assign each row a ``group`` number in label order."""
    numbered = number_rows(valid_vectors, ["label", "vec_id"], "group", start=0)
    return numbered.withColumn("group", F.floor(F.col("group") / group_rows))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = DEFAULT_MINING_CONFIG,
    scale: int = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` using exact search.

    Both inputs need ``vec_id``, an integer ``label`` and ``embedding``; other columns are ignored. See
    ``select_valid_vectors`` for how nulls and duplicate ids are handled. Each element ``x`` is quantised to
    ``floor(scale * x)``, the shorter of two vectors is zero-padded, and their inner product is the score. Rows are
    ranked by descending score, with ties broken by the smaller id.

    An anchor's positives are the top-ranked other rows with the same label. Each positive's negatives are the
    top-ranked rows with a different label that score within ``config``'s percentage range of the positive's score,
    inclusive; a positive that scores below 0 has none. If fewer rows qualify than requested, all are returned, so
    empty input returns no rows. Finite vectors are never dropped for their magnitude: the job fails if an output
    score overflows a bigint or an element is outside the float range.
    """
    index = materialize(build_index(select_valid_vectors(vectors), scale, block_rows))
    grouped = group_anchors(select_valid_vectors(anchors), block_rows)
    return find_negatives(
        index,
        grouped,
        find_positives(index, grouped, config.n_positives, scale),
        config,
        scale,
    )
