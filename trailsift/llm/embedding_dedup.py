"""Near-duplicate vector detection using multiprobe cross-polytope LSH, verified by exact cosine similarity.

Identical vectors are hashed once. Candidates are compared within tiles, and each pair only in the first bucket
where it collides, so links can be counted without materializing them: a tile emits one row per linked vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.llm.arrays import pack_rows, unpack_binary_column, unpack_rows
from trailsift.llm.cross_polytope import CrossPolytopeLSH
from trailsift.llm.tiles import deal_tiles, tile_pairs, rebatch_by_tile
from trailsift.operators.components import connected_components, smallest_reachable
from trailsift.scaling import lookup, materialize, materialize_alone, rebatch, release

MIN_COSINE = 0.98
ELEMENTS_PER_BATCH = 1 << 17


def _get_element_type(vectors: DataFrame) -> tuple[str, type]:
    """Return the Spark and NumPy element types used for storage and transfer. Arithmetic always uses float64."""
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    return ("float", np.float32) if is_float32 else ("double", np.float64)


def _deduplicate_by_id(
    vectors: DataFrame, group: str | None, element_type: str
) -> DataFrame:
    """Return one row per ``vec_id`` with ``group``, ``cells`` and their ``digest``, all null for an invalid vector."""
    elements = F.col("embedding").cast(f"array<{element_type}>")
    label = F.col(group) if group else F.lit(0)
    is_finite = F.forall(elements, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & label.isNotNull()
        & is_finite
        & F.exists(elements, lambda x: x != 0)
    )
    content = F.when(
        is_valid,
        F.struct(
            F.xxhash64(label, F.size(elements)).alias("group"), elements.alias("cells")
        ),
    )
    deduplicated = vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(content).alias("content")
    )
    digest = F.when(
        F.col("content").isNotNull(),
        F.array(*(F.xxhash64(F.lit(seed), "content") for seed in (1, 2))),
    )
    return deduplicated.select("vec_id", "content.*", digest.alias("digest"))


def _rescale_vectors(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rescale each concatenated vector to a magnitude near 1 and return the scaled elements and their L2 norms.

    Scaling by a power of two avoids rounding error.
    """
    elements = elements.astype(np.float64)
    exponents = np.frexp(np.maximum.reduceat(np.abs(elements), offsets[:-1]))[1]
    elements = np.ldexp(elements, -np.repeat(exponents, np.diff(offsets)))
    return elements, np.sqrt(np.add.reduceat(elements * elements, offsets[:-1]))


def _hash_vectors(vectors: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Pack each vector's ``cells`` and add ``buckets``, the lower 32 bits of its bucket keys by table and probe."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(
            batches,
            ELEMENTS_PER_BATCH,
            lambda rows: rows["cells"].value_lengths().to_numpy(),
        ):
            dims = batch["cells"].value_lengths()
            for dim_batch in (
                batch.filter(pc.equal(dims, dim)) for dim in dims.unique()
            ):
                elements = (
                    dim_batch["cells"].flatten().to_numpy().reshape(len(dim_batch), -1)
                )
                scaled, norms = _rescale_vectors(
                    elements.ravel(), np.arange(len(dim_batch) + 1) * elements.shape[1]
                )
                unit_vectors = scaled.reshape(elements.shape) / norms[:, None]
                buckets = lsh.buckets(
                    unit_vectors, dim_batch["group"].to_numpy().view(np.uint64)
                )
                hashed = dim_batch.select(
                    ["vec_id", "n_copies", "group"]
                ).append_column("cells", pack_rows(elements))
                yield hashed.append_column(
                    "buckets", pack_rows(buckets.astype(np.uint32))
                )

    schema = (
        "vec_id bigint, n_copies bigint, group bigint, cells binary, buckets binary"
    )
    return vectors.mapInArrow(hash_batches, schema)


def _assign_buckets(hashed: DataFrame, lsh: CrossPolytopeLSH) -> DataFrame:
    """Emit one row per vector and bucket, with ``anchor`` true for its primary buckets and false for extra probes.

    The upper 32 bits of ``bucket`` are derived from the group and table, so they need not be stored per vector.
    """

    def explode_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            low_bits = unpack_rows(batch["buckets"], np.uint32).reshape(
                len(batch), lsh.tables, -1
            )
            high_bits = (
                batch["group"].to_numpy()[:, None, None]
                + np.arange(lsh.tables)[:, None]
            )
            ids = np.repeat(batch["vec_id"].to_numpy(), low_bits[0].size)
            is_anchor = np.zeros(low_bits.size, bool)
            is_anchor[:: low_bits.shape[2]] = True
            yield pa.record_batch(
                {
                    "bucket": (high_bits << 32 | low_bits).ravel(),
                    "vec_id": ids,
                    "anchor": is_anchor,
                }
            )

    keys = hashed.select("vec_id", "group", "buckets")
    return keys.mapInArrow(
        explode_buckets, "bucket bigint, vec_id bigint, anchor boolean"
    )


def _is_first_collision(
    buckets: np.ndarray,
    row_tables: np.ndarray,
    row_keys: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose first collision, ordered by table and then key, is in their current bucket."""
    is_first = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for i, table in enumerate(buckets):
        left_keys = table.take(left[pending], axis=1)
        right_keys = table.take(right[pending], axis=1)
        in_left = (right_keys == left_keys[0]).any(axis=0)
        in_right = (left_keys == right_keys[0]).any(axis=0)
        key = np.where(
            in_left & (~in_right | (left_keys[0] < right_keys[0])),
            left_keys[0],
            right_keys[0],
        )
        is_first[pending] = (
            (in_left | in_right)
            & (key == row_keys[left[pending]])
            & (i == row_tables[left[pending]])
        )
        pending = pending[~(in_left | in_right)]
    return is_first


def _inner_products(
    elements: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute inner products for pairs of equal-dimension vectors concatenated in ``elements``."""
    products = np.empty(len(left))
    dims = offsets[left + 1] - offsets[left]
    for dim in np.unique(dims):
        windows = np.lib.stride_tricks.sliding_window_view(elements, dim)
        pair_indices = np.flatnonzero(dims == dim)
        for chunk in np.array_split(
            pair_indices, len(pair_indices) * dim // ELEMENTS_PER_BATCH + 1
        ):
            products[chunk] = np.einsum(
                "ij,ij->i",
                windows[offsets[left[chunk]]],
                windows[offsets[right[chunk]]],
            )
    return products


def _verify_candidate_pairs(
    tiles: DataFrame, lsh: CrossPolytopeLSH, min_cosine: float, dtype: type
) -> DataFrame:
    """Return each linked vector's link count per tile, with the root of its local component as ``reached``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            ids, n_copies, groups = (
                batch[name].to_numpy() for name in ("vec_id", "n_copies", "group")
            )
            buckets = (
                unpack_rows(batch["buckets"], np.uint32)
                .T.reshape(lsh.tables, -1, len(batch))
                .copy()
            )
            row_keys = batch["bucket"].to_numpy()
            row_tables = ((row_keys >> 32) - groups).astype(np.uint32)
            row_keys = row_keys.astype(np.uint32)
            elements, offsets = unpack_binary_column(batch["cells"], dtype)
            elements, norms = _rescale_vectors(elements, offsets)
            n_links = np.zeros(len(batch), np.int64)
            roots = np.arange(len(batch))
            for left, right in tile_pairs(batch):
                mask = _is_first_collision(
                    buckets, row_tables, row_keys, left, right
                ) & (groups[left] == groups[right])
                left, right = left[mask], right[mask]
                is_match = (
                    _inner_products(elements, offsets, left, right)
                    / (norms[left] * norms[right])
                    >= min_cosine
                )
                left, right = left[is_match], right[is_match]
                np.add.at(n_links, left, n_copies[right])
                np.add.at(n_links, right, n_copies[left])
                roots = smallest_reachable(roots[left], roots[right], len(batch))[roots]
            yield pa.record_batch(
                {"vec_id": ids, "n_links": n_links, "reached": ids[roots]}
            ).filter(n_links > 0)

    return tiles.mapInArrow(
        verify_batches, "vec_id bigint, n_links bigint, reached bigint"
    )


def _group_vectors(
    vectors: DataFrame, min_cosine: float, group: str | None, lsh: CrossPolytopeLSH
) -> DataFrame:
    element_type, dtype = _get_element_type(vectors)
    vectors = materialize(_deduplicate_by_id(vectors, group, element_type))
    exact_groups = vectors.filter(F.col("digest").isNotNull()).groupBy("digest")
    exact_groups = materialize(
        exact_groups.agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies")
        )
    )
    hashed = materialize(
        _hash_vectors(
            vectors.drop("digest").join(exact_groups.drop("digest"), "vec_id"), lsh
        )
    )
    digests = materialize(vectors.select("vec_id", "digest"))
    release(vectors)

    tiles = deal_tiles(_assign_buckets(hashed, lsh), hashed, "vec_id")
    links = materialize(_verify_candidate_pairs(tiles, lsh, min_cosine, dtype))
    release(hashed)
    components = connected_components(
        links.select("vec_id", "reached").distinct().toDF("src", "dst")
    )

    exact_groups = exact_groups.join(
        links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id", "left"
    )
    exact_groups = exact_groups.join(
        components.toDF("vec_id", "component"), "vec_id", "left"
    ).select(
        "digest",
        (F.col("n_copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return lookup(digests, exact_groups, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    group: str | None = None,
    lsh: CrossPolytopeLSH = CrossPolytopeLSH(),
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine`` and label the connected components.

    Returns one row per ``vec_id`` with ``n_links`` (its number of direct links), ``component_id`` (the smallest id in
    its component) and ``kept`` (true for that smallest id). Vectors are compared only if they have the same dimension
    and, if a ``group`` column is given, the same value in it. There are no false positives; ``lsh`` determines recall.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or has a null group
    or id. Rows with the same id, including null, are deduplicated to one vector by deterministically choosing a valid
    row. Other columns are ignored, and empty input returns no rows.
    """
    return materialize_alone(
        vectors.sparkSession, lambda: _group_vectors(vectors, min_cosine, group, lsh)
    )
