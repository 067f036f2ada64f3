"""Build a trie of conversation prefixes to show where conversations branch and how many words prefix sharing saves.

A node is keyed by a 128-bit digest of its turns: the XOR of each turn's hash, which includes its depth. XOR can be
computed over any partitioning of a conversation, so no conversation, however long, has to fit in one task. Texts are
reduced to hashes and word counts map-side. Subtree totals are computed by ``depth_bands``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.llm.depth_bands import BAND_HEIGHT, subtree_terms, with_band_ancestors
from trailsift.scaling import lookup, materialize, rank_within, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Prefix hashes are accumulated in blocks of this many turns. The value does not affect the result.
BLOCK_TURNS = 4096

ROOT = bytes(16)

_HASH_HALVES = ("high", "low")
_SUM_COLUMNS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie: ``nodes`` has one row per ``node``, and ``ends`` maps each ``conv_id`` to its terminal ``node``.

    A node's members are the conversations that share its prefix. The columns of ``nodes`` are ``conv_id`` (minimum
    member id), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``, null at the root), ``n_convs`` (member count),
    ``n_children``, and two subtree totals that include the node itself: ``n_leaves`` (leaf count) and ``saved_tokens``
    (the word count of each node's last turn times ``n_convs - 1``).
    """

    nodes: DataFrame
    ends: DataFrame


def clean_turns(messages: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``; drop null ids and fill null roles and texts with ``""``."""
    turns = messages.select(F.col("conv_id").cast("bigint"), "turn", "role", "text")
    return turns.dropna(subset="conv_id").fillna("", ["role", "text"])


def build_prefix_trie(
    messages: DataFrame,
    conversations: DataFrame | None = None,
    band_height: int = BAND_HEIGHT,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of ``(role, text)`` turns, rooted at the empty prefix.

    Messages are ordered by ``turn``, nulls first, with ties broken by role and then text. A duplicate row counts as an
    extra turn. Null roles and texts are treated as empty, and texts are compared in full. Messages with a null
    ``conv_id`` are dropped. ``conversations`` may supply additional ``conv_id`` values; those without messages end at
    the root. With no conversations the trie has no nodes, not even the root. Other columns are ignored.
    """
    turns = _index_turns(clean_turns(messages))
    max_depth = turns.agg(F.max("depth")).first()[0] or 0
    edges = materialize(
        with_band_ancestors(_build_trie_edges(turns, max_depth), band_height)
    )
    release(turns)
    terminals = edges.filter("is_end").select(F.col("path").alias("conv_id"), "node")
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col("conv_id").cast("bigint")).dropna().distinct()
        )
        terminals = terminals.union(
            materialize(conv_ids.join(terminals, "conv_id", "left_anti")).withColumn(
                "node", F.lit(ROOT)
            )
        )

    nodes = materialize(_aggregate_nodes(edges, terminals))
    partial_stats = (
        _with_parent_conv_id(nodes).select(
            "node", "conv_id", "depth", "parent_conv_id", "n_convs"
        ),
        nodes.filter(F.col("depth") > 0).select(
            F.col("parent").alias("node"), F.lit(1).alias("child")
        ),
        subtree_terms(
            nodes.select("node", "depth", "above", *_SUM_COLUMNS),
            edges,
            _SUM_COLUMNS,
            max_depth,
            band_height,
        ),
    )
    grouped = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_stats
    ).groupBy("node")
    node_attrs = (
        F.max(name).alias(name)
        for name in ("conv_id", "depth", "parent_conv_id", "n_convs")
    )
    totals = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return PrefixTrie(
        grouped.agg(*node_attrs, F.count("child").alias("n_children"), *totals),
        terminals,
    )


def _index_turns(messages: DataFrame) -> DataFrame:
    """Compute each message's ``path``, ``depth``, word count, ``is_end`` flag and depth-dependent hash.

    Text is only included in the sort for messages that tie on ``turn``.
    """
    keyed = messages.withColumn("slot", F.xxhash64("conv_id", "turn"))
    ties = materialize(
        keyed.groupBy("slot").agg((F.count("*") > 1).alias("is_tied")).filter("is_tied")
    )
    flagged = (
        keyed.withColumn("is_tied", F.lit(False))
        if ties.isEmpty()
        else lookup(keyed, ties, "slot", "left")
    )
    hashed = materialize(
        flagged.select(
            F.col("conv_id").alias("path"),
            "turn",
            F.when(
                F.col("is_tied"),
                F.struct("role", "text", F.spark_partition_id().alias("spread")),
            ).alias("tie"),
            F.regexp_count("text", F.lit(WORD_PATTERN)).alias("n_words"),
            *(
                F.xxhash64(F.lit(half), "role", "text").alias(half)
                for half in _HASH_HALVES
            ),
        )
    )
    ranked = rank_within(hashed, ["path"], [F.asc_nulls_first("turn"), "tie"])
    depth = (F.col("n_before") + 1).alias("depth")
    is_end = (F.col("n_after") == 0).alias("is_end")
    hash_cols = (F.xxhash64(half, "n_before").alias(half) for half in _HASH_HALVES)
    turns = materialize(ranked.select("path", depth, "n_words", is_end, *hash_cols))
    release(ties, hashed)
    return turns


def _add_prefix_hashes(df: DataFrame, max_depth: int) -> DataFrame:
    """Add ``chained_<half>``: the cumulative XOR of each hash half within a ``path``, ordered by ``depth``."""
    with_blocks = df.withColumn("block", F.floor((F.col("depth") - 1) / BLOCK_TURNS))
    window = (
        Window.partitionBy("path", "block")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_xors = {half: F.bit_xor(half).over(window) for half in _HASH_HALVES}
    if max_depth > BLOCK_TURNS:
        block_xors = (F.bit_xor(half).alias(half) for half in _HASH_HALVES)
        blocks = with_blocks.groupBy("path", (F.col("block") + 1).alias("depth")).agg(
            *block_xors
        )
        carries = _add_prefix_hashes(blocks, math.ceil(max_depth / BLOCK_TURNS)).select(
            "path",
            F.col("depth").alias("block"),
            *(F.col(f"chained_{half}").alias(f"carry_{half}") for half in _HASH_HALVES),
        )
        with_blocks = with_blocks.join(carries, ["path", "block"], "left")
        prefix_xors = {
            half: xor.bitwiseXOR(F.coalesce(f"carry_{half}", F.lit(0)))
            for half, xor in prefix_xors.items()
        }
    return with_blocks.select(
        *df.columns,
        *(xor.alias(f"chained_{half}") for half, xor in prefix_xors.items()),
    )


def _build_trie_edges(turns: DataFrame, max_depth: int) -> DataFrame:
    """Return one trie edge per turn, from ``parent`` to ``node``."""

    def to_digest(*halves: Column) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    node = to_digest(*(F.col(f"chained_{half}") for half in _HASH_HALVES)).alias("node")
    parent = to_digest(
        *(F.col(f"chained_{half}").bitwiseXOR(F.col(half)) for half in _HASH_HALVES)
    ).alias("parent")
    return _add_prefix_hashes(turns, max_depth).select(
        "path", "depth", node, parent, "n_words", "is_end"
    )


def _aggregate_nodes(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return one row per node with its contribution to subtree totals. A node is a leaf if all members end there."""
    root_rows = terminals.select(
        F.col("conv_id").alias("path"),
        F.lit(0).alias("depth"),
        F.lit(ROOT).alias("node"),
        F.lit(0).alias("n_words"),
        (F.col("node") == F.lit(ROOT)).alias("is_end"),
        F.array().alias("above"),
    )
    visits = edges.unionByName(root_rows, allowMissingColumns=True)
    return visits.groupBy("node", "parent", "depth", "above", "n_words").agg(
        F.min("path").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_and("is_end").cast("bigint").alias("n_leaves"),
        ((F.count("*") - 1) * F.col("n_words")).alias("saved_tokens"),
    )


def _with_parent_conv_id(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Only parents with multiple members are joined; the rest have their child's id."""
    shared_nodes = (
        nodes.filter(F.col("n_convs") > 1)
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return lookup(nodes, materialize(shared_nodes), "parent", "left").withColumn(
        "parent_conv_id", parent_conv_id
    )


def hash_terminal_ids(terminals: DataFrame) -> DataFrame:
    """Return each terminal ``node`` with ``ends_sha256``, the hash of its ascending, comma-separated conversation ids.

    The ids are range-partitioned, sorted and serialized in parallel. SHA-256 needs its input in order, so each node's
    chunks are then streamed through a single hasher and never held in memory together.
    """
    sorted_ids = terminals.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    chunks = sorted_ids.mapInArrow(
        _serialize_ids, "node binary, first_id bigint, ids binary"
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "first_id")
    return sorted_chunks.mapInArrow(_hash_pieces, "node binary, ends_sha256 string")


def _serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["node"])
        ids = batch["conv_id"]
        offsets = pa.concat_arrays([pa.array([0], runs.run_ends.type), runs.run_ends])
        serialized = pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids.cast(pa.string())), ","
        ).cast(pa.binary())
        yield pa.record_batch(
            {"node": runs.values, "first_id": ids.take(offsets[:-1]), "ids": serialized}
        )


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashers = {}

    def flush_digests(nodes: list[bytes]) -> pa.RecordBatch:
        digests = [hashers.pop(node).hexdigest() for node in nodes]
        return pa.record_batch(
            {
                "node": pa.array(nodes, pa.binary()),
                "ends_sha256": pa.array(digests, pa.string()),
            }
        )

    for batch in batches:
        for node, ids in zip(
            batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True
        ):
            if node in hashers:
                hashers[node].update(b"," + ids)
            else:
                hashers[node] = hashlib.sha256(ids)
        yield flush_digests(list(hashers)[:-1])
    yield flush_digests(list(hashers))
