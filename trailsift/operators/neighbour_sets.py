"""Neighbour sets for entities on crowded links, stored as bitmaps instead of one row per neighbour.

Crowd members are indexed in entity ID order, and each set is stored as one bitmap per block of indices. A crowd's
neighbours are the union of its links' sets, and an entity's neighbours with smaller IDs are the set bits below its own.
Each main link is counted once for all its crowds, so the cost per crowd is limited to the blocks its side links cover.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.operators.crowds import Crowds
from trailsift.scaling import lookup, materialize, number_rows, tiled_join

# Entity indices per block. This is the maximum capacity of a Spark bitmap.
BLOCK_BITS = 32_768


@dataclass(frozen=True)
class NeighbourSets:
    """Bitmap index of the neighbours that entities have through crowded links.

    ``entities`` holds each entity's ``crowd``, ``main_link``, and index split into ``block`` and ``bit``.

    ``layers`` maps a join key in ``entities`` to materialized sets, with one row per set and ``block``. Each row has a
    ``bitmap`` and the subset already ``counted`` by an earlier layer. An entity is a member of its own sets.
    """

    entities: DataFrame
    layers: dict[str, DataFrame]

    @classmethod
    def of(cls, crowds: Crowds) -> NeighbourSets:
        """Build neighbour sets for all crowds, regardless of how many crowded links each has."""
        entity_index = F.col("number")
        indexed_df = number_rows(
            crowds.entities.drop("n_crowded_links"), ["entity_id"], "number", start=0
        )
        entities_df = indexed_df.withColumns(
            {
                "block": F.floor(entity_index / BLOCK_BITS),
                "bit": entity_index % BLOCK_BITS,
            }
        )
        members_df = lookup(
            crowds.members, entities_df.select("entity_id", "block", "bit"), "entity_id"
        )
        link_bitmaps = materialize(
            members_df.groupBy("link_id", "block").agg(
                F.bitmap_construct_agg("bit").alias("bitmap")
            )
        )
        layers = {
            "main_link": link_bitmaps.withColumnRenamed(
                "link_id", "main_link"
            ).withColumn("counted", F.lit(b""))
        }
        if crowds.side_links is not None:
            layers["crowd"] = materialize(
                _union_bitmaps(link_bitmaps, crowds.side_links)
            )
        return cls(entities_df.drop("number"), layers)

    def counts(self) -> list[DataFrame]:
        """Return per-layer counts that sum to each entity's smaller (``n_before``) and larger (``n_after``) neighbours."""
        return [self._count_layer(key, bitmaps) for key, bitmaps in self.layers.items()]

    def _count_layer(self, key: str, bitmaps: DataFrame) -> DataFrame:
        cardinality = F.bitmap_count("bitmap") - F.bitmap_count("counted")
        key_window = Window.partitionBy(key)
        block_counts = bitmaps.select(key, "block", cardinality.alias("size")).select(
            key,
            "block",
            (F.sum("size").over(key_window.orderBy("block")) - F.col("size")).alias(
                "in_earlier_blocks"
            ),
            F.sum("size").over(key_window).alias("in_all_blocks"),
        )

        def count_below(bit: Column) -> Column:
            return (
                F.col("in_earlier_blocks")
                + _count_bits_below("bitmap", bit)
                - _count_bits_below("counted", bit)
            )

        # Skew is bounded: each join key has at most ``BLOCK_BITS`` entities.
        joined_df = self.entities.join(bitmaps.hint("merge"), [key, "block"]).join(
            block_counts, [key, "block"]
        )
        n_after = F.col("in_all_blocks") - count_below(F.col("bit") + 1)
        return joined_df.select(
            "entity_id",
            count_below(F.col("bit")).alias("n_before"),
            n_after.alias("n_after"),
        )

    def not_met(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized ``(entity_id, neighbour)`` pairs to those that share no crowded link."""
        keyed_pairs = lookup(
            pairs, self.entities.select("entity_id", *self.layers), "entity_id", "left"
        )
        neighbour_positions = self.entities.select(
            F.col("entity_id").alias("neighbour"), "block", "bit"
        )
        enriched_pairs = materialize(
            lookup(keyed_pairs, neighbour_positions, "neighbour", "left", like=pairs)
        )
        both_in_crowds = F.col("main_link").isNotNull() & F.col("block").isNotNull()
        unmatched_pairs = candidate_pairs = enriched_pairs.filter(both_in_crowds)
        is_set = F.bit_get(
            _byte_at("bitmap", F.col("bit")), (F.col("bit") % 8).cast("int")
        ).eqNullSafe(1)
        for key, bitmaps in self.layers.items():
            joined_df = lookup(
                unmatched_pairs,
                bitmaps.drop("counted"),
                [key, "block"],
                "left",
                like=candidate_pairs,
            )
            unmatched_pairs = joined_df.filter(~is_set).drop("bitmap")
        return (
            enriched_pairs.filter(~both_in_crowds)
            .unionByName(unmatched_pairs)
            .select(*pairs.columns)
        )


def _union_bitmaps(link_bitmaps: DataFrame, side_links: DataFrame) -> DataFrame:
    """Union link members into ``bitmap`` per crowd and block covered by a side link; ``counted`` holds the main link's."""
    grouped = tiled_join(link_bitmaps, side_links, "link_id").groupBy(
        "crowd", "main_link", "block"
    )
    side_bitmaps = materialize(grouped.agg(F.bitmap_or_agg("bitmap").alias("sides")))
    joined_df = lookup(
        side_bitmaps,
        link_bitmaps.toDF("main_link", "block", "main"),
        ["main_link", "block"],
        "left",
    )
    exploded_df = joined_df.select(
        "crowd", "block", "main", F.explode(F.array("sides", "main")).alias("bitmap")
    )
    union_aggs = F.bitmap_or_agg("bitmap").alias("bitmap"), F.bitmap_or_agg(
        "main"
    ).alias("counted")
    return exploded_df.groupBy("crowd", "block").agg(*union_aggs)


def _byte_at(bitmap_col: str, bit: Column) -> Column:
    """Return the byte containing ``bit`` (least significant bit first), or null past the end of the bitmap."""
    return F.conv(
        F.hex(F.substring(bitmap_col, (bit / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")


def _count_bits_below(bitmap_col: str, bit: Column) -> Column:
    lower_bits = F.coalesce(_byte_at(bitmap_col, bit), F.lit(0)) % F.pow(
        2, bit % 8
    ).cast("int")
    return F.bitmap_count(
        F.substring(bitmap_col, 1, (bit / 8).cast("int"))
    ) + F.bit_count(lower_bits)
