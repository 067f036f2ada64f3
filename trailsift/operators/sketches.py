"""HyperLogLog sketches and Bloom filters of link logs, for querying a history that is too large to rescan."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.operators.growth import GROWTH_THRESHOLD, validate_threshold
from trailsift.operators.links import distinct_links

# 2^13 HyperLogLog buckets: a standard error of about 1.2% and at most 8 KB, far less for a typical low-degree link.
SKETCH_PRECISION = 13

# A Bloom filter block has eight 64-bit words, and a pair sets one bit in each. At 20 pairs per block,
# the filter uses 26 bits per pair and has a false positive rate of about 1 in 15,000.
WORDS_PER_BLOCK = 8
PAIRS_PER_BLOCK = 20


def daily_entity_sketches(links: DataFrame) -> DataFrame:
    """Build one mergeable ``sketch`` of the distinct entities per ``link_id`` and ``log_day``."""
    return links.groupBy("link_id", "log_day").agg(
        F.hll_sketch_agg("entity_id", SKETCH_PRECISION).alias("sketch")
    )


def estimate_fanout(sketches: DataFrame, periods: Mapping[str, Column]) -> DataFrame:
    """Return each link's exact ``n_days`` and its estimated entity count per period (a predicate on ``log_day``)."""
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(in_period, F.col("sketch")), True)
        ).alias(name)
        for name, in_period in periods.items()
    ]
    return sketches.groupBy("link_id").agg(F.count("*").alias("n_days"), *estimates)


def _block_index(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("link_id", "entity_id"), F.lit(n_blocks)).alias("block")


def _bit_mask(word: int) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftright(xxhash64('bits', link_id, entity_id), {6 * word}) & 63))"
    )


def build_pair_bloom_filter(links: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of entity-link pairs, with one ``block`` per row.

    The filter is a table, built by an aggregation and probed by a join, so it never has to fit on one machine.
    """
    n_pairs = links.agg(
        F.approx_count_distinct(F.xxhash64("link_id", "entity_id"))
    ).first()[0]
    n_blocks = max(1, math.ceil(n_pairs / PAIRS_PER_BLOCK))
    words = F.array(*(F.bit_or(_bit_mask(word)) for word in range(WORDS_PER_BLOCK)))
    return links.groupBy(_block_index(n_blocks)).agg(
        words.alias("words"), F.lit(n_blocks).cast("bigint").alias("n_blocks")
    )


def screen_growth(
    detection: DataFrame, bloom_filter: DataFrame, threshold: int = GROWTH_THRESHOLD
) -> DataFrame:
    """Return the links with at least ``threshold`` ``new_entities``, according to the baseline's Bloom filter.

    The filter comes from ``build_pair_bloom_filter``. It may report a new pair as known but never the reverse, so there
    are no false alerts.
    """
    validate_threshold(threshold)
    first_block = bloom_filter.select("n_blocks").first()
    probes = distinct_links(detection).select(
        "*", _block_index(first_block.n_blocks if first_block else 1)
    )
    bits_set = (
        F.get("words", word).bitwiseAND(_bit_mask(word)) != 0
        for word in range(WORDS_PER_BLOCK)
    )
    is_known = F.coalesce(reduce(and_, bits_set), F.lit(False))
    return (
        probes.join(bloom_filter, "block", "left")
        .groupBy("link_id")
        .agg(
            F.count("*").alias("detection_degree"),
            F.count_if(~is_known).alias("new_entities"),
        )
        .filter(F.col("new_entities") >= threshold)
    )
