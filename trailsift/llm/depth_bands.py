"""Compute subtree sums for a tree of any depth and shape, using fixed-height depth bands.

Exploding each node's weight to all its ancestors makes the row count quadratic in the depth, while propagating sums
one level at a time takes one round per level. Here a node contributes only to its ancestors within one band of
``height`` levels. The band roots form a tree that is ``height`` times shallower, whose totals are computed recursively
and then propagated to the band above each root. Each node therefore emits at most ``height`` rows, and the number of
rounds is logarithmic in the depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsift.scaling import materialize

BAND_HEIGHT = 16


def with_band_ancestors(paths_df: DataFrame, height: int) -> DataFrame:
    """Add an ``above`` column listing each node's ancestors within its parent's band, from the band root down.

    ``paths_df`` holds paths from the tree's root: one row per ``path`` and ``depth`` (starting at 1), with its
    ``node`` and ``parent``.
    """
    window = Window.partitionBy("path", F.floor((F.col("depth") - 1) / height)).orderBy(
        "depth"
    )
    return paths_df.withColumn(
        "above",
        F.collect_list("parent").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def subtree_terms(
    nodes_df: DataFrame,
    paths_df: DataFrame,
    weight_cols: Sequence[str],
    max_depth: int,
    height: int,
) -> DataFrame:
    """Return rows of ``node`` and ``weight_cols`` that sum per node to its subtree totals, including the node itself.

    ``nodes_df`` must be materialised and have one row per ``node``, including the root, with its ``depth``, its own
    ``weight_cols`` and ``above`` as in ``paths_df``. ``paths_df`` must be the materialised output of
    ``with_band_ancestors``, and its paths must cover every node.
    """
    if height < 2:
        raise ValueError(f"a band needs at least two levels, not {height}")
    if max_depth >= height:
        is_band_root = F.col("depth") % height == 0
        totals_df = _band_totals(nodes_df, paths_df, weight_cols, max_depth, height)
        nodes_df = nodes_df.filter(~is_band_root).unionByName(
            nodes_df.filter(is_band_root).drop(*weight_cols).join(totals_df, "node")
        )
        # Band roots already have their full totals, so drop them from the ancestor lists to avoid double counting.
        nodes_df = nodes_df.withColumn("above", F.slice("above", 2, height))
    return nodes_df.select(
        F.explode(F.array_append("above", F.col("node"))).alias("node"), *weight_cols
    )


def _band_totals(
    nodes_df: DataFrame,
    paths_df: DataFrame,
    weight_cols: Sequence[str],
    max_depth: int,
    height: int,
) -> DataFrame:
    """Compute the subtree totals of the band roots by recursing on the tree with each band collapsed to one node."""
    is_band_root = F.col("depth") % height == 0
    band_depth = F.floor(F.col("depth") / height).alias("depth")
    parent_band_root = F.get("above", 0)
    sum_exprs = [F.sum(name).alias(name) for name in weight_cols]
    band_paths_df = paths_df.filter(is_band_root).select(
        "path", band_depth, "node", parent_band_root.alias("parent")
    )
    band_paths_df = materialize(with_band_ancestors(band_paths_df, height))
    bands_df = nodes_df.groupBy(
        F.when(is_band_root, F.col("node")).otherwise(parent_band_root).alias("node"),
        band_depth,
    ).agg(*sum_exprs)
    bands_df = bands_df.join(
        band_paths_df.select("node", "above").distinct(), "node", "left"
    )
    bands_df = materialize(bands_df.withColumn("above", F.coalesce("above", F.array())))
    return (
        subtree_terms(bands_df, band_paths_df, weight_cols, max_depth // height, height)
        .groupBy("node")
        .agg(*sum_exprs)
    )
