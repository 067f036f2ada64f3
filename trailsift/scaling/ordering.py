"""Compute row numbers and ranks without sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.scaling.lineage import materialize
from trailsift.scaling.skew import lookup

Order = Sequence[str | Column]


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in ``output_col``, following the total order ``order_by``.

    Each task numbers one sorted range partition. The partitions are materialized before counting, because their
    boundaries come from a sample; each is then offset by the row count of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = start
    for partition_id, first_serial, n_rows in partition_stats:
        offsets[partition_id] = next_number - first_serial
        next_number += n_rows
    offset_expr = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned_df.select(
        *df.columns, (F.col("_serial") + offset_expr).alias(output_col)
    )


def rank_within(df: DataFrame, group_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``n_before`` and ``n_after``: the number of preceding and following rows in each row's group."""
    numbered_df = number_rows(df, [*group_cols, *order_by], "_number")
    group_bounds = numbered_df.groupBy(*group_cols).agg(
        F.min("_number").alias("_first"), F.max("_number").alias("_last")
    )
    return lookup(numbered_df, group_bounds, group_cols).select(
        *df.columns,
        (F.col("_number") - F.col("_first")).alias("n_before"),
        (F.col("_last") - F.col("_number")).alias("n_after"),
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows per group. Spark limits each group to ``k`` rows per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") <= k)
        .drop("_position")
    )


def top_rows(
    df: DataFrame, order_by: Order, output_col: str, k: int | None = None
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` (all if ``k`` is None), with a 1-based rank in ``output_col``."""
    if k is None:
        return number_rows(df, order_by, output_col)
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).withColumn(output_col, rank)
