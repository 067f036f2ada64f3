"""Join helpers that avoid shuffling text and preserve the caller's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.scaling import lookup

# Broadcast threshold for numeric lookup tables, in cells (16 MB of values).
BROADCAST_CELLS = 2_000_000


def join_numeric_lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide or large ``df`` to a materialized numeric lookup ``table``.

    Triggers a count of the table. A small table is broadcast to avoid shuffling ``df``; otherwise this is a shuffle
    join with hot keys salted. The table may only have heavily duplicated keys in a semi join.
    """
    if table.count() * len(table.columns) <= BROADCAST_CELLS:
        return df.join(
            F.broadcast(table), [on] if isinstance(on, str) else list(on), how
        )
    return lookup(df, table.distinct() if how == "left_semi" else table, on, how)


def get_columns(df: DataFrame) -> list[Column]:
    """Return the columns of ``df`` in order, quoted so that names containing dots resolve correctly."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Prefix the lower-case ``base_name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name
