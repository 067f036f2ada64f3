"""Column expressions for feature vectors.

A vector is either a dense ``array<float>`` or a sparse ``struct<size, indices, values>`` whose omitted elements
are 0. Session vectors are sparse because a session uses only a few of the vocabulary's thousands of features.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

UNUSABLE_STATUSES = ("missing", "wrong_width", "bad_cell")


def hashed_feature_index(source_col: str, target_col: str, width: int) -> Column:
    """Hash a transition to a feature index: the CRC-32 of its two space-joined strings, modulo ``width``."""
    if width < 1:
        raise ValueError(f"a vector needs at least one cell, not {width}")
    return F.crc32(F.concat(source_col, F.lit(" "), target_col).cast("binary")) % width


def sparse_vector(width: int, entries: Column) -> Column:
    """Build a sparse vector of size ``width`` from an array of ``(cell, cell_value)`` structs in any order."""
    sorted_entries = F.sort_array(entries)
    return F.struct(
        F.lit(width).alias("size"),
        sorted_entries["cell"].cast("array<int>").alias("indices"),
        sorted_entries["cell_value"].cast("array<float>").alias("values"),
    )


def to_dense_vector(vector: Column) -> Column:
    """Convert a sparse vector to a dense array."""
    indices = vector["indices"]

    def zeros_between(prev_index: Column, next_index: Column) -> Column:
        return F.array_repeat(
            F.lit(0).cast("float"), next_index - F.coalesce(prev_index, F.lit(-1)) - 1
        )

    def prepend_zeros(value: Column, position: Column) -> Column:
        return F.array_append(
            zeros_between(F.get(indices, position - 1), F.get(indices, position)), value
        )

    dense_prefix = F.flatten(F.transform(vector["values"], prepend_zeros))
    return F.concat(dense_prefix, zeros_between(F.array_max(indices), vector["size"]))


def vector_status(actual_width: Column, values: Column, width: int) -> Column:
    """Return the first matching status: ``missing``, ``wrong_width``, ``bad_cell``, ``out_of_range``, else ``ok``."""
    min_value = F.array_min(values)
    max_value = F.array_max(values)
    # array_contains returns null rather than false when the array contains a null.
    has_null_or_nan = F.coalesce(
        F.array_contains(values, F.lit(math.nan).cast("float")), F.lit(True)
    )
    return (
        F.when(values.isNull(), "missing")
        .when(actual_width != width, "wrong_width")
        .when(
            has_null_or_nan | (min_value == -math.inf) | (max_value == math.inf),
            "bad_cell",
        )
        .when((min_value < 0) | (max_value > 1), "out_of_range")
        .otherwise("ok")
    )
