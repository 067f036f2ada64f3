"""Malformed line handling for readers that have no quarantine output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def handle_malformed(
    lines: DataFrame, is_malformed: Column, file_column: str, policy: str
) -> DataFrame:
    """Return the well-formed lines. The ``fail`` policy raises on a malformed line; ``drop`` filters it out."""
    if policy == "drop":
        return lines.filter(~is_malformed)
    if policy == "fail":
        error_expr = F.raise_error(
            F.concat(F.lit("malformed line in "), file_column, F.lit(": "), "raw_line")
        )
        return lines.filter(
            F.when(is_malformed, error_expr.cast("boolean")).otherwise(True)
        )
    raise ValueError(f"malformed lines fail or drop, not {policy}")
