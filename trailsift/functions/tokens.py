"""Column expressions for session keys, token arrays and transition probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjacent_pairs(tokens: str | Column) -> Column:
    """Return an array of ``(unigram, next_token)`` structs, one per adjacent pair. Null tokens are preserved."""
    n_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(tokens, 1, n_pairs), F.slice(tokens, 2, n_pairs))
    return pairs.cast("array<struct<unigram: string, next_token: string>>")


def format_bigram(
    unigram: str | Column = "unigram", next_token: str | Column = "next_token"
) -> Column:
    """Format a bigram for display. Not safe as a key, because tokens may contain spaces."""
    return F.concat_ws(" ", unigram, next_token)


def collapse_runs(tokens: str | Column) -> Column:
    """Remove consecutive duplicate tokens, treating nulls as equal."""
    return F.filter(
        tokens,
        lambda token, index: (index == 0) | ~token.eqNullSafe(F.get(tokens, index - 1)),
    )


def session_owner(
    session_key: str | Column = "session_key", separator: str = "-"
) -> Column:
    """Return the session key's prefix before the first ``separator``, or the whole key if there is none."""
    return F.substring_index(session_key, separator, 1)


def geometric_mean(log2_sum: Column, count: Column) -> Column:
    """Compute the geometric mean of ``count`` values from the sum of their base-2 logarithms."""
    return F.pow(F.lit(2.0), log2_sum / count)
