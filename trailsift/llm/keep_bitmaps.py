"""Run-length encoded bitmaps that mark which lines of a text to keep.

A bitmap stores the lengths of alternating runs of kept and dropped lines, starting with a kept run, as little-endian
base-128 varints. The trailing kept run is omitted, so an empty bitmap keeps every line and a single dropped line among
the first 128 takes two bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trailsift.llm.arrays import (
    counts_to_offsets,
    pack_binary_column,
    ragged_range,
    unpack_binary_column,
)

_VARINT_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _VARINT_PAYLOAD_BITS


def encode(dropped: pa.Array) -> pa.Array:
    """Encode each list of dropped line numbers as a bitmap. The numbers must be distinct, ascending and non-negative."""
    counts = dropped.value_lengths().to_numpy()
    line_numbers = dropped.flatten().to_numpy().astype(np.int64)
    row_indices = np.repeat(np.arange(len(dropped)), counts)
    is_boundary = np.ones(len(line_numbers) + 1, bool)
    is_boundary[1:-1] = (np.diff(line_numbers) != 1) | (np.diff(row_indices) != 0)
    run_ends = np.column_stack(
        [line_numbers[is_boundary[:-1]], line_numbers[is_boundary[1:]] + 1]
    ).ravel()
    n_runs = 2 * np.bincount(row_indices[is_boundary[:-1]], minlength=len(dropped))
    run_lengths = np.where(
        ragged_range(n_runs) == 0, run_ends, np.diff(run_ends, prepend=0)
    )

    n_bytes = 1 + np.searchsorted(
        _CONTINUATION_BIT ** np.arange(1, 9), run_lengths, side="right"
    )
    shifted = np.repeat(run_lengths, n_bytes) >> _VARINT_PAYLOAD_BITS * ragged_range(
        n_bytes
    )
    varint_bytes = np.where(
        shifted >= _CONTINUATION_BIT,
        shifted % _CONTINUATION_BIT + _CONTINUATION_BIT,
        shifted,
    ).astype(np.uint8)
    return pack_binary_column(
        varint_bytes, counts_to_offsets(n_bytes)[counts_to_offsets(n_runs)]
    )


def decode(bitmaps: pa.Array, n_lines: np.ndarray) -> np.ndarray:
    """Decode bitmaps into one flat keep mask for texts of ``n_lines`` lines each. A null bitmap keeps every line."""
    varint_bytes, byte_offsets = unpack_binary_column(bitmaps)
    varint_ends = np.flatnonzero(varint_bytes < _CONTINUATION_BIT) + 1
    byte_positions = ragged_range(np.diff(varint_ends, prepend=0))
    prefix_sums = counts_to_offsets(
        (varint_bytes % _CONTINUATION_BIT).astype(np.int64)
        << _VARINT_PAYLOAD_BITS * byte_positions
    )
    row_indices = np.searchsorted(byte_offsets, varint_ends) - 1
    run_ends = prefix_sums[varint_ends] - prefix_sums[byte_offsets[row_indices]]
    if (run_ends > n_lines[row_indices]).any():
        raise ValueError("a keep bitmap is longer than its text")
    line_offsets = counts_to_offsets(n_lines)
    return (
        np.bincount(
            line_offsets[row_indices] + run_ends, minlength=line_offsets[-1] + 1
        ).cumsum()[:-1]
        % 2
        == 0
    )
