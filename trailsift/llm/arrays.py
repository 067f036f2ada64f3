"""NumPy and Arrow helpers shared by the operators' tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so that any output bits can serve as a hash."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def deterministic_randoms(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom uint64 values that are reproducible across machines and NumPy releases."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + (seed << 32) % 2**64) * GOLDEN_GAMMA
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_range(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for each count in ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def value_counts(
    values: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts, or their summed ``weights`` if given."""
    if weights is None:
        sorted_values = np.sort(values)
        offsets = find_run_offsets(sorted_values)
        return sorted_values[offsets[:-1]], np.diff(offsets)
    order = np.argsort(values)
    starts = find_run_offsets(values[order])[:-1]
    return values[order[starts]], np.add.reduceat(
        weights[order], starts, dtype=np.int64
    )


def unpack_binary_column(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat ``dtype`` array and row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows hold the bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack ``matrix`` into a binary column with one value per matrix row."""
    return pack_binary_column(
        matrix, np.arange(len(matrix) + 1) * np.prod(matrix.shape[1:])
    )


def unpack_rows(column: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Unpack a binary column produced by ``pack_rows`` into a matrix."""
    return unpack_binary_column(column, dtype)[0].reshape(len(column), -1)
