"""Distributed averaging of large arrays, such as network weights or gradients.

Each partial result is split into slices, and matching slices are summed in order of part id. The mean is therefore
deterministic regardless of task completion order, retries, or where the sum is computed. Unless the combined results
are small, the slices are reduced on the executors in one shuffle, and only a single array is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trailsift.scaling import rebatch

SLICE_VALUES = 1 << 15

# Partial results up to about this total size are collected directly to the driver, which happens on every training
# iteration. This threshold does not affect the mean.
MAX_COLLECTED_BYTES = 16 << 20

_SLICES_SCHEMA = "start bigint, part bigint, weight bigint, total binary"

# Maps a partition's batches and the broadcast array to partial results of (part id, weight, total).
PartitionFn = Callable[
    [Iterator[pa.RecordBatch], np.ndarray], Iterable[tuple[int, int, np.ndarray]]
]


class _Slice(NamedTuple):
    """A slice of the total of partial result ``part``, beginning at offset ``start``."""

    start: int
    part: int
    weight: int
    total: np.ndarray


def mean_of_results(
    df: DataFrame, n_values: int, partition_fn: PartitionFn, shared: np.ndarray
) -> tuple[int, np.ndarray | None]:
    """Return the total weight and weighted mean of the results of ``partition_fn``, or ``(0, None)`` if there are none.

    The partial results must have unique part ids and hold about ``n_values`` doubles in total.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(shared)
    step = SLICE_VALUES

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part, weight, total in partition_fn(batches, broadcast.value):
            yield from _serialize_slices(
                _Slice(i, part, weight, total[i : i + step])
                for i in range(0, len(total), step)
            )

    slices = df.mapInArrow(process_partition, _SLICES_SCHEMA)
    if 8 * n_values > MAX_COLLECTED_BYTES:
        sorted_slices = slices.repartition("start").sortWithinPartitions(
            "start", "part"
        )
        slices = sorted_slices.mapInArrow(
            lambda batches: _serialize_slices(
                _sum_slices(_deserialize_slices(batches))
            ),
            _SLICES_SCHEMA,
        )
    try:
        collected = slices.toArrow().to_batches()
    finally:
        broadcast.destroy()
    sums = list(
        _sum_slices(
            sorted(_deserialize_slices(collected), key=lambda s: (s.start, s.part))
        )
    )
    if not sums:
        return 0, None
    return sums[0].weight, np.concatenate([s.total / s.weight for s in sums])


def mean_over_rows(
    df: DataFrame,
    chunk_rows: int,
    measure: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    length: int,
    shared: np.ndarray,
) -> tuple[int, np.ndarray | None]:
    """Return the row count and the overall mean of the ``length`` values that ``measure`` averages per chunk.

    Rows are processed in their existing partitions, without shuffling the input.
    """

    def sum_chunks(
        batches: Iterator[pa.RecordBatch], shared: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        n_rows, total = 0, 0
        for chunk in rebatch(batches, chunk_rows):
            n_rows = n_rows + len(chunk)
            total = total + len(chunk) * measure(chunk, shared)
        if n_rows:
            yield TaskContext.get().partitionId(), n_rows, total

    return mean_of_results(df, length * df.rdd.getNumPartitions(), sum_chunks, shared)


def _serialize_slices(slices: Iterable[_Slice]) -> Iterator[pa.RecordBatch]:
    for *metadata, total in slices:
        yield pa.record_batch(
            [*np.int64(metadata)[:, None], [total.tobytes()]], _Slice._fields
        )


def _deserialize_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        *metadata, totals = batch.columns
        values = (np.frombuffer(total.as_buffer()) for total in totals)
        yield from map(_Slice, *(column.to_pylist() for column in metadata), values)


def _sum_slices(sorted_slices: Iterable[_Slice]) -> Iterator[_Slice]:
    """Sum consecutive slices with the same ``start``, streaming each group instead of holding it in memory."""
    for start, group in groupby(sorted_slices, lambda s: s.start):
        weight, total = 0, 0
        for partial in group:
            weight += partial.weight
            total += partial.total
        yield _Slice(start, 0, weight, total)
