"""Resize Arrow record batches to a target size, regardless of the batch sizes Spark passes to a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch(
    batches: Iterable[pa.RecordBatch],
    target_weight: int,
    weight_fn: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, yielding a batch once it reaches ``target_weight``. Without ``weight_fn``, each row weighs 1."""
    buffer, buffered_weight = [], 0
    for batch in filter(len, batches):
        cum_weights = buffered_weight + (
            np.cumsum(weight_fn(batch)) if weight_fn else np.arange(1, len(batch) + 1)
        )
        start = 0
        while (stop := int(np.searchsorted(cum_weights, target_weight)) + 1) <= len(
            batch
        ):
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer = []
            start = stop
            cum_weights = cum_weights - cum_weights[stop - 1]
        if start < len(batch):
            buffer.append(batch[start:])
        buffered_weight = cum_weights[-1]
    if buffer:
        yield pa.concat_batches(buffer)
