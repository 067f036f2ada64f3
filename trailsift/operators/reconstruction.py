"""Score vectors by autoencoder reconstruction error. High errors indicate anomalies.

Vectors are in the ``features`` column, dense or sparse; every other column is passed through.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailsift.functions.vectors import UNUSABLE_STATUSES, vector_status
from trailsift.operators.network import Network
from trailsift.scaling import materialize, number_rows, release, spread

# Inference batch size, small enough to keep the activations in the CPU cache.
CHUNK_ROWS = 512

# percentile_approx accuracy for the calibrated cutoff: the relative rank error is at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 10_000

# Number of leading hash bits used to bucket keys when sampling.
BUCKET_BITS = 12


def _is_sparse(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["features"].dataType, StructType)


def n_cells(vectors: DataFrame) -> Column:
    """Return a column with the width of each vector."""
    return F.col("features.size") if _is_sparse(vectors) else F.array_size("features")


def cell_values(vectors: DataFrame) -> Column:
    """Return a column with the explicitly stored values of each vector."""
    return F.col("features.values" if _is_sparse(vectors) else "features")


def get_vector_status(vectors: DataFrame, width: int) -> Column:
    """Return a column with the ``functions.vectors.vector_status`` of each vector."""
    return vector_status(n_cells(vectors), cell_values(vectors), width)


def filter_valid_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Return the vectors with exactly ``width`` elements, all finite. The operators below require valid vectors."""
    return vectors.filter(~get_vector_status(vectors, width).isin(*UNUSABLE_STATUSES))


def filter_invalid_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Return the vectors that fail validation, with their ``status``."""
    return vectors.withColumn("status", get_vector_status(vectors, width)).filter(
        F.col("status").isin(*UNUSABLE_STATUSES)
    )


def describe_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Compute ``n_vectors``, ``min_width`` and ``max_width`` per ``split`` and ``status``."""
    return vectors.groupBy(
        "split", get_vector_status(vectors, width).alias("status")
    ).agg(
        F.count("*").alias("n_vectors"),
        F.min(n_cells(vectors)).alias("min_width"),
        F.max(n_cells(vectors)).alias("max_width"),
    )


def _apply_network(
    vectors: DataFrame,
    network: Network,
    result_ddl: str,
    compute: Callable[[Network, np.ndarray], Sequence[np.ndarray]],
    keep_features: bool = False,
) -> DataFrame:
    """Run ``compute`` on each input matrix with the broadcast network, adding the columns declared in ``result_ddl``."""
    widths = network.widths
    parameters = vectors.sparkSession.sparkContext.broadcast(network.parameters)
    passthrough = [
        field for field in vectors.schema if keep_features or field.name != "features"
    ]
    schema = StructType(passthrough + StructType.fromDDL(result_ddl).fields)

    def to_arrow(values: np.ndarray) -> pa.Array:
        if values.ndim == 1:
            return pa.array(values)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
        )

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network(widths, parameters.value)
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                chunk = batch.slice(start, CHUNK_ROWS)
                results = compute(model, model.inputs(chunk["features"]))
                yield pa.record_batch(
                    [
                        *(chunk[field.name] for field in passthrough),
                        *map(to_arrow, results),
                    ],
                    schema.names,
                )

    return spread(vectors).mapInArrow(apply_to_batches, schema)


def _rmse(residuals: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(residuals).mean(axis=1))


def encode(vectors: DataFrame, network: Network) -> DataFrame:
    """Return each vector's latent representation, the output of the middle layer, as ``encoding``."""
    return _apply_network(
        vectors,
        network,
        "encoding array<double>",
        lambda model, inputs: [model.encode(inputs)],
    )


def reconstruct(vectors: DataFrame, network: Network) -> DataFrame:
    """Return each vector's ``reconstruction`` and its maximum absolute error, ``max_gap``."""

    def compute(model: Network, inputs: np.ndarray) -> list[np.ndarray]:
        outputs = model.reconstruct(inputs)
        return [outputs, np.abs(outputs - inputs).max(axis=1)]

    return _apply_network(
        vectors, network, "reconstruction array<double>, max_gap double", compute
    )


def reconstruction_error(
    vectors: DataFrame, network: Network, baseline: np.ndarray | None = None
) -> DataFrame:
    """Compute each vector's ``rmse``, plus ``plain_rmse`` against ``baseline`` (the mean training vector) if given."""

    def compute(model: Network, inputs: np.ndarray) -> list[np.ndarray]:
        errors = [_rmse(model.reconstruct(inputs) - inputs)]
        return errors if baseline is None else [*errors, _rmse(baseline - inputs)]

    return _apply_network(
        vectors,
        network,
        "rmse double" if baseline is None else "rmse double, plain_rmse double",
        compute,
    )


def flag_outliers(vectors: DataFrame, network: Network, threshold: float) -> DataFrame:
    """Return vectors with ``rmse`` above ``threshold``, with ``features`` and the largest error's index, ``worst_cell``."""

    def compute(model: Network, inputs: np.ndarray) -> list[np.ndarray]:
        residuals = model.reconstruct(inputs) - inputs
        return [_rmse(residuals), np.abs(residuals).argmax(axis=1).astype(np.int32)]

    scored = _apply_network(
        vectors, network, "rmse double, worst_cell int", compute, keep_features=True
    )
    return scored.filter(F.col("rmse") > threshold)


def classify_vectors(
    vectors: DataFrame, network: Network, threshold: float
) -> DataFrame:
    """Return every vector with its ``rmse`` and a ``verdict`` of ``normal``, ``outlier`` or ``unusable``.

    Only outliers and unusable vectors keep their ``features``, for manual review.
    """

    def compute(model: Network, inputs: np.ndarray) -> list[np.ndarray]:
        return [_rmse(model.reconstruct(inputs) - inputs)]

    scored = _apply_network(
        filter_valid_vectors(vectors, network.width),
        network,
        "rmse double",
        compute,
        keep_features=True,
    )
    combined = scored.unionByName(
        filter_invalid_vectors(vectors, network.width).drop("status"),
        allowMissingColumns=True,
    )
    verdict = (
        F.when(F.col("rmse").isNull(), "unusable")
        .when(F.col("rmse") > threshold, "outlier")
        .otherwise("normal")
    )
    return combined.withColumns(
        {"verdict": verdict, "features": F.when(verdict != "normal", F.col("features"))}
    )


def sample_vectors(
    vectors: DataFrame, n: int, key: str = "vector_id", seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly ``n`` vectors, or all if there are fewer. Deterministic for a given seed.

    Selects the rows with the lowest hashes of ``key``, which must be unique. Hashes are counted per bucket, and only
    the keys in the bucket containing the cutoff are sorted; the vectors themselves are only filtered.
    """
    key_hash = F.xxhash64(F.lit(seed), F.lit("draw"), key)
    hashes = materialize(vectors.select(key_hash.alias("lot"), key))
    bucket = F.shiftright("lot", 64 - BUCKET_BITS)
    histogram = sorted(hashes.groupBy(bucket).count().collect())
    offsets = [0, *accumulate(count for _, count in histogram)]
    if n >= offsets[-1]:
        return vectors
    cutoff_idx = bisect_right(offsets, n) - 1
    ranked = number_rows(
        hashes.filter(bucket == histogram[cutoff_idx][0]),
        ["lot", key],
        "place",
        start=offsets[cutoff_idx],
    )
    first_excluded = ranked.filter(F.col("place") == n).first()
    release(hashes)
    wins_tiebreak = (key_hash == first_excluded.lot) & (
        F.col(key) < first_excluded[key]
    )
    return vectors.filter((key_hash < first_excluded.lot) | wins_tiebreak)


def in_sample_error(
    train: DataFrame, network: Network, n: int, key: str = "vector_id", seed: int = 0
) -> DataFrame:
    """Compute the errors of ``n`` sampled training vectors, as a baseline for ``n`` held-out vectors."""
    return reconstruction_error(sample_vectors(train, n, key, seed), network)


def compare_errors(errors: DataFrame) -> DataFrame:
    """Compute ``n_vectors``, ``mean_rmse``, ``max_rmse`` and ``loss`` (mean squared error) per ``split``."""
    return errors.groupBy("split").agg(
        F.count("*").alias("n_vectors"),
        F.avg("rmse").alias("mean_rmse"),
        F.max("rmse").alias("max_rmse"),
        F.avg(F.col("rmse") * F.col("rmse")).alias("loss"),
    )


def calibrate_outliers(
    train_errors: DataFrame, errors: DataFrame, quantile: float = 0.99
) -> DataFrame:
    """Add ``cutoff``, the approximate ``quantile`` of the training errors, and flag errors above it as ``is_outlier``.

    Without training errors the cutoff is undefined and the result is empty.
    """
    cutoff = train_errors.agg(
        F.percentile_approx("rmse", quantile, CUTOFF_ACCURACY)
    ).first()[0]
    with_cutoff = errors.withColumn("cutoff", F.lit(cutoff).cast("double")).dropna(
        subset="cutoff"
    )
    return with_cutoff.withColumn("is_outlier", F.col("rmse") > F.col("cutoff"))
