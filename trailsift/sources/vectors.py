"""Readers and writers for feature vectors, networks and training checkpoints."""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.frames import create_local_df
from trailsift.operators.network import MAX_PARAMETERS, Network
from trailsift.operators.training import TrainingState
from trailsift.sources.tables import (
    NETWORK_LAYERS_SCHEMA,
    SchemaError,
    read_validated_parquet,
)
from trailsift.storage import Paths

# Dimension of a precomputed session vector.
VECTOR_WIDTH = 64

MAX_LAYERS = 16

_FEATURE_TYPES = (
    "array<float>",
    "array<double>",
    "struct<size:int,indices:array<int>,values:array<float>>",
)


def read_vectors(
    spark: SparkSession, paths: Paths, split: str | None = None, key: str = "vector_id"
) -> DataFrame:
    """Read the ``key``, ``split`` and dense or sparse ``features`` columns from Parquet.

    If ``split`` is given, filter to that split. If the input has no split column, assign all rows to that split.
    """
    df = spark.read.parquet(*storage.as_list(paths))
    if split is not None and "split" in df.columns:
        df = df.filter(F.col("split") == split)
    elif split is not None:
        df = df.withColumn("split", F.lit(split))
    dtypes = dict(df.dtypes)
    if (
        key not in dtypes
        or dtypes.get("split") != "string"
        or dtypes.get("features") not in _FEATURE_TYPES
    ):
        raise SchemaError(
            f"{paths} should have {key}, split and features, but has {df.schema.simpleString()}"
        )
    return df.select(key, "split", "features")


def _layer_names(n_layers: int) -> list[str]:
    return [
        f"{prefix}_{index}"
        for prefix in ("encoder", "decoder")
        for index in range(1, n_layers // 2 + 1)
    ]


def load_network(spark: SparkSession, path: str, width: int = VECTOR_WIDTH) -> Network:
    """Load a network and validate its layer shapes against each other and the vector dimension ``width``.

    The table has one row per layer. With ``m`` biases, the weight from input ``i`` to output ``j`` is at ``i * m + j``.
    """
    layers_df = read_validated_parquet(spark, path, NETWORK_LAYERS_SCHEMA)
    table = (
        layers_df.filter(F.size("weights") + F.size("biases") <= MAX_PARAMETERS)
        .limit(MAX_LAYERS + 1)
        .toArrow()
    )
    actual_names = table["layer_name"].to_pylist()
    expected_names = _layer_names(len(table))
    if not expected_names or sorted(actual_names, key=str) != sorted(expected_names):
        raise SchemaError(
            f"{path} should hold as many encoder as decoder layers, but those that fit are {actual_names}"
        )
    widths, arrays = [width], []
    for name in expected_names:
        weights, biases = (
            table[column][actual_names.index(name)].values
            for column in ("weights", "biases")
        )
        if not 0 < len(weights) == widths[-1] * len(biases):
            raise SchemaError(
                f"{name} has {len(weights)} weights and {len(biases)} biases, but {widths[-1]} inputs"
            )
        widths.append(len(biases))
        arrays += [
            values.to_numpy(zero_copy_only=False) for values in (weights, biases)
        ]
    parameters = np.concatenate(arrays)
    if widths[-1] != width or not np.isfinite(parameters).all():
        raise SchemaError(
            f"{path} should have {width} outputs and finite values throughout"
        )
    return Network(tuple(widths), parameters)


def network_table(spark: SparkSession, network: Network) -> DataFrame:
    """Convert a network to a DataFrame in the format that ``load_network`` reads."""
    layers = network.layers()
    rows = [
        (name, weights.ravel().astype(np.float64), biases.astype(np.float64))
        for name, (weights, biases) in zip(
            _layer_names(len(layers)), layers, strict=True
        )
    ]
    return create_local_df(spark, rows, NETWORK_LAYERS_SCHEMA)


def encode_training_state(state: TrainingState) -> bytes:
    """Serialize ``state`` to bytes in NumPy's ``.npz`` format."""
    buffer, state_fields = io.BytesIO(), {
        name: value for name, value in vars(state).items() if name != "network"
    }
    np.savez(buffer, **vars(state.network), **state_fields)
    return buffer.getvalue()


def decode_training_state(content: bytes) -> TrainingState:
    """Deserialize a training state produced by ``encode_training_state``."""
    arrays = np.load(io.BytesIO(content))
    network = Network(tuple(arrays["widths"].tolist()), arrays["parameters"])
    losses = tuple(arrays["losses"].tolist())
    return TrainingState(
        network,
        arrays["mean_square"],
        arrays["movement"],
        float(arrays["n_steps"]),
        losses,
    )


def save_training_state(
    spark: SparkSession, checkpoint_dir: str, state: TrainingState
) -> None:
    """Write ``state`` to a checkpoint file named after its epoch count."""
    storage.write_bytes(
        spark,
        f"{checkpoint_dir}/epoch-{len(state.losses):08d}.npz",
        encode_training_state(state),
    )


def load_training_state(
    spark: SparkSession, checkpoint_dir: str
) -> TrainingState | None:
    """Load the latest checkpoint in ``checkpoint_dir``, or return ``None`` if there is none."""
    names = storage.list_names(spark, checkpoint_dir)
    return (
        decode_training_state(
            storage.read_bytes(spark, f"{checkpoint_dir}/{names[-1]}")
        )
        if names
        else None
    )
