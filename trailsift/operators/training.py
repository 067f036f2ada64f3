"""Distributed autoencoder training: RMSProp within shards, and model averaging with momentum across them.

One Spark job per mini-batch would be nearly all overhead. Instead, in each round every shard starts from the shared
network and trains on one chunk, and the resulting networks and optimiser states are averaged. Averaging reduces noise
but moves no further than a single shard did, so the next round's start is extrapolated along the last update (Chen
and Huo, "Scalable training of deep learning machines by incremental block training with intra-block parallel
optimization and blockwise model-update filtering", 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trailsift.frames import create_local_df
from trailsift.operators.averaging import mean_over_rows
from trailsift.operators.network import HIDDEN_WIDTHS, Network, to_matrix
from trailsift.operators.reconstruction import CHUNK_ROWS
from trailsift.operators.shards import ShardedDataset

MAX_BATCH_SIZE = 8192

# Precision of each mini-batch's forward and backward pass. Its rounding error is far below the sampling noise.
# Parameters, their updates and their means are always doubles.
BATCH_PRECISION = np.float32

# Fraction of the previous round's update added at the start of a round. Early updates are large and would saturate the
# sigmoids if extrapolated, so momentum is zero for ``WARM_UP_STEPS`` mini-batches and then ramps up over the same
# number of steps.
MOMENTUM = 0.85
WARM_UP_STEPS = 32

# RMSProp's decay rate for the moving average of squared gradients, and the term that prevents division by zero.
DECAY = 0.9
EPSILON = 1e-10

# Parameters are updated in blocks of this size, so that each block stays in the CPU cache across all passes.
UPDATE_BLOCK = 1 << 14


@dataclass(frozen=True)
class TrainingConfig:
    """The learning rate, number of epochs and mini-batch size of a training run."""

    rate: float = 0.01
    epochs: int = 20
    batch_size: int = 256

    def __post_init__(self) -> None:
        if not (
            self.rate > 0
            and self.epochs >= 1
            and 1 <= self.batch_size <= MAX_BATCH_SIZE
        ):
            raise ValueError(
                f"{self} needs a positive rate, an epoch, and batches of 1 to {MAX_BATCH_SIZE} vectors"
            )

    @classmethod
    def parse(cls, text: str) -> TrainingConfig:
        """Parse ``rate,epochs,batch``, such as ``0.01,20,256``."""
        rate, epochs, batch_size = text.split(",")
        return cls(float(rate), int(epochs), int(batch_size))

    @property
    def tag(self) -> str:
        """The name under which the run's results are stored."""
        return f"{self.rate}-{self.epochs}-{self.batch_size}"


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True, eq=False)
class TrainingState:
    """The state needed to resume training.

    Holds the network, RMSProp's mean squared gradients, the last round's parameter update, the average number of
    mini-batches run per shard, and the loss of each completed epoch.
    """

    network: Network
    mean_square: np.ndarray
    movement: np.ndarray
    n_steps: float = 0.0
    losses: tuple[float, ...] = ()

    @classmethod
    def starting_from(cls, network: Network) -> TrainingState:
        """Create the initial state for ``network``, before any update."""
        return cls(
            network,
            np.zeros_like(network.parameters),
            np.zeros_like(network.parameters),
        )

    @property
    def momentum(self) -> float:
        """The fraction of ``movement`` added to the parameters at the start of the next round."""
        return MOMENTUM * min(max(self.n_steps / WARM_UP_STEPS - 1, 0), 1)


def init_training_state(
    shards: ShardedDataset, hidden: Sequence[int] = HIDDEN_WIDTHS, seed: int = 0
) -> TrainingState:
    """Create a training state with a randomly initialised network."""
    return TrainingState.starting_from(Network.random(shards.width, hidden, seed))


def rmsprop_update(
    parameters: np.ndarray,
    mean_square: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Update ``parameters`` and ``mean_square`` in place. ``gradient`` is overwritten with the subtracted step."""
    for start in range(0, len(parameters), UPDATE_BLOCK):
        values, squares, step = (
            array[start : start + UPDATE_BLOCK]
            for array in (parameters, mean_square, gradient)
        )
        buffer = np.square(step)
        buffer *= 1 - DECAY
        squares *= DECAY
        squares += buffer
        step /= np.sqrt(np.add(squares, EPSILON, out=buffer), out=buffer)
        step *= learning_rate
        values -= step


def mini_batches(
    n_vectors: int, batch_size: int, seed: Sequence[int]
) -> list[np.ndarray]:
    """Shuffle a chunk's vector indices and split them into batches of ``batch_size``. Any partial batch comes first."""
    indices = np.random.default_rng(seed).permutation(n_vectors)
    return np.split(
        indices, range((n_vectors - 1) % batch_size + 1, n_vectors, batch_size)
    )


def train_round(
    shards: ShardedDataset,
    round_no: int,
    state: TrainingState,
    settings: TrainingConfig,
    seed: int = 0,
) -> tuple[TrainingState, float]:
    """Train for one round and return the new state and the total loss, measured as each vector is processed."""
    widths = state.network.widths
    epoch = len(state.losses)

    def train_chunk(shard: int, features: pa.Array, shared: np.ndarray) -> np.ndarray:
        result = np.append(shared, [0, 0])
        (parameters, mean_square), totals = result[:-2].reshape(2, -1), result[-2:]
        network = Network(widths, parameters)
        for rows in mini_batches(
            len(features), settings.batch_size, [seed, epoch, round_no, shard]
        ):
            loss, step = network.loss_and_gradient(
                to_matrix(features.take(rows), network.width, BATCH_PRECISION)
            )
            if len(rows) < min(settings.batch_size, len(features)):
                # Scale down a partial batch so that its vectors carry no more weight than those of a full batch.
                step *= len(rows) / settings.batch_size
            rmsprop_update(parameters, mean_square, step, settings.rate)
            totals += 1, loss * len(rows) / len(features)
        # RMSProp oscillates around the minimum, in phase across all shards. Undo half the last step to end near it.
        parameters += step / 2
        return result

    before = state.network.parameters
    start = np.stack([before + state.momentum * state.movement, state.mean_square])
    n_vectors, mean = shards.average(round_no, train_chunk, start)
    (after, mean_square), (n_steps, loss) = mean[:-2].reshape(2, -1), mean[-2:].tolist()
    if not np.isfinite(loss):
        raise OverflowError(
            "the loss is not finite; scale the vectors into the range of a float"
        )
    updated = TrainingState(
        Network(widths, after),
        mean_square,
        after - before,
        state.n_steps + n_steps,
        state.losses,
    )
    return updated, n_vectors * loss


def train_epoch(
    shards: ShardedDataset,
    state: TrainingState,
    settings: TrainingConfig,
    seed: int = 0,
) -> TrainingState:
    """Train on every vector once, round by round, and append the epoch's mean loss to the state."""
    total_loss = 0.0
    for round_no in range(len(shards.rounds)):
        state, loss = train_round(shards, round_no, state, settings, seed)
        total_loss += loss
    return replace(state, losses=(*state.losses, total_loss / shards.n_vectors))


def fit_shards(
    shards: ShardedDataset,
    settings: TrainingConfig,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
    seed: int = 0,
) -> TrainingState:
    """Train a new autoencoder on an already sharded dataset."""
    state = init_training_state(shards, hidden, seed)
    for _ in range(settings.epochs):
        state = train_epoch(shards, state, settings, seed)
    return state


def loss_history(spark: SparkSession, state: TrainingState) -> DataFrame:
    """Return the ``loss`` of each ``epoch``, numbered from 1."""
    return create_local_df(spark, enumerate(state.losses, 1), "epoch int, loss double")


def mean_vector(vectors: DataFrame, width: int) -> np.ndarray | None:
    """Return the mean of valid vectors, or None if there are none. This is the best constant reconstruction."""

    def chunk_mean(chunk: pa.RecordBatch, _shared: np.ndarray) -> np.ndarray:
        return to_matrix(chunk["features"], width).mean(axis=0)

    return mean_over_rows(
        vectors.select("features"), CHUNK_ROWS, chunk_mean, width, np.zeros(0)
    )[1]


def fine_tune(
    vectors: DataFrame, network: Network, n_steps: int, learning_rate: float
) -> tuple[TrainingState, int]:
    """Run ``n_steps`` full-batch gradient updates on valid ``vectors``, and return the state and the vector count.

    The gradient is a plain sum, so it is computed in parallel across all input partitions. The state records the loss
    before the first update and after each update, or no losses if the input is empty.
    """
    widths = network.widths
    features = vectors.select("features")

    def chunk_gradient(chunk: pa.RecordBatch, shared: np.ndarray) -> np.ndarray:
        local_network = Network(widths, shared)
        return np.hstack(
            local_network.loss_and_gradient(local_network.inputs(chunk["features"]))
        )

    parameters = network.parameters.copy()
    state = TrainingState.starting_from(Network(widths, parameters))
    for step in range(n_steps + 1):
        n_vectors, mean = mean_over_rows(
            features, CHUNK_ROWS, chunk_gradient, 1 + len(parameters), parameters
        )
        if not n_vectors:
            break
        state = replace(state, losses=(*state.losses, float(mean[0])))
        if step < n_steps:
            rmsprop_update(parameters, state.mean_square, mean[1:], learning_rate)
    return state, n_vectors
