"""The autoencoder's parameters, and the matrix arithmetic that tasks apply to their batches of vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The widths of the encoder's layers; the decoder mirrors them back to the input's width.
HIDDEN_WIDTHS = (256, 128)

# Start values have this standard deviation over the root of the layer's inputs. Much more saturates the
# sigmoids, and with much less the network only learns the mean vector.
INIT_GAIN = 3.0

# A network is broadcast to every executor, so its size is limited: 256 MB in double precision.
MAX_PARAMETERS = 32_000_000


def autoencoder_widths(
    width: int, hidden: Sequence[int] = HIDDEN_WIDTHS
) -> tuple[int, ...]:
    """The layer widths of an autoencoder for vectors of ``width`` cells, input first."""
    return width, *hidden, *hidden[-2::-1], width


def network_size(widths: Sequence[int]) -> int:
    """The weights and biases of a network with these layer widths."""
    return sum((n_in + 1) * n_out for n_in, n_out in pairwise(widths))


def count_parameters(widths: Sequence[int]) -> int:
    """The ``network_size``, which must be small enough to broadcast."""
    count = network_size(widths)
    if count > MAX_PARAMETERS:
        excess = f"layers of {list(widths)} cells take {count} parameters, over the {MAX_PARAMETERS} allowed"
        raise ValueError(f"{excess}; fold the vectors into fewer cells")
    return count


def to_matrix(
    features: pa.Array, width: int, precision: type = np.float64
) -> np.ndarray:
    """An Arrow column of usable dense or sparse vectors as a matrix with a row for each."""
    if not pa.types.is_struct(features.type):
        return (
            features.flatten()
            .to_numpy()
            .astype(precision, copy=False)
            .reshape(len(features), width)
        )
    indices = features.field("indices")
    values = features.field("values")
    rows = np.repeat(np.arange(len(features)), np.diff(indices.offsets))
    matrix = np.zeros((len(features), width), precision)
    matrix[rows, indices.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


@dataclass(frozen=True, eq=False)
class Network:
    """Sigmoid layers of the given ``widths``, input first. ``parameters`` holds each one's weights, then biases."""

    widths: tuple[int, ...]
    parameters: np.ndarray

    def __post_init__(self) -> None:
        if self.parameters.shape != (count_parameters(self.widths),):
            raise ValueError(
                f"{self.parameters.size} parameters don't fit layers of {list(self.widths)} cells"
            )

    @classmethod
    def random(
        cls,
        width: int,
        hidden: Sequence[int] = HIDDEN_WIDTHS,
        seed: int = 0,
        gain: float = INIT_GAIN,
    ) -> Network:
        """A fresh autoencoder for vectors of ``width`` cells, with normal start values."""
        widths = autoencoder_widths(width, hidden)
        network = cls(
            widths,
            np.random.default_rng(seed).standard_normal(count_parameters(widths)),
        )
        for weights, biases in network.layers():
            deviation = min(1.0, gain / len(weights) ** 0.5)
            weights *= deviation
            biases *= deviation
        return network

    @property
    def width(self) -> int:
        """The cells of an input vector."""
        return self.widths[0]

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's weights, by input and output, and biases, as views of ``parameters``."""
        layers, start = [], 0
        for n_in, n_out in pairwise(self.widths):
            block = self.parameters[start : start + (n_in + 1) * n_out].reshape(
                n_in + 1, n_out
            )
            layers.append((block[:-1], block[-1]))
            start += block.size
        return layers

    def inputs(self, features: pa.Array) -> np.ndarray:
        """An Arrow column of vectors as a matrix of the network's width."""
        return to_matrix(features, self.width)

    def activations(
        self, inputs: np.ndarray, n_layers: int | None = None
    ) -> list[np.ndarray]:
        """``inputs``, and the outputs of all layers or of the first ``n_layers``."""
        return _forward_pass(inputs, self.layers()[:n_layers])

    def encode(self, inputs: np.ndarray) -> np.ndarray:
        """The outputs of the middle layer."""
        return self.activations(inputs, len(self.widths) // 2)[-1]

    def reconstruct(self, inputs: np.ndarray) -> np.ndarray:
        """The outputs of the last layer."""
        return self.activations(inputs)[-1]

    def loss_and_gradient(self, inputs: np.ndarray) -> tuple[float, np.ndarray]:
        """The mean squared reconstruction error over all cells, and its gradient laid out like ``parameters``.

        The layers are computed in the precision of ``inputs``. So that large cells don't overflow it, vectors and
        errors are brought within about 1 on the way in, and the results are scaled back as doubles (Micikevicius et
        al., "Mixed precision training", 2018).
        """
        # A batch of sparse vectors touches few of the first layer's rows.
        filled = np.flatnonzero((inputs != 0).any(axis=0))
        units = inputs.take(filled, axis=1)
        sizes = np.abs(units).max(axis=1, keepdims=True, initial=1)
        units /= sizes

        layers = Network(
            self.widths, self.parameters.astype(inputs.dtype, copy=False)
        ).layers()
        sums = units @ layers[0][0][filled]
        with np.errstate(over="ignore"):
            sums *= sizes
        outputs = _forward_pass(_sigmoid(sums, layers[0][1]), layers[1:])
        slope = outputs[-1] - inputs
        largest = float(sizes.max())
        slope /= largest
        loss = float(np.vdot(slope, slope)) / inputs.size * largest**2

        gradient = Network(self.widths, np.empty(len(self.parameters), inputs.dtype))
        for index, (by_weight, by_bias) in reversed(list(enumerate(gradient.layers()))):
            spent = outputs.pop()
            slope *= spent
            slope *= np.subtract(1, spent, out=spent)
            slope.sum(axis=0, out=by_bias)
            if index:
                np.matmul(outputs[-1].T, slope, out=by_weight)
                slope = slope @ layers[index][0].T
            else:
                slope *= sizes
                by_weight.fill(0)
                by_weight[filled] = units.T @ slope
        return loss, np.multiply(
            gradient.parameters, 2 * largest / inputs.size, dtype=np.float64
        )


def _sigmoid(sums: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """A layer's outputs, in the place of its weighted ``sums``."""
    with np.errstate(over="ignore"):
        np.exp(np.subtract(-biases, sums, out=sums), out=sums)
    sums += 1
    return np.reciprocal(sums, out=sums)


def _forward_pass(
    inputs: np.ndarray, layers: Sequence[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    outputs = [inputs]
    for weights, biases in layers:
        outputs.append(_sigmoid(outputs[-1] @ weights, biases))
    return outputs
