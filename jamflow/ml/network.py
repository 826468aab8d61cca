"""The arithmetic of a small dense network, as tasks apply it to their own rows."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from jamflow.operators.statistics import MIN_DEVIATION
from jamflow.shipping import register_module_by_value

register_module_by_value(__name__)

# Each layer's matrix and bias.
Layers = list[tuple[np.ndarray, np.ndarray]]

_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.999
_EPSILON = 1e-7

CHUNK_ROWS = 1_024

_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class Network:
    """Input moments, ReLU layers and a linear output.

    ``sizes`` runs from the inputs to the output. All parameters lie in the one vector ``weights``,
    so that optimizing and averaging need not know about layers.
    """

    means: np.ndarray
    variances: np.ndarray
    sizes: tuple[int, ...]
    weights: np.ndarray

    @classmethod
    def from_layers(
        cls, means: Sequence, variances: Sequence, layers: Layers
    ) -> "Network":
        """Build a network, checking that its parts fit together and are finite."""
        sizes = (len(means), *(len(bias) for _, bias in layers))
        shapes = [matrix.shape for matrix, _ in layers]
        chained = bool(layers) and shapes == list(pairwise(sizes)) and sizes[-1] == 1
        if not chained or len(variances) != len(means):
            raise ValueError(
                f"Layers {shapes} do not lead from {len(means)} inputs to one output"
            )
        weights = np.concatenate([part.ravel() for layer in layers for part in layer])
        means, variances = np.array([means, variances], dtype=float)
        if (
            not np.isfinite([*means, *variances, *weights]).all()
            or (variances < 0).any()
        ):
            raise ValueError(
                "A network needs finite numbers, and variances of 0 or more"
            )
        return cls(means, variances, sizes, weights)

    def layers(self, weights: np.ndarray | None = None) -> Layers:
        """Views, layer by layer, of a parameter vector or a stack of them; by default its own."""
        rest = self.weights if weights is None else weights
        layers = []
        for inputs, units in pairwise(self.sizes):
            matrix, bias, rest = np.split(
                rest, [inputs * units, (inputs + 1) * units], axis=-1
            )
            layers.append((matrix.reshape(*matrix.shape[:-1], inputs, units), bias))
        return layers

    def blind_to(self, place: int) -> "Network":
        """A copy that ignores one input, as if that always stood at its mean."""
        blind = replace(self, weights=self.weights.copy())
        first_matrix, _ = blind.layers()[0]
        first_matrix[place] = 0
        return blind

    def standardize(self, features: np.ndarray) -> np.ndarray:
        """Scale raw features with the network's moments."""
        return (features - self.means) / np.maximum(
            np.sqrt(self.variances), MIN_DEVIATION
        )

    def predict(
        self, features: np.ndarray, shift: np.ndarray | None = None
    ) -> np.ndarray:
        """One output per row of raw features."""
        return forward(self.layers(), self.standardize(features), shift)[-1][:, 0]


@dataclass
class Adam:
    """The state of the Adam optimizer (Kingma and Ba, 2015)."""

    first: np.ndarray
    second: np.ndarray
    steps: int = 0

    @classmethod
    def at_rest(cls, weights: np.ndarray) -> "Adam":
        """The state before the first update."""
        return cls(np.zeros_like(weights), np.zeros_like(weights))

    def update(self, weights: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Move ``weights`` one step, in place."""
        self.steps += 1
        move = gradient - self.first
        move *= 1 - _FIRST_DECAY
        self.first += move
        np.square(gradient, out=move)
        move -= self.second
        move *= 1 - _SECOND_DECAY
        self.second += move
        root = self.second / (1 - _SECOND_DECAY**self.steps)
        np.sqrt(root, out=root)
        root += _EPSILON
        np.multiply(self.first, rate / (1 - _FIRST_DECAY**self.steps), out=move)
        move /= root
        weights -= move

    def bind(
        self, weights: np.ndarray, gradient: np.ndarray, rates: Sequence[float]
    ) -> Callable:
        """:meth:`update` for many steps on the same arrays, with a rate for each leading index.

        A step makes no arrays and converts no constants, and it overwrites the gradient.
        """
        first = self.first
        second = self.second
        pairs = list(zip(self.first, gradient))
        constants = (1 - _FIRST_DECAY, 1 - _SECOND_DECAY, _EPSILON, 0)
        first_pull, second_pull, epsilon, factor = (
            np.array(c, first.dtype) for c in constants
        )
        root = aligned_zeros(*first.shape, dtype=first.dtype)

        def step() -> None:
            self.steps += 1
            np.subtract(gradient, first, root)
            np.add(first, np.multiply(root, first_pull, root), first)
            np.subtract(np.multiply(gradient, gradient, root), second, root)
            np.add(second, np.multiply(root, second_pull, root), second)
            factor[()] = 1 - _SECOND_DECAY**self.steps
            np.sqrt(
                second if factor.item() == 1 else np.divide(second, factor, root), root
            )
            np.add(root, epsilon, root)
            for rate, (moment, move) in zip(rates, pairs):
                factor[()] = rate / (1 - _FIRST_DECAY**self.steps)
                np.multiply(moment, factor, move)
            np.subtract(weights, np.divide(gradient, root, gradient), weights)

        return step

    def forget_idle(self) -> None:
        """Now and then, zero the moments of idle units: as subnormal numbers they would be slow."""
        if self.steps % 64 == 0:
            self.first *= np.abs(self.first) >= 1e-20
            self.second *= self.second >= 1e-32


def forward(
    layers: Layers, inputs: np.ndarray, shift: np.ndarray | None = None
) -> list[np.ndarray]:
    """The inputs and each layer's result. ``shift`` is added to the first layer's sums."""
    results = [inputs]
    for depth, (matrix, bias) in enumerate(layers, start=1):
        sums = results[-1] @ matrix
        sums += bias if shift is None or depth > 1 else bias + shift
        results.append(np.maximum(sums, 0, out=sums) if depth < len(layers) else sums)
    return results


def backward(
    layers: Layers,
    results: list[np.ndarray],
    labels: np.ndarray,
    gradient: Layers,
    quantile: float = 0.5,
) -> np.ndarray:
    """Fill ``gradient`` for the mean absolute error; return its slope at the first layer's sums.

    A ``quantile`` above 0.5 tilts the error, so that too low an output costs more than too high.
    """
    slope = (np.sign(results[-1] - labels[:, None]) + (1 - 2 * quantile)) / len(labels)
    for depth in reversed(range(len(layers))):
        np.matmul(results[depth].T, slope, out=gradient[depth][0])
        slope.sum(axis=0, out=gradient[depth][1])
        if depth:
            slope = (slope @ layers[depth][0].T) * (results[depth] > 0)
    return slope


def absolute_errors(
    layers: Layers,
    inputs: np.ndarray,
    labels: np.ndarray,
    shift: np.ndarray | None = None,
) -> np.ndarray:
    """Each row's absolute error."""
    errors = np.empty(len(labels))
    for rows in chunks(len(labels)):
        outputs = forward(layers, inputs[rows], None if shift is None else shift[rows])[
            -1
        ]
        errors[rows] = np.abs(outputs[:, 0] - labels[rows])
    return errors


def chunks(rows: int, size: int = CHUNK_ROWS) -> list[slice]:
    """Consecutive slices of ``rows`` rows. The default size keeps a layer's results in cache."""
    return [slice(start, start + size) for start in range(0, rows, size)]


def aligned_zeros(*shape: int, dtype: type | np.dtype = np.float32) -> np.ndarray:
    """Zeros that begin on a cache line, where vector instructions are fastest."""
    size = np.dtype(dtype).itemsize * math.prod(shape)
    raw = np.zeros(size + _CACHE_LINE_BYTES, np.uint8)
    return raw[-raw.ctypes.data % _CACHE_LINE_BYTES :][:size].view(dtype).reshape(shape)
