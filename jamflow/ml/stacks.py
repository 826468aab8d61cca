"""Vectorized :mod:`jamflow.ml.network` operations over many small batches.

On small batches, bias addition, gradient summation and array allocation cost more than the matrix
multiplications. Each layer's inputs therefore end in a column of ones, which fuses the bias and its
gradient into the matmul, and every NumPy call is bound once to preallocated buffers.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from jamflow.ml.network import (
    CHUNK_ROWS,
    Adam,
    Network,
    absolute_errors,
    aligned_zeros,
    backward,
    forward,
)
from jamflow.shipping import register_module_by_value

register_module_by_value(__name__)

# Rows per matmul when scoring a chunk. This size avoids repacking the matrices.
_SCORING_BATCH_ROWS = 128

# Enough random rows to expose any rounding difference.
_PROBE_ROWS = 128

# Matrices with at most this many rows or columns use kernels with a different summation order.
_NARROW_LAYER_WIDTH = 8


class Learner(NamedTuple):
    """A network's initial weights, optimizer state and hyperparameters."""

    network: Network
    optimizer: Adam
    quantile: float
    rate: float


class NetworkStack:
    """Stacked float32 replicas of learners with the same layer sizes and optimizer step count.

    Arrays are indexed by learner, then by replica.
    """

    def __init__(self, learners: Sequence[Learner], num_replicas: int, batch_size: int):
        self._network = learners[0].network
        self._learners = learners
        shape = (len(learners), num_replicas, len(self._network.weights))
        self.weights, first_moment, second_moment, self._gradient = (
            aligned_zeros(*shape) for _ in range(4)
        )
        for index, (network, optimizer, _, _) in enumerate(learners):
            self.weights[index] = network.weights
            first_moment[index], second_moment[index] = (
                optimizer.first,
                optimizer.second,
            )
        self._optimizer = Adam(first_moment, second_moment, learners[0].optimizer.steps)
        learning_rates = [learner.rate for learner in learners]
        self._step = self._optimizer.bind(self.weights, self._gradient, learning_rates)
        self._forward = _ForwardPass(
            self._network, self.weights, (*shape[:2], batch_size)
        )
        # Column-by-row matmul is slow in NumPy, so pad the output gradient with a column of zeros.
        self._padded_slope = np.moveaxis(
            aligned_zeros(2, *shape[:2], batch_size), 0, -1
        )
        self._slope = self._padded_slope[..., 0]
        self._backward = list(self._backward_calls(batch_size))

    def fill_gradient(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Compute gradients for a full batch per replica. ``inputs`` must end in a ones column."""
        np.subtract(self._forward(inputs), labels, self._slope)
        for call in self._backward:
            call()

    def fill_gradient_of(
        self, copy: int, inputs: np.ndarray, labels: np.ndarray
    ) -> None:
        """Overwrite one replica's gradients using a batch of any size, without the ones column."""
        replicas = zip(
            self._learners, self.weights[:, copy], self._gradient[:, copy], strict=True
        )
        for (network, _, quantile, _), weights, gradient in replicas:
            layers = network.layers(weights)
            backward(
                layers,
                forward(layers, inputs),
                labels,
                network.layers(gradient),
                quantile,
            )

    def update(self) -> None:
        """Apply one optimizer step to all replicas. This invalidates the gradients."""
        self._step()
        self._optimizer.forget_idle()

    def optimizer_of(self, learner_index: int, copy: int) -> Adam:
        """Return a snapshot of one replica's optimizer state."""
        optimizer = self._optimizer
        index = (learner_index, copy)
        return Adam(
            optimizer.first[index].copy(),
            optimizer.second[index].copy(),
            optimizer.steps,
        )

    def _backward_calls(self, batch_size: int) -> Iterator[Callable]:
        network = self._network
        activations = self._forward.results
        grad = self._slope
        layers = network.layers(self.weights)
        layer_grads = _get_augmented_matrices(network, self._gradient)
        quantile_offsets = np.float32(
            [1 - 2 * learner.quantile for learner in self._learners]
        )
        yield partial(np.sign, grad, grad)
        if quantile_offsets.any():
            yield partial(np.add, grad, quantile_offsets[:, None, None], grad)
        yield partial(np.divide, grad, np.array(batch_size, np.float32), grad)
        last_activation = activations[-1][..., : network.sizes[-2]]
        yield partial(
            np.matmul, last_activation.mT, grad[..., None], layer_grads[-1][..., :-1, :]
        )
        yield partial(np.add.reduce, grad, axis=-1, out=layer_grads[-1][..., -1, 0])

        grad = self._padded_slope
        mask_buffer = aligned_zeros(
            max(activation.size for activation in activations), dtype=np.uint32
        )
        for depth in range(len(layers) - 1, 0, -1):
            activation, num_units, weights_t = (
                activations[depth],
                network.sizes[depth],
                layers[depth][0].mT,
            )
            if grad is self._padded_slope:
                padded = aligned_zeros(*weights_t.shape[:2], 2, num_units)
                yield partial(np.copyto, padded[..., :1, :], weights_t)
                weights_t = padded
            elif self._forward.has_ones and _is_transpose_exact(
                batch_size, *weights_t.shape[-2:]
            ):
                grad_t = aligned_zeros(*grad.mT.shape)
                yield partial(np.copyto, grad_t, grad.mT)
                grad = grad_t.mT
            input_grad = aligned_zeros(*activation.shape)
            yield partial(np.matmul, grad, weights_t, input_grad[..., :num_units])
            # Mask inactive ReLU units through a uint32 view to avoid casting booleans.
            grad_bits = input_grad.ravel().view(np.uint32)
            relu_mask = mask_buffer[: input_grad.size]
            yield partial(np.sign, activation.ravel().view(np.uint32), relu_mask)
            yield partial(np.multiply, grad_bits, relu_mask, grad_bits)
            grad = input_grad[..., :num_units]
            inputs = activations[depth - 1]
            layer_grad = layer_grads[depth - 1]
            yield partial(
                np.matmul, inputs.mT, grad, layer_grad[..., : inputs.shape[-1], :]
            )
            if not self._forward.has_ones:
                yield partial(np.einsum, "lcru->lcu", grad, out=layer_grad[..., -1, :])


def compute_errors_by_version(
    network: Network,
    weight_versions: Sequence[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield per-row float32 absolute errors for each version of the network's weights."""
    if not weight_versions:
        return
    num_chunked_rows = len(labels) - len(labels) % CHUNK_ROWS
    weights = aligned_zeros(len(network.weights))
    shape = (CHUNK_ROWS // _SCORING_BATCH_ROWS, _SCORING_BATCH_ROWS)
    if not _adds_in_order(network, _SCORING_BATCH_ROWS):
        shape = (CHUNK_ROWS,)
    blocks = np.ones(
        (num_chunked_rows // CHUNK_ROWS, *shape, inputs.shape[1] + 1), np.float32
    )
    blocks[..., :-1] = inputs[:num_chunked_rows].reshape(-1, *shape, inputs.shape[1])
    predict = _ForwardPass(network, weights, shape)
    layers = network.layers(weights)
    outputs = aligned_zeros(len(blocks), *shape)
    for version in weight_versions:
        weights[:] = version
        for index, block in enumerate(blocks):
            outputs[index] = predict(block)
        remainder_errors = absolute_errors(
            layers, inputs[num_chunked_rows:], labels[num_chunked_rows:]
        )
        yield np.concatenate(
            [np.abs(outputs.ravel() - labels[:num_chunked_rows]), remainder_errors]
        )


class _ForwardPass:
    """A preallocated :func:`forward` for a fixed batch ``shape``, using the current ``weights``.

    Inputs must end in a ones column. ``results`` holds each layer's inputs from the last call.
    """

    def __init__(self, network: Network, weights: np.ndarray, shape: tuple[int, ...]):
        *hidden_layers, output_layer = _get_augmented_matrices(network, weights)
        self.has_ones = _adds_in_order(network, shape[-1])
        self.results = [
            aligned_zeros(*shape, size + self.has_ones) for size in network.sizes[:-1]
        ]
        self._outputs = aligned_zeros(*shape)
        self._calls = []
        zeros = aligned_zeros(max(activation.size for activation in self.results))
        for layer, (inputs, activation) in zip(
            hidden_layers, pairwise(self.results), strict=True
        ):
            if self.has_ones:
                activation[..., -1] = 1
                self._calls.append(
                    partial(np.matmul, inputs, layer, activation[..., :-1])
                )
            else:
                self._calls.append(
                    partial(np.matmul, inputs, layer[..., :-1, :], activation)
                )
                self._calls.append(
                    partial(np.add, activation, layer[..., -1:, :], activation)
                )
            flat = activation.ravel()
            self._calls.append(partial(np.maximum, flat, zeros[: len(flat)], out=flat))
        last_activation = self.results[-1][..., : network.sizes[-2]]
        outputs = self._outputs
        self._calls.append(
            partial(
                np.matmul,
                last_activation,
                output_layer[..., :-1, :],
                outputs[..., None],
            )
        )
        self._calls.append(partial(np.add, outputs, output_layer[..., -1, :], outputs))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        self.results[0][...] = inputs if self.has_ones else inputs[..., :-1]
        for call in self._calls:
            call()
        return self._outputs


def _adds_in_order(network: Network, rows: int) -> bool:
    """Check whether fusing the hidden-layer biases into the matmul gives identical results.

    This depends on the summation order of this CPU's matrix kernels. If the results differ, the
    biases are added separately, because training would amplify the rounding differences.
    """
    if len(network.sizes) == 2 or min(rows, *network.sizes[:-1]) <= _NARROW_LAYER_WIDTH:
        return False
    randn = partial(np.random.default_rng(0).standard_normal, dtype=np.float32)
    for fan_in, fan_out in pairwise(network.sizes[:-1]):
        layer = randn((fan_in + 1, fan_out))
        inputs, grad = (
            randn((math.ceil(_PROBE_ROWS / rows), rows, n)) for n in (fan_in, fan_out)
        )
        augmented = np.insert(inputs, fan_in, 1, axis=-1)
        fused = [augmented @ layer, augmented.mT @ grad]
        unfused = [
            inputs @ layer[:-1] + layer[-1],
            inputs.mT @ grad,
            grad.sum(1, keepdims=True),
        ]
        if not np.array_equal(np.hstack(fused), np.hstack(unfused)):
            return False
    return True


def _is_transpose_exact(rows: int, fan_out: int, fan_in: int) -> bool:
    """Check whether the faster column-major gradient layout backpropagates identical values."""
    randn = partial(np.random.default_rng(0).standard_normal, dtype=np.float32)
    grad = randn((rows, fan_out))
    weights_t = randn((fan_in, fan_out)).T
    return np.array_equal(grad @ weights_t, np.asfortranarray(grad) @ weights_t)


def _get_augmented_matrices(network: Network, weights: np.ndarray) -> list[np.ndarray]:
    """Return a view of each layer's weight matrix with the bias as its last row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(network.sizes)]
    parts = np.split(
        weights, np.cumsum([math.prod(shape) for shape in shapes]), axis=-1
    )
    return [
        part.reshape(*part.shape[:-1], *shape) for part, shape in zip(parts, shapes)
    ]
