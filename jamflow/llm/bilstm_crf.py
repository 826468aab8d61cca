"""NumPy implementation of a bidirectional LSTM with a CRF layer (Lample et al., 2016).

Inputs are batches of equal-length windows. Arrays are time-major with the batch axis last, so each
time step takes one matrix multiplication and a few vector operations for the whole batch.

``f``, ``i`` and ``o`` are the forget, input and output gates, and ``g`` is the candidate cell
state. A ``d_`` prefix denotes a gradient of the loss.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """BiLSTM-CRF weights. ``gates`` and ``output`` hold one matrix per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores with shape (time, tag, batch).

        Hidden states are scored as they are computed, since only training needs to retain them.
        """
        seq_len, batch_size = symbols.shape
        scores = np.full((seq_len, len(self.bias), batch_size), self.bias[:, None])
        for direction, order in ((1, slice(None, None, -1)), (0, slice(None))):
            for score, hidden in zip(
                scores[order], self._hidden_states(symbols[order], direction)
            ):
                score += self.output[direction] @ hidden
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute the negative log-likelihood of ``tags`` and its gradients for a batch."""
        cache: list[tuple] = []
        states = self._run(symbols, cache)
        loss, d_emissions, d_transitions = _crf_loss(
            self._emit(states), self.transitions, tags
        )
        units = self.output.shape[2]
        d_scores = _stack_bidirectional(d_emissions)
        d_outputs = self.output.mT @ d_scores
        d_gates = np.empty((len(cache), *cache[0][0].shape), dtype=states.dtype)
        d_states, d_cell = np.zeros_like(states), 0.0
        for t in reversed(range(len(cache))):
            gates, prev_cell, tanh_cell = cache[t]
            f, i, o, g = (gates[:, n * units : (n + 1) * units] for n in range(4))
            d_hidden = d_outputs[t] + d_states[t + 1, :, :units]
            d_cell = d_cell + d_hidden * o * (1 - tanh_cell**2)
            gate_grads = [
                d_cell * prev_cell,
                d_cell * g,
                d_hidden * tanh_cell,
                d_cell * i,
            ]
            np.concatenate(gate_grads, axis=1, out=d_gates[t])
            d_gates[t, :, :-units] *= 2 * gates[:, :-units] * (1 - gates[:, :-units])
            d_gates[t, :, -units:] *= 1 - g**2
            np.matmul(self.gates.mT, d_gates[t], out=d_states[t])
            d_cell = d_cell * f
        one_hot = np.eye(len(self.embedding), dtype=states.dtype)[
            _stack_bidirectional(symbols)
        ]
        return loss, Network(
            embedding=(d_states[:-1, :, units:] @ one_hot).sum(axis=(0, 1)).T,
            gates=(d_gates @ states[:-1].mT).sum(axis=0),
            output=(d_scores @ states[1:, :, :units].mT).sum(axis=0),
            bias=d_emissions.sum(axis=(0, 2)),
            transitions=d_transitions,
        )

    def _hidden_states(
        self, symbols: np.ndarray, direction: int
    ) -> Iterator[np.ndarray]:
        """Yield hidden states for one direction of :meth:`_run`, overwriting a single buffer."""
        units = self.output.shape[2]
        weights = self.gates[direction]
        state = np.zeros((weights.shape[1], symbols.shape[1]), dtype=weights.dtype)
        gates = np.empty((len(weights), symbols.shape[1]), dtype=weights.dtype)
        hidden = state[:units]
        cell = np.zeros_like(state[:units])
        sigmoid_gates = gates[:-units]
        f, i, o, g = np.split(gates, 4)
        for ids in symbols:
            state[units:] = self.embedding.take(ids, axis=0).T
            np.matmul(weights, state, out=gates)
            np.tanh(gates, out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            g *= i
            cell *= f
            cell += g
            np.tanh(cell, out=hidden)
            hidden *= o
            yield hidden

    def _run(self, symbols: np.ndarray, cache: list[tuple]) -> np.ndarray:
        """Run the forward pass, appending activations to ``cache`` for backpropagation.

        Return each step's previous hidden state concatenated with its input embedding.
        """
        units, (seq_len, batch_size) = self.output.shape[2], symbols.shape
        states = np.zeros(
            (seq_len + 1, 2, self.gates.shape[2], batch_size), dtype=self.gates.dtype
        )
        for t, ids in enumerate(symbols):
            states[t, 0, units:] = states[-2 - t, 1, units:] = self.embedding.T.take(
                ids, axis=1
            )
        cell = np.zeros_like(states[0, :, :units])
        sigmoid_slice = slice(0, 3 * units)
        f, i, o, g = (slice(n * units, (n + 1) * units) for n in range(4))
        for t in range(seq_len):
            gates = self.gates @ states[t]
            np.tanh(gates, out=gates)
            # The forget, input and output gates use a sigmoid, computed as (tanh + 1) / 2.
            sigmoid_gates = gates[:, sigmoid_slice]
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            prev_cell, cell = cell, gates[:, f] * cell
            cell += gates[:, i] * gates[:, g]
            tanh_cell = np.tanh(cell)
            np.multiply(gates[:, o], tanh_cell, out=states[t + 1, :, :units])
            cache.append((gates, prev_cell, tanh_cell))
        return states

    def _emit(self, states: np.ndarray) -> np.ndarray:
        hidden = states[1:, :, : self.output.shape[2]]
        scores = self.output[0] @ hidden[:, 0]
        for score, backward_hidden in zip(scores, hidden[::-1, 1]):
            score += self.output[1] @ backward_hidden + self.bias[:, None]
        return scores


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequences with shape (time, batch).

    ``transitions[i, j]`` is the score of the transition from tag i to tag j.
    """
    scores = emissions.copy()
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1][:, None] + transitions[:, :, None]).max(axis=0)
    tags = np.empty((len(scores), scores.shape[2]), dtype=np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for t in reversed(range(len(scores) - 1)):
        tags[t] = (transitions.T.take(tags[t + 1], axis=0) + scores[t].T).argmax(axis=1)
    return tags


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients using the scaled forward-backward algorithm.

    Each gradient is the expected counts minus the observed counts.
    """
    emissions = emissions - emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions)
    exp_trans = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scale = np.empty_like(exp_emissions[:, :1])
    for t in range(len(tags)):
        if t:
            forward[t] *= exp_trans.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    exp_emissions /= scale
    for t in reversed(range(1, len(tags))):
        backward[t - 1] = exp_trans @ (exp_emissions[t] * backward[t])
    observed = np.eye(len(exp_trans), dtype=exp_emissions.dtype)[tags].mT
    observed_trans = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    expected_trans = exp_trans * (forward[:-1] @ (exp_emissions * backward)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scale).sum()
        - (emissions * observed).sum()
        - (transitions * observed_trans).sum()
    )
    return loss, forward * backward - observed, expected_trans - observed_trans


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)
