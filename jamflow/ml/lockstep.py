"""Mini-batch Adam, vectorized across the shards of a task.

With batches of a few dozen rows, NumPy call overhead accounts for much of each step. The per-shard
network replicas are therefore stacked so that one call updates them all. Replicas are independent:
each ends with exactly the weights it would reach if trained alone. Networks that train on the same
batches share batch preparation, and small networks also share a stack.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from jamflow.ml.network import Adam, Network, chunks
from jamflow.ml.stacks import Learner, NetworkStack
from jamflow.shipping import register_module_by_value

register_module_by_value(__name__)

# Maximum number of batches to prefetch at a time.
_STEPS_AHEAD = 64

# Maximum number of weights in a shared stack. Beyond this size, call overhead is negligible.
_STACK_WEIGHTS = 131_072


class LockstepReplicas:
    """Single-precision replicas of a network and its optimizer, one per shard."""

    def __init__(
        self,
        network: Network,
        optimizer: Adam,
        n_replicas: int,
        batch_size: int,
        quantile: float,
    ):
        self._copies = n_replicas
        self._batch_size = batch_size
        self._starts = [(network, optimizer, quantile)]

    def add(self, network: Network, optimizer: Adam, quantile: float) -> None:
        """Add another network to train on the same batches."""
        self._starts.append((network, optimizer, quantile))

    def fit(
        self,
        inputs: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        epochs: Sequence[Iterable[np.ndarray]],
        *learning_rates: float,
    ) -> list[tuple[list[np.ndarray], Adam]]:
        """Train all replicas and return each one's per-epoch weights and final optimizer state.

        ``epochs`` holds the row indices for each shard and epoch, in training order.
        ``learning_rates`` has one entry per network. Results are ordered by network, then shard.
        """
        learners = [
            Learner(*initial, lr)
            for initial, lr in zip(self._starts, learning_rates, strict=True)
        ]
        stacks, slots = self._stacks(learners)
        epoch_iters = [iter(orders) for orders in epochs]
        batch_size = self._batch_size
        replica_keys = [
            (stack, slot, shard)
            for stack, slot in slots
            for shard in range(self._copies)
        ]
        history = {key: [] for key in replica_keys}
        states = {
            (stack, slot, shard): stack.optimizer_of(slot, shard)
            for stack, slot, shard in replica_keys
        }
        remaining = {
            shard: next(orders, None) for shard, orders in enumerate(epoch_iters)
        }
        while remaining := {
            shard: rows for shard, rows in remaining.items() if rows is not None
        }:
            if min_remaining := min(map(len, remaining.values())):
                steps = min(min_remaining // batch_size, _STEPS_AHEAD) or 1
                batches = self._batches(inputs, labels, remaining, steps)
                # An epoch's final partial batch does not fit the stack, so handle it separately.
                partial_batches = [
                    (s, inputs[s][r], labels[s][r])
                    for s, r in remaining.items()
                    if len(r) < batch_size
                ]
                for stack in stacks:
                    for batch in batches:
                        stack.fill_gradient(*batch)
                        for partial_batch in partial_batches:
                            stack.fill_gradient_of(*partial_batch)
                        stack.update()
                remaining = {
                    shard: rows[steps * batch_size :]
                    for shard, rows in remaining.items()
                }
            for shard, rows in remaining.items():
                if not len(rows):
                    for stack, slot in slots:
                        history[stack, slot, shard].append(
                            stack.weights[slot, shard].copy()
                        )
                        states[stack, slot, shard] = stack.optimizer_of(slot, shard)
                    remaining[shard] = next(epoch_iters[shard], None)
        return [(history[key], states[key]) for key in replica_keys]

    def _stacks(
        self, learners: Sequence[Learner]
    ) -> tuple[list[NetworkStack], list[tuple[NetworkStack, int]]]:
        """Group compatible learners and return the stacks and each learner's (stack, slot) pair."""
        groups, stacks, slots = {}, [], {}
        for index, learner in enumerate(learners):
            groups.setdefault(
                (learner.network.sizes, learner.optimizer.steps), []
            ).append(index)
        for indices in groups.values():
            capacity = _STACK_WEIGHTS // (
                self._copies * len(learners[indices[0]].network.weights)
            )
            for chunk in chunks(len(indices), max(capacity, 1)):
                members = [learners[index] for index in indices[chunk]]
                stacks.append(NetworkStack(members, self._copies, self._batch_size))
                slots |= {
                    index: (stacks[-1], slot)
                    for slot, index in enumerate(indices[chunk])
                }
        return stacks, [slots[index] for index in range(len(learners))]

    def _batches(
        self,
        inputs: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        left: dict[int, np.ndarray],
        steps: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build the next ``steps`` (inputs, labels) batches from the remaining rows in ``left``.

        Shards without enough rows for full batches get dummy batches filled with ones.
        """
        shape = (self._copies, steps, self._batch_size)
        n_rows = steps * self._batch_size
        batch_inputs = np.ones((*shape, inputs[0].shape[1] + 1), np.float32)
        batch_labels = np.ones(shape, np.float32)
        for shard, rows in left.items():
            if len(rows) >= n_rows:
                batch_indices = rows[:n_rows].reshape(shape[1:])
                batch_inputs[shard, ..., :-1] = inputs[shard].take(
                    batch_indices, axis=0
                )
                batch_labels[shard] = labels[shard].take(batch_indices)
        return list(
            zip(batch_inputs.swapaxes(0, 1), batch_labels.swapaxes(0, 1), strict=True)
        )
