"""Tests that lockstep training matches training each shard separately, using synthetic data."""

import numpy as np
import pytest

from jamflow.ml.lockstep import LockstepReplicas
from jamflow.ml.network import Adam, Network
from jamflow.ml.training import LocalTrainer, TrainingConfig


def random_network(*sizes: int) -> Network:
    rng = np.random.default_rng(0)
    layers = [
        (rng.normal(0, 0.3, shape), np.ones(shape[1]))
        for shape in zip(sizes, sizes[1:])
    ]
    return Network.from_layers(np.zeros(sizes[0]), np.ones(sizes[0]), layers)


@pytest.mark.parametrize(
    "hidden, quantile", [((64, 64), 0.5), ((32, 32), 0.9), ((), 0.5)]
)
def test_lockstep_matches_local_trainer_for_uneven_shards(hidden, quantile):
    network = random_network(12, *hidden, 1)
    config = TrainingConfig(quantile=quantile)
    rng = np.random.default_rng(1)
    initial_state = Adam.at_rest(network.weights)
    indices = [np.arange(size) for size in (2_500, 2_531, 0, 1, 31, 64)]
    inputs = [np.float32(rng.normal(size=(len(idx), 12))) for idx in indices]
    labels = [np.abs(features[:, 0]) for features in inputs]
    orders = [
        [config.shuffled(idx, n, epoch) for epoch in range(2)]
        for n, idx in enumerate(indices)
    ]

    replicas = LockstepReplicas(
        network, initial_state, len(indices), config.batch_size, quantile
    )
    results = replicas.fit(inputs, labels, orders, config.learning_rate)

    for shard, (history, optimizer) in enumerate(results):
        local_trainer = LocalTrainer(network, initial_state, config)
        for epoch, weights in zip(range(2), history, strict=True):
            for batch in local_trainer.batches(indices[shard], shard, epoch):
                local_trainer.step(inputs[shard][batch], labels[shard][batch])
            np.testing.assert_array_equal(weights, local_trainer.weights)
        np.testing.assert_equal(vars(optimizer), local_trainer.weighted_state(1))


def test_adam_flushes_inactive_moments_to_zero_to_avoid_subnormals():
    weights = np.ones(1, np.float32)
    gradient = np.zeros(1, np.float32)
    optimizer = Adam(np.float32([1e-3]), np.float32([1e-31]))
    for _ in range(20_000):
        optimizer.update(weights, gradient, 0.001)
        optimizer.forget_idle()
    assert optimizer.first == optimizer.second == 0
