"""Test that trials sharing batches and optimizer steps match individual fits, on synthetic data."""

from dataclasses import replace
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from jamflow.ml import lockstep, stacks, training
from jamflow.ml.network import Adam, absolute_errors
from jamflow.ml.training import LocalTrainer, TrainingConfig
from tests.test_lockstep import random_network


@pytest.fixture(params=["as this processor adds", "biases apart"])
def either_order(request, monkeypatch):
    if request.param == "biases apart":
        monkeypatch.setattr(stacks, "_adds_in_order", lambda *_: False)


def make_shard_matrices(*sizes: int) -> dict[int, np.ndarray]:
    """Build shard matrices of 11 features, a label and a fold. Every fifth row is for validation."""
    rng = np.random.default_rng(2)
    return {
        3 * n: np.column_stack([rng.normal(size=(size, 12)), np.arange(size) % 5 == 0])
        for n, size in enumerate(sizes)
    }


def make_two_epoch_work(
    config: TrainingConfig, steps: int = 0
) -> training._TrialWorkItem:
    network = random_network(11, *config.hidden, 1)
    optimizer = replace(Adam.at_rest(network.weights), steps=steps)
    return training._TrialWorkItem(config, network, optimizer, 1, range(2), [])


def assert_matches_local_fit(
    work_items: list[training._TrialWorkItem], matrices: dict[int, np.ndarray]
) -> None:
    results = training._train_partition(work_items, matrices)
    for (index, item), (shard, sums) in product(
        enumerate(work_items), zip(matrices, results)
    ):
        matrix = matrices[shard]
        local_trainer = LocalTrainer(item.network, item.optimizer, item.recipe)
        inputs = np.float32(item.network.standardize(matrix[:, :-2]))
        train_indices = np.flatnonzero(matrix[:, -1] < item.fold)
        for epoch, weights in zip(item.epochs, sums[index, "weights"], strict=True):
            for batch in local_trainer.batches(train_indices, shard, epoch):
                local_trainer.step(inputs[batch], np.float32(matrix[batch, -2]))
            np.testing.assert_array_equal(
                weights, len(train_indices) * local_trainer.weights
            )
        for name, value in local_trainer.weighted_state(len(train_indices)).items():
            np.testing.assert_array_equal(sums[index, name], value)


def test_trials_share_batch_shuffles_and_one_optimizer_step_per_layer_width():
    hyperparams = product([(32, 32), (64, 64)], [0.001, 0.01])
    work_items = [
        make_two_epoch_work(TrainingConfig(hidden, lr)) for hidden, lr in hyperparams
    ]
    with (
        patch.object(
            TrainingConfig,
            "shuffled",
            autospec=True,
            side_effect=TrainingConfig.shuffled,
        ) as shuffle_spy,
        patch.object(
            Adam, "forget_idle", autospec=True, side_effect=Adam.forget_idle
        ) as step_spy,
    ):
        training._train_partition(work_items, make_shard_matrices(*[400] * 8))
    num_shards = 8
    num_epochs = 2
    num_batches = 10
    num_widths = 2
    assert (shuffle_spy.call_count, step_spy.call_count) == (
        num_shards * num_epochs,
        num_epochs * num_batches * num_widths,
    )


@pytest.mark.parametrize("stack_weights", [1, lockstep._STACK_WEIGHTS])
def test_trials_with_mixed_configs_match_individual_fits(
    either_order, monkeypatch, stack_weights
):
    monkeypatch.setattr(lockstep, "_STACK_WEIGHTS", stack_weights)
    default_item = make_two_epoch_work(TrainingConfig())
    work_items = [
        default_item,
        make_two_epoch_work(TrainingConfig((32, 32), 0.01)),
        make_two_epoch_work(TrainingConfig(seed=1)),
        make_two_epoch_work(TrainingConfig(learning_rate=0.01, quantile=0.9)),
        make_two_epoch_work(TrainingConfig(batch_size=20)),
        make_two_epoch_work(TrainingConfig(), steps=50_000),
        default_item._replace(fold=2),
        default_item._replace(epochs=range(5, 6)),
        default_item._replace(epochs=range(0)),
        default_item._replace(network=replace(default_item.network, means=np.ones(11))),
    ]
    assert_matches_local_fit(work_items, make_shard_matrices(2_900, 2_750, 1, 40, 7))


@pytest.mark.parametrize("hidden", [(64, 64), (32, 32), (8,), ()])
@pytest.mark.parametrize("rows", [0, 1, 1_024, 2_177])
def test_batched_errors_match_reference_implementation(either_order, hidden, rows):
    network = random_network(11, *hidden, 1)
    rng = np.random.default_rng(3)
    inputs = np.float32(rng.normal(size=(rows, 11)))
    labels = np.float32(rng.random(rows))
    weight_versions = [network.weights, network.weights / 2]
    errors_by_version = list(
        stacks.compute_errors_by_version(network, weight_versions, inputs, labels)
    )
    for weights, errors in zip(weight_versions, errors_by_version, strict=True):
        expected = absolute_errors(network.layers(np.float32(weights)), inputs, labels)
        np.testing.assert_array_equal(errors, expected)
