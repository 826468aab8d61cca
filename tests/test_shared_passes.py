"""Tests for training networks in shared passes with multiple shards per task, on synthetic data."""

import numpy as np

from jamflow.ml import shards
from jamflow.ml.training import TrainingConfig, Scale, Trial, init_network, train


def test_task_count_balances_cores_and_caps_shards_per_task(spark):
    num_cores = spark.sparkContext.defaultParallelism
    for num_shards in (1, num_cores, 3 * num_cores + 1, 1_000 * num_cores + 1):
        num_tasks = shards.task_count(spark, num_shards)
        assert num_tasks == num_shards or num_tasks % num_cores == 0
        assert (
            min(num_shards, num_cores) <= num_tasks
            and num_shards / num_tasks <= shards.MAX_TASK_SHARDS
        )
    assert shards.task_count(spark, 3 * num_cores + 1) == num_cores


def test_training_results_are_independent_of_shards_per_task(spark, monkeypatch):
    examples_df = spark.range(8_000).selectExpr(
        "id",
        "hash(id) / 1e9 AS x",
        "300 + abs(hash(id) / 1e7) AS y",
        "int(id % 5 = 0) AS fold",
    )
    scale = Scale.learn(examples_df, ["x"], "y")
    runs = []
    shard_partition_counts = set()
    hyperparams = [((32, 32), 0.01), ((64, 64), 0.001)]
    configs = [
        TrainingConfig(hidden, lr, epochs=3, epochs_per_average=2)
        for hidden, lr in hyperparams
    ]
    original_add_up = shards.add_up

    def add_up_spy(partials, num_shards):
        shard_partition_counts.add((num_shards, partials.rdd.getNumPartitions()))
        return original_add_up(partials, num_shards)

    monkeypatch.setattr(shards, "add_up", add_up_spy)
    for num_tasks in (5, 2):
        monkeypatch.setattr(
            shards, "task_count", lambda *_, num_tasks=num_tasks: num_tasks
        )
        runs.append([Trial(config, init_network(scale, config)) for config in configs])
        train(examples_df, ["x", "y", "fold"], 8_000, runs[-1], "id")

    assert shard_partition_counts == {(5, 5), (5, 2)}
    for baseline_trial, grouped_trial in zip(*runs, strict=True):
        assert (
            len(baseline_trial.history) == 3
            and grouped_trial.history == baseline_trial.history
        )
        np.testing.assert_array_equal(
            grouped_trial.best_network.weights, baseline_trial.best_network.weights
        )
