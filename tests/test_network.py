"""Tests for the network's numerical correctness and parity between local and distributed runs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col

from jamflow.ml import descent, shards, store
from jamflow.ml.estimator import NetworkRegressor
from jamflow.ml.features import MODEL_COLUMNS
from jamflow.ml.network import Network, backward, forward
from jamflow.ml.scoring import prediction_expr
from jamflow.ml.training import TrainingConfig
from jamflow.plans.features.table import load_examples
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.tables import load_table


@pytest.fixture(scope="module")
def network(spark, awkward_dir):
    return store.get_latest_network(load_table(spark, awkward_dir, "saved_networks"))[1]


@pytest.fixture(scope="module")
def examples(spark, awkward_dir):
    return load_examples(spark, awkward_dir)


@pytest.fixture(scope="module")
def matrix(examples):
    return np.array(examples.select(*MODEL_COLUMNS).collect())


def compute_loss(network, matrix):
    return np.abs(network.predict(matrix[:, :-1]) - matrix[:, -1]).mean()


def compute_gradient(network, matrix):
    gradient = np.empty_like(network.weights)
    activations = forward(network.layers(), network.standardize(matrix[:, :-1]))
    backward(network.layers(), activations, matrix[:, -1], network.layers(gradient))
    return gradient


def test_gradient_matches_finite_differences(network, matrix):
    gradient = compute_gradient(network, matrix)
    assert len(gradient) == 4_993
    for index in [*range(0, 4_993, 53), 4_992]:
        step = np.eye(1, 4_993, index)[0] * 1e-6
        loss_plus = compute_loss(
            replace(network, weights=network.weights + step), matrix
        )
        loss_minus = compute_loss(
            replace(network, weights=network.weights - step), matrix
        )
        assert gradient[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, abs=1e-4
        )


def test_resumed_gradient_descent_matches_reference_adam(
    spark, examples, network, matrix, tmp_path
):
    reference = network
    m = 0
    v = 0
    expected_losses = [compute_loss(network, matrix)]
    for step in range(1, 7):
        gradient = compute_gradient(reference, matrix)
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        reference = replace(reference, weights=reference.weights - 0.001 * update)
        expected_losses.append(compute_loss(reference, matrix))

    checkpoints = VersionedTable(spark, str(tmp_path))
    descent.run_gradient_descent(examples, network, checkpoints, steps=3, save_every=2)
    result = descent.run_gradient_descent(
        examples.repartition(7), network, checkpoints, steps=6
    )
    np.testing.assert_allclose(result.losses, expected_losses, rtol=1e-12)
    np.testing.assert_allclose(result.network.weights, reference.weights, atol=1e-10)
    with pytest.raises(ValueError, match="another network"):
        descent.run_gradient_descent(examples, reference, checkpoints)


def test_tree_aggregation_sums_many_shards(spark):
    with shards.sharded(spark.range(1_000), ["id"], "id", count=70) as dataset:
        sums = dataset.total(
            lambda shard, rows: {"rows": len(rows), "sum": rows.sum(), shard: 1}
        )
    assert (sums.pop("rows"), sums.pop("sum")) == (1_000, 499_500)
    assert sums == dict.fromkeys(range(70), 1)


def test_shard_count_respects_max_shard_rows():
    for num_rows in (1, 1_999, 2_000, 10**7, 10**11):
        assert num_rows / shards.choose_shard_count(num_rows) <= shards.MAX_SHARD_ROWS


def test_network_save_load_round_trip(spark, network, tmp_path):
    store.save_network(spark, network, str(tmp_path))
    assert store.to_record(store.load_network(spark, str(tmp_path))) == store.to_record(
        network
    )


def test_rejects_invalid_layers_and_input_count(network):
    first, second, last = network.layers()
    nan_layer = (first[0] * np.nan, first[1])
    for layers in ([first, second], [second, last], [nan_layer, second, last], []):
        with pytest.raises(ValueError):
            Network.from_layers(network.means, network.variances, layers)
    with pytest.raises(ValueError, match="takes 11 inputs"):
        prediction_expr(network, ["speed"])


@pytest.mark.parametrize("rows", [240, 3_000], ids=["one_shard", "three_shards"])
def test_estimator_trains_reproducibly_and_persists(spark, tmp_path, rows):
    df = (
        spark.range(rows + 500)
        .selectExpr(
            "id", "pmod(hash(id), 5) + 1 AS level", "pmod(hash(id, 1), 300) AS delay"
        )
        .selectExpr("*", "60D * level + 2 * abs(delay - 150) AS seconds")
    )
    train_df = df.filter(col("id") < rows)
    test_df = df.filter(col("id") >= rows)
    regressor = NetworkRegressor(
        TrainingConfig(epochs=40),
        inputCols=["level", "delay"],
        labelCol="seconds",
        keyCol="id",
    )
    Pipeline(stages=[regressor]).fit(train_df).save(f"{tmp_path}/model")
    model = PipelineModel.load(f"{tmp_path}/model")

    scored_df = model.transform(test_df).select("seconds", "predicted_seconds")
    labels, predicted = np.array(scored_df.collect()).T
    assert (
        np.abs(predicted - labels).mean()
        < 0.2 * np.abs(np.median(labels) - labels).mean()
    )
    assert [epoch.epoch for epoch in model.stages[0].history()] == list(range(40))
    refit_model = regressor.fit(train_df.repartition(3))
    weights = model.stages[0].network().weights
    np.testing.assert_allclose(refit_model.network().weights, weights, atol=1e-6)
