"""Full-batch Adam training, reproducible across cluster configurations and restarts.

Every update uses the exact gradient of the full dataset, summed over shards in double precision.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from jamflow.ml.features import MODEL_COLUMNS
from jamflow.ml.network import Adam, Network, backward, chunks, forward
from jamflow.ml.shards import Sums, choose_shard_count, sharded
from jamflow.shipping import register_module_by_value
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.tables import create_small_df

register_module_by_value(__name__)

_PROGRESS_SCHEMA = (
    "n long, start array<double>, weights array<double>,"
    " first array<double>, second array<double>, losses array<double>"
)


@dataclass(frozen=True)
class DescentResult:
    """The trained ``network`` and its loss on ``n`` rows after 0, 1, 2… updates."""

    network: Network
    n: int
    losses: list[float | None]


def run_gradient_descent(
    examples: DataFrame,
    initial_network: Network,
    checkpoint_table: VersionedTable,
    steps: int = 20,
    learning_rate: float = 0.001,
    save_every: int = 10,
) -> DescentResult:
    """Train a network to a total of ``steps`` updates, keeping its normalization statistics fixed.

    Weights and optimizer state are saved to ``checkpoint_table`` every ``save_every`` steps and
    after the final step. Subsequent calls resume from the latest checkpoint.
    """
    n = examples.count()
    if n == 0:
        return DescentResult(initial_network, n, [None] * (steps + 1))
    network, optimizer, losses = _restore_checkpoint(
        checkpoint_table, initial_network, n
    )
    with sharded(examples, MODEL_COLUMNS, "uuid", choose_shard_count(n)) as shards:
        while True:
            sums = shards.total(partial(_compute_error_and_gradient, network))
            losses.append(float(sums["error"]) / n)
            if optimizer.steps >= steps:
                return DescentResult(network, n, losses)
            optimizer.update(network.weights, sums["gradient"] / n, learning_rate)
            if optimizer.steps % save_every == 0 or optimizer.steps == steps:
                state = (
                    initial_network.weights,
                    network.weights,
                    optimizer.first,
                    optimizer.second,
                )
                checkpoint_df = create_small_df(
                    checkpoint_table.spark, [(n, *state, losses)], _PROGRESS_SCHEMA
                )
                checkpoint_table.replace(checkpoint_df)


def _restore_checkpoint(
    checkpoint_table: VersionedTable, initial_network: Network, n: int
) -> tuple[Network, Adam, list[float]]:
    if not checkpoint_table.exists():
        return (
            replace(initial_network, weights=initial_network.weights.copy()),
            Adam.at_rest(initial_network.weights),
            [],
        )
    state = checkpoint_table.read().first()
    if state["n"] != n or not np.array_equal(state["start"], initial_network.weights):
        raise ValueError(
            f"{checkpoint_table.path} holds the progress of another network or other rows"
        )
    optimizer = Adam(
        np.array(state["first"]), np.array(state["second"]), len(state["losses"])
    )
    return (
        replace(initial_network, weights=np.array(state["weights"])),
        optimizer,
        state["losses"],
    )


def _compute_error_and_gradient(
    network: Network, _shard: int, matrix: np.ndarray
) -> Sums:
    chunk_gradient = np.empty_like(network.weights)
    layers = network.layers()
    layer_gradients = network.layers(chunk_gradient)
    error = 0.0
    gradient = np.zeros_like(chunk_gradient)
    for rows in chunks(len(matrix)):
        labels = matrix[rows, -1]
        activations = forward(layers, network.standardize(matrix[rows, :-1]))
        backward(layers, activations, labels, layer_gradients)
        error += np.abs(activations[-1][:, 0] - labels).sum()
        gradient += len(labels) * chunk_gradient
    return {"error": error, "gradient": gradient}
