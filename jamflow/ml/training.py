"""Data-parallel mini-batch training by parameter averaging (McDonald, Hall and Mann, 2010).

In each pass, every shard runs mini-batch Adam on its own rows from the same initial state, and the
results are averaged, weighted by row count. Rows stay on their executor; a pass transfers only a
few weight vectors per shard, regardless of table size. Multiple networks can share the same passes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, exp, ln

from jamflow.functions.columns import ColumnOrName
from jamflow.ml.lockstep import LockstepReplicas
from jamflow.ml.network import Adam, Network, backward, chunks, forward
from jamflow.ml.shards import MAX_TASK_SHARDS, Shards, Sums, choose_shard_count, sharded
from jamflow.ml.stacks import compute_errors_by_version
from jamflow.operators.statistics import Moments
from jamflow.shipping import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training one network, all independent of dataset size.

    Shard weights are averaged every ``epochs_per_average`` epochs. The network predicts the given
    ``quantile`` of the label; the median corresponds to absolute error loss. ``keep_best`` selects
    the network from the epoch with the lowest validation error instead of the final epoch.
    """

    hidden: tuple[int, ...] = (64, 64)
    learning_rate: float = 0.001
    epochs: int = 100
    batch_size: int = 32
    epochs_per_average: int = 10
    quantile: float = 0.5
    seed: int = 0
    keep_best: bool = False

    def passes(self) -> list[range]:
        """Return the range of epochs for each pass."""
        return [
            range(self.epochs)[chunk]
            for chunk in chunks(self.epochs, self.epochs_per_average)
        ]

    def shuffled(self, row_indices: np.ndarray, shard: int, epoch: int) -> np.ndarray:
        """Return the row indices shuffled deterministically for the given shard and epoch."""
        return np.random.default_rng([self.seed, shard, epoch]).permutation(row_indices)


class Scale(NamedTuple):
    """Statistics used to initialize a network: feature moments and a typical label value."""

    moments: Moments
    typical_label: float

    @staticmethod
    def aggregates(features: Sequence[str], train_label: ColumnOrName) -> list[Column]:
        """Return the aggregate expressions whose results :meth:`from_values` expects.

        ``train_label`` must be null in validation rows to prevent label leakage. Its geometric
        mean is used because it is robust to outliers, such as jams that last for weeks.
        """
        return [Moments.aggregate(features), exp(avg(ln(F.abs(train_label))))]

    @classmethod
    def from_values(
        cls, features: Sequence[str], moments: Row, typical_label: float | None
    ) -> "Scale":
        """Build an instance from the results of :meth:`aggregates`."""
        return cls(Moments.from_row(features, moments), typical_label or 1.0)

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], train_label: ColumnOrName
    ) -> "Scale":
        """Compute the statistics in a single pass over ``df``."""
        return cls.from_values(
            features, *df.agg(*cls.aggregates(features, train_label)).first()
        )


class EpochMetrics(NamedTuple):
    """Mean absolute errors after an epoch. ``val_loss`` is None if there are no validation rows."""

    epoch: int
    loss: float
    val_loss: float | None


@dataclass
class Trial:
    """Training state of one network. Trains on folds below ``fold`` and validates on ``fold``."""

    recipe: TrainingConfig
    network: Network
    fold: int = 1
    history: list[EpochMetrics] = field(default_factory=list, init=False)
    optimizer: Adam = field(init=False)
    best_network: Network = field(init=False)

    def __post_init__(self):
        self.optimizer, self.best_network = (
            Adam.at_rest(self.network.weights),
            self.network,
        )

    def best_epoch(self) -> EpochMetrics:
        """Return the epoch of ``best_network``: the earliest with the lowest validation loss."""
        return min(
            self.history, key=lambda e: e.loss if e.val_loss is None else e.val_loss
        )

    def record(
        self, weights: np.ndarray, error_sums: np.ndarray, row_counts: np.ndarray
    ) -> None:
        """Record an epoch's metrics from its (training, validation) error sums and row counts."""
        val_loss = float(error_sums[1] / row_counts[1]) if row_counts[1] else None
        self.history.append(
            EpochMetrics(
                len(self.history), float(error_sums[0] / row_counts[0]), val_loss
            )
        )
        if self.best_epoch() is self.history[-1]:
            self.best_network = replace(self.network, weights=weights)


def init_network(scale: Scale, config: TrainingConfig) -> Network:
    """Initialize a network with Glorot-uniform weights and an output scaled to the labels.

    With the usual initial output near 1, Adam would spend most of its steps reaching that scale.
    """
    if scale.moments.n == 0:
        raise ValueError("There are no rows to fit")
    rng = np.random.default_rng(config.seed)
    layers = []
    for fan_in, fan_out in pairwise((len(scale.moments.columns), *config.hidden, 1)):
        limit = math.sqrt(6 / (fan_in + fan_out))
        layers.append(
            (rng.uniform(-limit, limit, (fan_in, fan_out)), np.zeros(fan_out))
        )
    layers[-1] = (layers[-1][0] * scale.typical_label, np.full(1, scale.typical_label))
    return Network.from_layers(scale.moments.means, scale.moments.variances, layers)


def train(
    df: DataFrame,
    columns: Sequence[str],
    num_rows: int,
    trials: Sequence[Trial],
    key: str = "uuid",
    keep_history: bool = True,
) -> None:
    """Train all ``trials`` in shared passes, updating them in place.

    ``columns`` lists the feature, label and fold columns in that order; all values must be finite.
    ``num_rows`` is the approximate row count and ``key`` uniquely identifies a row. Keeping history
    requires scoring every row for every epoch; a pass's averaged weights are scored in the next.
    """
    schedules = [iter(trial.recipe.passes()) for trial in trials]
    unscored_weights = [[] for _ in trials]
    with sharded(
        df, columns, key, choose_shard_count(num_rows), MAX_TASK_SHARDS
    ) as shards:
        while True:
            work = [
                _TrialWorkItem(
                    t.recipe,
                    t.network,
                    t.optimizer,
                    t.fold,
                    next(schedule, range(0)),
                    weights,
                )
                for t, schedule, weights in zip(
                    trials, schedules, unscored_weights, strict=True
                )
            ]
            if not any(item.epochs or item.unscored for item in work):
                return
            results = _run_pass(shards, work)
            averaged_weights = [
                _update_trial(*args) for args in zip(trials, work, results, strict=True)
            ]
            if keep_history:
                unscored_weights = averaged_weights


class LocalTrainer:
    """Runs mini-batch Adam on a task-local float32 copy of a network."""

    def __init__(self, network: Network, optimizer: Adam, config: TrainingConfig):
        self.weights = network.weights.astype(np.float32)
        first_moment, second_moment = np.float32([optimizer.first, optimizer.second])
        self._optimizer = Adam(first_moment, second_moment, optimizer.steps)
        self._recipe = config
        self._gradient = np.empty_like(self.weights)
        self._layers, self._slopes = network.layers(self.weights), network.layers(
            self._gradient
        )

    def batches(
        self, row_indices: np.ndarray, shard: int, epoch: int
    ) -> Iterator[np.ndarray]:
        """Split the row indices into deterministically shuffled mini-batches for one epoch."""
        shuffled = self._recipe.shuffled(row_indices, shard, epoch)
        return (
            shuffled[batch]
            for batch in chunks(len(row_indices), self._recipe.batch_size)
        )

    def step(
        self, inputs: np.ndarray, labels: np.ndarray, shift: np.ndarray | None = None
    ) -> np.ndarray:
        """Train on one batch and return the loss gradient at the first layer's pre-activations."""
        activations = forward(self._layers, inputs, shift)
        grad = backward(
            self._layers, activations, labels, self._slopes, self._recipe.quantile
        )
        self._optimizer.update(self.weights, self._gradient, self._recipe.learning_rate)
        self._optimizer.forget_idle()
        return grad

    def weighted_state(self, num_rows: int) -> Sums:
        """Return optimizer state weighted by ``num_rows`` for :func:`average_optimizer_state`."""
        return _weighted_optimizer_state(self._optimizer, num_rows)


def average_optimizer_state(sums: Sums, num_rows: float) -> Adam:
    """Average the optimizer state across shards, weighted by row count."""
    return Adam(
        sums["first"] / num_rows,
        sums["second"] / num_rows,
        round(sums["steps"] / num_rows),
    )


class _TrialWorkItem(NamedTuple):
    """A trial's work for one pass: ``epochs`` to run and the previous pass's weights to score."""

    recipe: TrainingConfig
    network: Network
    optimizer: Adam
    fold: int
    epochs: range
    unscored: list[np.ndarray]

    def batching(self) -> tuple:
        """Return a grouping key shared by trials with identical batches and feature scaling."""
        moments = (*self.network.means, *self.network.variances)
        return self.fold, self.epochs, self.recipe.seed, self.recipe.batch_size, moments


def _run_pass(shards: Shards, work: Sequence[_TrialWorkItem]) -> list[Sums]:
    totals = shards.total_by_task(partial(_train_partition, work))
    results = [{} for _ in work]
    for (index, name), value in totals.items():
        results[index][name] = value
    return results


def _train_partition(
    work: Sequence[_TrialWorkItem], matrices: dict[int, np.ndarray]
) -> list[Sums]:
    groups, results = {}, [{} for _ in matrices]
    for index, item in enumerate(work):
        groups.setdefault(item.batching(), []).append(index)
    for indices in groups.values():
        group_sums = _train_shards([work[index] for index in indices], matrices)
        for (index, result), sums in zip(
            product(indices, results), group_sums, strict=True
        ):
            result |= {(index, name): value for name, value in sums.items()}
    return results


def _train_shards(
    work: Sequence[_TrialWorkItem], matrices: dict[int, np.ndarray]
) -> Iterator[Sums]:
    """Train trials that share the same batches, yielding sums ordered by trial, then by shard."""
    first_item, *other_items = work
    config = first_item.recipe
    shards = [_Rows.of(first_item, *entry) for entry in matrices.items()]
    replicas = LockstepReplicas(
        first_item.network,
        first_item.optimizer,
        len(shards),
        config.batch_size,
        config.quantile,
    )
    for item in other_items:
        replicas.add(item.network, item.optimizer, item.recipe.quantile)
    inputs = [rows.inputs for rows in shards]
    labels = [rows.labels for rows in shards]
    learning_rates = [item.recipe.learning_rate for item in work]
    fitted = replicas.fit(
        inputs, labels, [rows.orders(first_item) for rows in shards], *learning_rates
    )
    for (item, rows), (weights, optimizer) in zip(
        product(work, shards), fitted, strict=True
    ):
        yield rows.sums(item, weights, optimizer)


class _Rows(NamedTuple):
    """A trial's training and validation rows within one shard."""

    shard: int
    inputs: np.ndarray
    labels: np.ndarray
    validates: np.ndarray

    @classmethod
    def of(cls, work: _TrialWorkItem, shard: int, matrix: np.ndarray) -> "_Rows":
        matrix = matrix[matrix[:, -1] <= work.fold]
        inputs = work.network.standardize(matrix[:, :-2]).astype(np.float32, order="C")
        return cls(
            shard, inputs, matrix[:, -2].astype(np.float32), matrix[:, -1] == work.fold
        )

    def orders(self, work: _TrialWorkItem) -> Iterator[np.ndarray]:
        train_indices = np.flatnonzero(~self.validates)
        return (
            work.recipe.shuffled(train_indices, self.shard, epoch)
            for epoch in work.epochs
        )

    def sums(
        self, work: _TrialWorkItem, weights: list[np.ndarray], optimizer: Adam
    ) -> Sums:
        """Return this shard's partial sums for averaging and its errors for the previous pass."""
        errors_by_epoch = compute_errors_by_version(
            work.network, work.unscored, self.inputs, self.labels
        )
        row_counts = np.bincount(self.validates, minlength=2)
        return {
            "rows": row_counts,
            "errors": np.array(
                [
                    np.bincount(self.validates, errors, minlength=2)
                    for errors in errors_by_epoch
                ]
            ),
            "weights": int(row_counts[0]) * np.array(weights),
            **_weighted_optimizer_state(optimizer, int(row_counts[0])),
        }


def _weighted_optimizer_state(optimizer: Adam, num_rows: int) -> Sums:
    return {name: num_rows * value for name, value in vars(optimizer).items()}


def _update_trial(trial: Trial, work: _TrialWorkItem, sums: Sums) -> list[np.ndarray]:
    """Apply a pass's results to ``trial`` and return each epoch's unscored averaged weights."""
    if not sums or not (num_train_rows := sums["rows"][0]):
        raise ValueError("There are no rows to fit")
    for weights, error_sums in zip(work.unscored, sums["errors"], strict=True):
        trial.record(weights, error_sums, sums["rows"])
    averaged_weights = list(sums["weights"] / num_train_rows)
    if averaged_weights:
        trial.network = replace(trial.network, weights=averaged_weights[-1])
        trial.optimizer = average_optimizer_state(sums, num_train_rows)
    return averaged_weights
