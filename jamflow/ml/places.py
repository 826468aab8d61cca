"""Duration network with one-hot encoded city and end node inputs.

Each one-hot input selects a row of first-layer weights, so those weights are stored as an embedding
table with one vector per place. The table grows with the data and is never collected or broadcast:
a join sends each task the embeddings its shards use, and a group-by averages the trained results.
Shards share most of their places, so each task receives an embedding once for all of its shards.
Embeddings are shuffled as float32, the precision they are trained in.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    first,
    isnull,
    least,
    lit,
    when,
)

from jamflow.ml.features import FEATURES, LABEL
from jamflow.ml.network import Adam, Network, absolute_errors
from jamflow.ml.scoring import PREDICTION_COLUMN, prediction_expr
from jamflow.ml.shards import (
    MAX_TASK_SHARDS,
    PAYLOAD_SCHEMA,
    Sums,
    add_up,
    assign_shards_to_tasks,
    pack_payload,
    choose_shard_count,
    task_count,
    build_shard_matrices,
    unpack_payloads,
)
from jamflow.ml.store import load_network, save_network
from jamflow.ml.training import (
    LocalTrainer,
    TrainingConfig,
    Scale,
    average_optimizer_state,
    init_network,
)
from jamflow.operators.encoding import one_hot, build_slot_table
from jamflow.operators.sampling import FIT, VALIDATION, Split
from jamflow.scratch import cached, checkpoint, materialize
from jamflow.shipping import register_module_by_value
from jamflow.sinks.folders import write_parquet

register_module_by_value(__name__)

PLACE_COLUMNS = ("endnode", "city")

_SLOT_COLUMNS = [f"{name}_slot" for name in PLACE_COLUMNS]
_MATRIX_COLUMNS = [*FEATURES, LABEL, "fits", *_SLOT_COLUMNS]

# Approximate limit on places when grouping shards into one task (about 75 MB of state).
_PLACES_PER_TASK = 100_000

# Each shard returns one payload row for the dense layers and one row per place it trained on.
# A place's state is its embedding weights followed by their first and second Adam moments.
_PASS_SCHEMA = f"{PAYLOAD_SCHEMA}, slot long, n long, state array<float>"


@dataclass(frozen=True)
class PlaceModel:
    """A ``network`` over the numeric features and a slot table of place embedding ``weights``."""

    network: Network
    places: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction column. Null or unknown places contribute no embedding."""
        embedding_cols = [f"{name}_weights" for name in PLACE_COLUMNS]
        encoded_df = one_hot(df, self.places, PLACE_COLUMNS, entry="weights")
        return encoded_df.withColumn(
            PREDICTION_COLUMN, prediction_expr(self.network, shifts=embedding_cols)
        ).drop(*embedding_cols)

    def save(self, folder: str) -> None:
        """Write the network, its feature statistics and the embedding table to ``folder``."""
        save_network(self.places.sparkSession, self.network, f"{folder}/network")
        write_parquet(self.places, f"{folder}/places")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PlaceModel":
        """Load a model written by :meth:`save`."""
        return cls(
            load_network(spark, f"{folder}/network"),
            spark.read.parquet(f"{folder}/places"),
        )


def fit_place_model(split: Split, config: TrainingConfig) -> PlaceModel:
    """Train a model on a split feature table that includes the place columns.

    Validation runs once per pass rather than per epoch, so ``keep_best`` selects the best pass.
    """
    slots_df = build_slot_table(split.only(FIT), PLACE_COLUMNS)
    training_df = split.only(FIT, VALIDATION).withColumn("fits", col("split") == FIT)
    scale = Scale.learn(training_df, FEATURES, when(col("fits"), col(LABEL)))
    network = init_network(scale, config)
    num_shards = choose_shard_count(scale.moments.n)
    optimizer = Adam.at_rest(network.weights)
    states_df = slots_df.select(
        "slot", array_repeat(lit(0.0), 3 * network.sizes[1]).alias("state")
    )

    matrices_df = build_shard_matrices(
        one_hot(training_df, slots_df, PLACE_COLUMNS),
        _MATRIX_COLUMNS,
        "uuid",
        num_shards,
    )
    candidates = []
    num_tasks = _choose_task_count(slots_df, num_shards)
    with cached(assign_shards_to_tasks(matrices_df, num_tasks)) as shards_df:
        task_slots_df = materialize(
            shards_df.mapInArrow(_iter_used_slots, "task int, slot long"), "usage"
        )
        for epochs in [*config.passes(), range(0)]:
            float_states_df = states_df.withColumn(
                "state", col("state").cast("array<float>")
            )
            task_states_df = task_slots_df.join(
                float_states_df, "slot"
            ).repartitionById(num_tasks, "task")
            cogrouped = shards_df.groupBy("task").cogroup(
                task_states_df.groupBy("task")
            )
            train_task = _make_training_task(network, optimizer, config, epochs)
            results_df = checkpoint(
                _average_place_states(cogrouped.applyInArrow(train_task, _PASS_SCHEMA))
            )
            sums = add_up(
                results_df.filter("slot IS NULL").select("shard", "payload"), num_shards
            )
            candidates.append((sums["validation_error"], network, states_df))
            network = replace(network, weights=sums["weights"] / sums["rows"])
            optimizer = average_optimizer_state(sums, sums["rows"])
            states_df = results_df.filter("slot IS NOT NULL").select("slot", "state")
    trained_candidates = candidates[1:] or candidates
    best = min(reversed(trained_candidates), key=lambda candidate: candidate[0])
    _, network, states_df = best if config.keep_best else candidates[-1]
    weights_df = states_df.select(
        "slot", F.slice("state", 1, network.sizes[1]).alias("weights")
    )
    return PlaceModel(network, slots_df.join(weights_df, "slot"))


def _choose_task_count(slots_df: DataFrame, num_shards: int) -> int:
    max_slot_uses = slots_df.agg(F.sum(least("n", lit(num_shards)))).first()[0] or 1
    shards_per_task = _PLACES_PER_TASK * num_shards // max_slot_uses
    return task_count(
        slots_df.sparkSession, num_shards, min(max(shards_per_task, 1), MAX_TASK_SHARDS)
    )


def _average_place_states(results_df: DataFrame) -> DataFrame:
    """Average each place's state across shards, weighted by row count. Payloads pass through."""
    group_keys = ["slot", "packed_shard"]
    keyed_df = results_df.withColumn("packed_shard", when(isnull("slot"), col("shard")))
    state = array_to_vector(coalesce("state", array(lit(0.0))))
    mean_state = vector_to_array(Summarizer.mean(state, coalesce("n", lit(1))))
    # Shuffle before aggregating, since a partial aggregate is several times larger than a state.
    grouped = (
        keyed_df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, "shard")
        .groupBy(*group_keys)
    )
    averaged_df = grouped.agg(
        first("payload").alias("payload"), mean_state.alias("state")
    )
    return averaged_df.withColumnRenamed("packed_shard", "shard")


def _iter_used_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen_slots = np.empty(0, np.int64)
    for batch in batches:
        for task, (_, matrix) in zip(
            batch["task"].to_pylist(), unpack_payloads(batch), strict=True
        ):
            new_slots = np.setdiff1d(_get_unique_slots(matrix), seen_slots)
            seen_slots = np.append(seen_slots, new_slots)
            yield pa.record_batch(
                {"task": np.full(len(new_slots), task, np.int32), "slot": new_slots}
            )


def _get_unique_slots(matrix: np.ndarray) -> np.ndarray:
    slots = matrix[:, -len(_SLOT_COLUMNS) :]
    return np.unique(slots[~np.isnan(slots)]).astype(np.int64)


def _make_training_task(
    network: Network, optimizer: Adam, config: TrainingConfig, epochs: range
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a task function that evaluates, then trains, the current model on each shard."""

    def train_task(shard_table: pa.Table, state_table: pa.Table) -> pa.Table:
        state_table = state_table.sort_by("slot")
        state_size = 3 * network.sizes[1]
        slots = state_table["slot"].to_numpy()
        states = (
            state_table["state"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, state_size)
        )
        result_tables = []
        for shard, matrix in unpack_payloads(shard_table):
            slot_indices = np.searchsorted(slots, _get_unique_slots(matrix))
            row_slots = matrix[:, -len(_SLOT_COLUMNS) :]
            places = _LocalPlaces(
                slots[slot_indices], states[slot_indices], row_slots, optimizer.steps
            )
            sums = _fit_shard(network, optimizer, config, epochs, shard, matrix, places)
            fitted_states = places.fitted(shard, _training_mask(matrix))
            result_tables += [
                pack_payload(shard, sums),
                fitted_states if epochs else fitted_states.schema.empty_table(),
            ]
        return pa.concat_tables(result_tables, promote_options="default")

    return train_task


def _training_mask(matrix: np.ndarray) -> np.ndarray:
    return matrix[:, _MATRIX_COLUMNS.index("fits")] == 1


def _fit_shard(
    network: Network,
    optimizer: Adam,
    config: TrainingConfig,
    epochs: range,
    shard: int,
    matrix: np.ndarray,
    places: "_LocalPlaces",
) -> Sums:
    inputs = np.float32(network.standardize(matrix[:, : len(FEATURES)]))
    labels = np.float32(matrix[:, len(FEATURES)])
    train_mask = _training_mask(matrix)
    val_mask = ~train_mask
    errors = absolute_errors(
        network.layers(), inputs[val_mask], labels[val_mask], places.shift(val_mask)
    )

    trainer = LocalTrainer(network, optimizer, config)
    train_indices = np.flatnonzero(train_mask)
    for epoch in epochs:
        for batch in trainer.batches(train_indices, shard, epoch):
            grad = trainer.step(inputs[batch], labels[batch], places.shift(batch))
            places.update(batch, grad, config.learning_rate)
    num_rows = len(train_indices)
    sums = {
        "rows": num_rows,
        "validation_error": errors.sum(),
        "weights": num_rows * trainer.weights,
    }
    return {**sums, **trainer.weighted_state(num_rows)}


class _LocalPlaces:
    """Place embeddings for one shard. A trailing row of zeros represents a missing place."""

    def __init__(
        self, slots: np.ndarray, states: np.ndarray, row_slots: np.ndarray, steps: int
    ):
        self._slots = slots
        self._of_row = np.searchsorted(self._slots, row_slots)
        self._state = np.pad(states, [(0, 1), (0, 0)])
        self._weights, first_moment, second_moment = np.hsplit(self._state, 3)
        self._optimizer = Adam(first_moment, second_moment, steps)

    def shift(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's summed embeddings, to add to the first layer's pre-activations."""
        return self._weights[self._of_row[rows]].sum(axis=1)

    def update(self, rows: np.ndarray, slope: np.ndarray, learning_rate: float) -> None:
        """Apply a sparse Adam update to the embeddings used by ``rows``."""
        indices, inverse = np.unique(self._of_row[rows], return_inverse=True)
        embedding_dim = slope.shape[1]
        flat_indices = inverse.reshape(len(rows), -1, 1) * embedding_dim + np.arange(
            embedding_dim
        )
        grad_sums = np.bincount(
            flat_indices.ravel(),
            np.broadcast_to(slope[:, None], flat_indices.shape).ravel(),
        )
        optimizer = self._optimizer
        weights = self._weights[indices]
        batch_optimizer = Adam(
            optimizer.first[indices], optimizer.second[indices], optimizer.steps
        )
        batch_optimizer.update(
            weights, np.float32(grad_sums.reshape(-1, embedding_dim)), learning_rate
        )
        optimizer.first[indices], optimizer.second[indices] = (
            batch_optimizer.first,
            batch_optimizer.second,
        )
        optimizer.steps = batch_optimizer.steps
        self._weights[indices] = weights
        self._weights[-1] = 0

    def fitted(self, shard: int, train_mask: np.ndarray) -> pa.Table:
        """Return the row count and state of each place that appears in the training rows."""
        counts = np.bincount(
            self._of_row[train_mask].ravel(), minlength=len(self._weights)
        )[:-1]
        indices = np.flatnonzero(counts)
        values = self._state[indices].ravel()
        state_size = self._state.shape[1]
        states = pa.ListArray.from_arrays(
            np.arange(len(indices) + 1) * state_size, values
        )
        columns = {"slot": self._slots[indices], "n": counts[indices], "state": states}
        return pa.table({"shard": np.full(len(indices), shard, np.int32), **columns})
