"""Tests for the data the place model exchanges between tasks, using synthetic jams."""

import numpy as np
import pytest

from jamflow.ml import places
from jamflow.ml.features import FEATURES, LABEL
from jamflow.ml.shards import choose_shard_count
from jamflow.ml.training import TrainingConfig
from jamflow.operators.sampling import split_exact
from jamflow.scratch import checkpoint, materialize

TWO_EPOCH_CONFIG = TrainingConfig(epochs=2, epochs_per_average=1)
CITIES, END_NODES = 4, 200


@pytest.fixture(scope="module")
def split(spark):
    examples = spark.range(6_000).selectExpr(
        "string(id) AS uuid",
        *(f"hash(id, '{name}') / 1e9 AS {name}" for name in FEATURES),
        f"string(id % {CITIES}) AS city",
        f"string(id % {END_NODES}) AS endnode",
        f"300D + 600 * (id % {CITIES}) AS {LABEL}",
    )
    return split_exact(examples)


def test_places_are_stored_once_and_weights_are_independent_of_task_count(
    split, monkeypatch
):
    row_counts = []

    def record_row_counts(persist_fn):
        def wrapper(*args):
            row_counts.append((df := persist_fn(*args)).count())
            return df

        return wrapper

    monkeypatch.setattr(places, "checkpoint", record_row_counts(checkpoint))
    monkeypatch.setattr(places, "materialize", record_row_counts(materialize))
    num_shards = choose_shard_count(split.n_fit + split.n_validation)
    num_places = CITIES + END_NODES

    multi_task_model = places.fit_place_model(split, TWO_EPOCH_CONFIG)
    assert num_shards == 4 and row_counts[1:] == [
        num_places + num_shards,
        num_places + num_shards,
        num_shards,
    ]

    row_counts.clear()
    monkeypatch.setattr(places, "task_count", lambda *_: 1)
    single_task_model = places.fit_place_model(split, TWO_EPOCH_CONFIG)
    assert row_counts[0] == num_places
    np.testing.assert_array_equal(
        single_task_model.network.weights, multi_task_model.network.weights
    )
    assert sorted(single_task_model.places.collect()) == sorted(
        multi_task_model.places.collect()
    )
