"""Distributed batch inference with Arrow UDFs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
)

from jamflow.functions.columns import ColumnOrName, as_column
from jamflow.ml.features import FEATURES, LABEL
from jamflow.ml.network import Network, chunks
from jamflow.shipping import register_module_by_value

register_module_by_value(__name__)

PREDICTION_COLUMN = "predicted_seconds"


def prediction_expr(
    network: Network,
    features: Sequence[ColumnOrName] = FEATURES,
    shifts: Sequence[ColumnOrName] = (),
) -> Column:
    """Return the prediction as a double column, null where any feature is null or non-finite.

    ``shifts`` are nullable array columns added to the first layer's pre-activations.
    """
    zeros = array_repeat(lit(0.0), network.sizes[1])
    inputs = concat(
        _assemble_inputs([network], features), *(coalesce(s, zeros) for s in shifts)
    )

    @arrow_udf("double")
    def predict(rows: pa.Array) -> pa.Array:
        return pa.array(_predict(network, _to_matrix(rows)), from_pandas=True)

    return predict(inputs)


def predictions(
    networks: Sequence[Network], features: Sequence[ColumnOrName] = FEATURES
) -> Column:
    """Return an array column with one prediction per network, serializing features only once."""

    @arrow_udf("array<double>")
    def predict(rows: pa.Array) -> pa.Array:
        matrix = _to_matrix(rows)
        outputs = np.array(
            [_predict(network, matrix) for network in networks]
        ).T.ravel()
        offsets = np.arange(len(rows) + 1) * len(networks)
        return pa.ListArray.from_arrays(offsets, pa.array(outputs, from_pandas=True))

    return predict(_assemble_inputs(networks, features))


def routed_prediction_expr(
    networks: Sequence[Network],
    index_col: ColumnOrName,
    features: Sequence[ColumnOrName] = FEATURES,
) -> Column:
    """Score each row with the network whose index in ``networks`` is given by ``index_col``."""

    @arrow_udf("double")
    def predict(network_indices: pa.Array, rows: pa.Array) -> pa.Array:
        network_indices = network_indices.to_numpy()
        matrix = _to_matrix(rows)
        outputs = np.empty(len(rows))
        for index in np.unique(network_indices):
            outputs[network_indices == index] = _predict(
                networks[index], matrix[network_indices == index]
            )
        return pa.array(outputs, from_pandas=True)

    return predict(index_col, _assemble_inputs(networks, features))


def mean_absolute_error(
    df: DataFrame,
    *group_cols: str,
    label: str = LABEL,
    prediction_col: str = PREDICTION_COLUMN,
) -> DataFrame:
    """Compute the scored row count ``n``, ``mae`` and signed ``mean_error`` for each group."""
    error = col(prediction_col) - col(label)
    return df.groupBy(*group_cols).agg(
        count(error).alias("n"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("mean_error"),
    )


def _assemble_inputs(
    networks: Sequence[Network], features: Sequence[ColumnOrName]
) -> Column:
    for network in networks:
        if network.sizes[0] != len(features):
            raise ValueError(
                f"The network takes {network.sizes[0]} inputs, not {len(features)}"
            )
    return array([as_column(feature).cast("double") for feature in features])


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _predict(network: Network, matrix: np.ndarray) -> np.ndarray:
    """Score rows of features followed by optional shifts. Rows with non-finite values yield NaN."""
    num_features, num_units = network.sizes[:2]
    valid_indices = np.flatnonzero(np.isfinite(matrix).all(axis=1))
    outputs = np.full(len(matrix), np.nan)
    for chunk in chunks(len(valid_indices)):
        features, shifts = np.hsplit(matrix[valid_indices[chunk]], [num_features])
        total_shift = (
            shifts.reshape(len(shifts), -1, num_units).sum(axis=1)
            if shifts.size
            else None
        )
        outputs[valid_indices[chunk]] = network.predict(features, total_shift)
    return outputs
