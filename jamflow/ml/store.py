"""Persist networks in a table with one row per model. The highest ``model_id`` is the latest."""

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from jamflow.ml.network import Network
from jamflow.sinks.folders import write_parquet
from jamflow.sources.tables import create_small_df

NETWORK_SCHEMA = (
    "model_id long, means array<double>, variances array<double>,"
    " layers array<struct<weights: array<array<double>>, bias: array<double>>>"
)

# Networks are serialized with every scoring task; a batch of this size is about 2.5 MB.
NETWORKS_PER_BATCH = 64


def to_record(network: Network) -> dict:
    """Convert a network to a dict of lists. ``weights[i][j]`` connects input i to unit j."""
    return {
        "means": network.means.tolist(),
        "variances": network.variances.tolist(),
        "layers": [
            {"weights": w.tolist(), "bias": b.tolist()} for w, b in network.layers()
        ],
    }


def from_record(record: Mapping | Row) -> Network:
    """Rebuild a network from :func:`to_record` output. Raises ValueError on mismatched shapes."""
    layers = [
        (np.array(layer["weights"], dtype=float), np.array(layer["bias"], dtype=float))
        for layer in record["layers"]
    ]
    return Network.from_layers(record["means"], record["variances"], layers)


def networks_to_dataframe(
    spark: SparkSession, networks: Mapping[int, Network]
) -> DataFrame:
    """Convert networks keyed by model ID to a DataFrame."""
    rows = [
        (model_id, *to_record(network).values())
        for model_id, network in networks.items()
    ]
    return create_small_df(spark, rows, NETWORK_SCHEMA)


def get_latest_network(saved: DataFrame) -> tuple[int, Network]:
    """Return the highest model ID and its network."""
    row = saved.orderBy(desc("model_id")).first()
    if row is None:
        raise ValueError("There is no saved network")
    return row["model_id"], from_record(row)


def iter_network_batches(saved: DataFrame) -> Iterator[dict[int, Network]]:
    """Yield all networks in bounded batches keyed by model ID. The last batch may be empty."""
    remaining_df = saved
    while True:
        rows = remaining_df.orderBy("model_id").limit(NETWORKS_PER_BATCH).collect()
        yield {row["model_id"]: from_record(row) for row in rows}
        if len(rows) < NETWORKS_PER_BATCH:
            return
        remaining_df = saved.filter(col("model_id") > rows[-1]["model_id"])


def save_network(
    spark: SparkSession, network: Network, path: str, model_id: int = 1
) -> None:
    """Overwrite the table at ``path`` with a single network and its feature statistics."""
    write_parquet(networks_to_dataframe(spark, {model_id: network}), path)


def load_network(spark: SparkSession, path: str) -> Network:
    """Load the latest network from the table at ``path``."""
    return get_latest_network(spark.read.schema(NETWORK_SCHEMA).parquet(path))[1]
