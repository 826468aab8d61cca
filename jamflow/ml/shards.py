"""Partition training rows into cached matrices to make repeated passes cheap."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from jamflow.scratch import cached
from jamflow.shipping import register_module_by_value

register_module_by_value(__name__)

# Named arrays that are summed across shards.
Sums = dict[Hashable, np.ndarray]

# At this row count, a shard's matrix is about 25 MB.
MAX_SHARD_ROWS = 250_000

# Maximum number of shards a task holds at once.
MAX_TASK_SHARDS = 8

# Maximum number of partial sums merged by one task or collected to the driver.
_FAN_IN = 64

PAYLOAD_SCHEMA = "shard int, payload binary"


@dataclass(frozen=True)
class Shards:
    """A sharded dataset. ``matrices`` has one row per shard with its ID and pickled matrix."""

    matrices: DataFrame
    count: int

    def total(self, map_fn: Callable[[int, np.ndarray], Sums]) -> Sums:
        """Apply ``map_fn`` to each shard's ID and matrix on the executors and sum the results."""
        return self.total_by_task(
            lambda matrices: [map_fn(*entry) for entry in matrices.items()]
        )

    def total_by_task(
        self, map_fn: Callable[[dict[int, np.ndarray]], Sequence[Sums]]
    ) -> Sums:
        """Like :meth:`total`, but ``map_fn`` maps all of a task's matrices to per-shard sums."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if matrices := dict(
                entry for batch in batches for entry in unpack_payloads(batch)
            ):
                for shard, sums in zip(matrices, map_fn(matrices), strict=True):
                    yield from pack_payload(shard, sums).to_batches()

        return add_up(
            self.matrices.mapInArrow(map_partition, PAYLOAD_SCHEMA), self.count
        )


def choose_shard_count(rows: int) -> int:
    """Choose the number of shards from the row count, independent of cluster size.

    Both shard count and shard size grow with the data; the size approaches ``MAX_SHARD_ROWS``.
    """
    return 1 + math.floor(math.sqrt(rows) / 20 + rows / MAX_SHARD_ROWS)


def task_count(
    spark: SparkSession, shards: int, most_shards: int = MAX_TASK_SHARDS
) -> int:
    """Return the fewest tasks that load all cores evenly with up to ``most_shards`` shards each."""
    cores = spark.sparkContext.defaultParallelism
    return min(shards, cores * math.ceil(shards / (cores * most_shards)))


def build_shard_matrices(
    df: DataFrame, columns: Sequence[str], key: str, count: int
) -> DataFrame:
    """Hash-partition rows by the unique ``key`` into ``count`` pickled matrices. Nulls become NaN.

    Shard membership and row order depend only on the keys, so recomputation is deterministic.
    """

    def to_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if arrays := [
            batch.to_tensor(null_to_nan=True).to_numpy() for batch in batches
        ]:
            rows = np.concatenate(arrays)
            yield from pack_payload(int(rows[0, 0]), rows[:, 1:]).to_batches()

    numeric_cols = [spark_partition_id(), *map(col, columns)]
    return (
        df.repartition(count, key)
        .sortWithinPartitions(key)
        .select([column.cast("double") for column in numeric_cols])
        .mapInArrow(to_matrix, PAYLOAD_SCHEMA)
    )


def assign_shards_to_tasks(matrices_df: DataFrame, num_tasks: int) -> DataFrame:
    """Assign each shard a ``task`` ID and repartition to one partition per task."""
    return matrices_df.withColumn("task", col("shard") % num_tasks).repartitionById(
        num_tasks, "task"
    )


@contextmanager
def sharded(
    df: DataFrame, columns: Sequence[str], key: str, count: int, most_shards: int = 1
) -> Iterator[Shards]:
    """Build and cache shard matrices for a ``with`` block, with up to ``most_shards`` per task."""
    matrices_df = build_shard_matrices(df, columns, key, count)
    if (num_tasks := task_count(df.sparkSession, count, most_shards)) < count:
        matrices_df = assign_shards_to_tasks(matrices_df, num_tasks).drop("task")
    with cached(matrices_df):
        yield Shards(matrices_df, count)


def add_up(partials: DataFrame, count: int) -> Sums:
    """Tree-reduce serialized partial sums in a fixed order. Shard IDs must be below ``count``."""

    def sum_group(group_key: tuple, table: pa.Table) -> pa.Table:
        return pack_payload(group_key[0].as_py(), _add(unpack_payloads(table)))

    while count > _FAN_IN:
        grouped = partials.withColumn("group", expr(f"shard div {_FAN_IN}")).groupBy(
            "group"
        )
        partials = grouped.applyInArrow(sum_group, PAYLOAD_SCHEMA)
        count = math.ceil(count / _FAN_IN)
    return _add((shard, pickle.loads(payload)) for shard, payload in partials.collect())


def pack_payload(shard: int, value: object) -> pa.Table:
    """Serialize ``value`` into a single-row table matching ``PAYLOAD_SCHEMA``."""
    return pa.table(
        {"shard": np.int32([shard]), "payload": [pickle.dumps(value, protocol=5)]}
    )


def unpack_payloads(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Yield the shard ID and deserialized value of each row built by :func:`pack_payload`."""
    for shard, payload in zip(rows["shard"], rows["payload"], strict=True):
        yield shard.as_py(), pickle.loads(payload.as_buffer())


def _add(partials: Iterable[tuple[int, Sums]]) -> Sums:
    totals = {}
    for _, sums in sorted(partials, key=lambda partial: partial[0]):
        for name, value in sums.items():
            totals[name] = totals.get(name, 0.0) + np.asarray(value, dtype=float)
    return totals
