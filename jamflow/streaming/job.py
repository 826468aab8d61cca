"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jamflow import filesystem
from jamflow.scratch import releasing_scratch
from jamflow.session import using_settings
from jamflow.sinks.versioned import VersionedTable

# State grows over time, so use RocksDB to keep it off the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``folder``.

    Table commits are versioned by batch id, so they are idempotent when Spark replays a batch.
    A job restarted on the same folder resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into a stream of new and updated rows."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        checkpoint = f"{self.folder}/checkpoint"
        if any(t.exists() for t in self._tables) and not filesystem.exists(
            self.spark, checkpoint
        ):
            # Batch ids would restart at 0, and the tables would treat new batches as replays.
            raise FileExistsError(
                f"{self.folder} has tables but no checkpoint; use a new folder"
            )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self._commit_and_tidy)
            .trigger(**trigger)
        )
        with using_settings(self.spark, self._state_settings()):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _commit_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch(self.spark):
            self.commit(batch_df, batch_id)

    def _state_settings(self) -> dict[str, str]:
        """Return state store defaults for the config keys not already set on the session."""
        sc = self.spark.sparkContext
        defaults = dict(_STATE_STORE_CONF)
        if sc.master.startswith("local"):
            # AQE never coalesces state partitions, and the default 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        return {
            key: value
            for key, value in defaults.items()
            if not self.spark.conf.get(key, None)
        }

    def _table(self, name: str, keys: Sequence[str] = ()) -> VersionedTable:
        self._tables.append(VersionedTable(self.spark, f"{self.folder}/{name}", keys))
        return self._tables[-1]
