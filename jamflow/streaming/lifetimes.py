"""Incremental updates to the lifetime table from incoming snapshot files."""

from pyspark.sql import DataFrame, SparkSession

from jamflow.operators.columns import lowercase_columns
from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.scratch import cached, new_scratch_path
from jamflow.sinks.folders import reserve_output_folder
from jamflow.sources.tables import stream_table, with_file_size
from jamflow.streaming.job import StreamJob


class LifetimeStream(StreamJob):
    """Aggregates a stream of files into the ``lifetimes`` table and records ``skipped`` files.

    Uses the batch job's aggregation with one state row per jam. State never expires, so a
    late-arriving file updates both a lifetime's timestamps and its values. An output folder
    written with different columns or a different time format is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: LifetimeOptions = LifetimeOptions(),
    ):
        super().__init__(spark, folder)
        reserve_output_folder(spark, folder, "lifetimes", options.identity())
        self.options = options
        self.lifetimes = self._table("lifetimes", keys=["uuid"])
        self.skipped = self._table("skipped")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Each skipped file forms its own group in the aggregation, which avoids parsing it twice.
        sightings = self.options.sightings(self.options.parse(stream_df))
        filtered_df = sightings.filter("uuid IS NOT NULL OR skipped IS NOT NULL")
        return self.options.reduce(filtered_df, keys=["uuid", "skipped"])

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.lifetimes.upsert(
                batch_df.filter("skipped IS NULL").drop("skipped"), batch_id
            )
            self.skipped.append(
                batch_df.filter("skipped IS NOT NULL").select("skipped.*"), batch_id
            )

    def result(self) -> DataFrame:
        return lowercase_columns(self.options.finish(self.lifetimes.read()))


def stream_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a lifetime table whose final state matches the batch job's output."""
    files = with_file_size(stream_table(spark, data_dir, "archive_files"))
    return LifetimeStream(spark, new_scratch_path(spark, "stream")).catch_up(files)
