"""Streaming traffic views: 15-minute aggregates per city and sessionized episodes per jam."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from jamflow.functions.times import (
    exact_duration_seconds,
    time_bucket_start,
    time_bucket,
)
from jamflow.functions.values import finite_or_null
from jamflow.operators.joins import semi_join
from jamflow.operators.sequences import as_spans, sessionize_spans
from jamflow.plans import sql
from jamflow.plans.traffic.jams import EPISODE_GAP_SECONDS, EPISODE_SIGHTINGS_SQL
from jamflow.schemas import SIGHTING_ID, TIME_BOUNDS
from jamflow.scratch import cached, new_scratch_path
from jamflow.sources.tables import stream_table
from jamflow.streaming.job import StreamJob


class CityWindowStream(StreamJob):
    """Maintains congestion metrics per city and tumbling window in the ``windows`` table.

    Streaming does not support distinct counts, and collecting a set per window would be unbounded.
    Instead, a second branch deduplicates jams per window, and the aggregation counts those rows.
    """

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = 900):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.windows = self._table("windows", keys=["city", "window_start"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        bucket = time_bucket("tiempo", self.window_seconds)
        bucketed_df = stream_df.dropna(subset=["uuid", "tiempo"]).withColumn(
            "slot", bucket
        )
        sightings = bucketed_df.select(
            *SIGHTING_ID, "city", "slot", "level", "speedkmh"
        )
        distinct_jams = bucketed_df.select("city", "slot", "uuid").dropDuplicates()
        return (
            sightings.dropDuplicates(list(SIGHTING_ID))
            .unionByName(distinct_jams, allowMissingColumns=True)
            .groupBy(
                "city",
                time_bucket_start("slot", self.window_seconds).alias("window_start"),
            )
            .agg(
                count("snapshot_id").alias("sightings"),
                count("uuid").alias("jams"),
                F.max("level").alias("max_level"),
                avg(finite_or_null("speedkmh")).alias("mean_speedkmh"),
            )
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sightings and aggregate each city's congestion in 15-minute windows."""
    sightings = stream_table(spark, data_dir, "jam_sightings")
    return CityWindowStream(spark, new_scratch_path(spark, "stream")).catch_up(
        sightings
    )


class EpisodeStream(StreamJob):
    """Sessionizes each jam's sightings into the ``episodes`` table.

    Spark's session windows emit a session only after the watermark closes it, so the output table
    serves as the state instead. Each batch is merged with the stored episodes it could affect and
    replaces them, so a late sighting can extend an episode or merge two. The stored ``last_slot``
    lets the scan skip files that contain only older episodes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap_seconds: int = EPISODE_GAP_SECONDS,
    ):
        super().__init__(spark, folder)
        self.max_gap_seconds = max_gap_seconds
        self.episodes = self._table("episodes", keys=["uuid", "tiempo_min"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=["uuid", "tiempo"])
        return as_spans(valid_df.selectExpr("uuid", "tiempo", "level AS peak_level"))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.episodes.exists():
            self.episodes.upsert(self._merge(batch_df), batch_id)
            return
        with cached(self._merge(batch_df)) as new_df:
            cutoff = new_df.agg(
                time_bucket(F.min("tiempo_min"), self.max_gap_seconds) - 1
            ).first()[0]
            recent_df = self.episodes.read().filter(col("last_slot") >= cutoff)
            stored_df = semi_join(recent_df, new_df, ["uuid"])
            self.episodes.upsert(
                self._merge(new_df.union(stored_df)), batch_id, cleared=stored_df
            )

    def result(self) -> DataFrame:
        """Return the episodes. ``ongoing`` changes over time, so it is computed on read."""
        episodes = self.episodes.read().drop("last_slot")
        gap = exact_duration_seconds(
            "tiempo_max", episodes.select(F.max("tiempo_max")).scalar()
        )
        return episodes.withColumn("ongoing", gap <= self.max_gap_seconds)

    def _merge(self, spans: DataFrame) -> DataFrame:
        episodes = sessionize_spans(
            spans, "uuid", self.max_gap_seconds, peak_level=F.max
        )
        last_slot = time_bucket("tiempo_max", self.max_gap_seconds).alias("last_slot")
        return episodes.select("uuid", *TIME_BOUNDS, "peak_level", last_slot)


def stream_jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed sightings into episodes per jam and flag the ongoing ones."""
    sightings = stream_table(spark, data_dir, "jam_sightings")
    return EpisodeStream(spark, new_scratch_path(spark, "stream")).catch_up(sightings)


CITY_WINDOWS_SQL = f"""
SELECT city, time_bucket(INTERVAL 15 MINUTE, tiempo) AS window_start, count(*) AS sightings,
       count(DISTINCT uuid) AS jams, max(level) AS max_level,
       avg(speedkmh) FILTER (isfinite(speedkmh)) AS mean_speedkmh
FROM {sql.DISTINCT_SIGHTINGS} WHERE uuid IS NOT NULL AND tiempo IS NOT NULL GROUP BY ALL
"""

ONGOING_EPISODES_SQL = f"""
SELECT uuid, min(tiempo) AS tiempo_min, max(tiempo) AS tiempo_max, max(level) AS peak_level,
       {sql.seconds_between("max(tiempo)", "max(max(tiempo)) OVER ()")} <= {EPISODE_GAP_SECONDS} AS ongoing
FROM ({EPISODE_SIGHTINGS_SQL}) GROUP BY uuid, episode
"""
