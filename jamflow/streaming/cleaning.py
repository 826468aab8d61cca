"""Streaming snapshot cleaning and null profiling to monitor the fixed list of required columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from jamflow.functions.times import truncate_to_day
from jamflow.operators.cleaning import is_complete, missing_in
from jamflow.operators.nesting import (
    flatten_records,
    keep_nested_fields,
    add_snapshot_timestamp,
)
from jamflow.plans import sql
from jamflow.schemas import JAM_COLUMNS, SIGHTING_ID, SPARSE_THRESHOLD
from jamflow.scratch import cached, new_scratch_path
from jamflow.sources.tables import stream_table
from jamflow.streaming.job import StreamJob

# A stream cannot detect sparse columns up front, so exclude the two that are usually sparse.
REQUIRED_FIELDS = tuple(
    name for name in JAM_COLUMNS if name not in ("endnode", "extratag")
)


class CleaningStream(StreamJob):
    """Deduplicates snapshots and appends their complete sightings to the ``clean`` table.

    Incomplete sightings go to ``quarantine`` with their ``missing_columns``. Only ``time`` and the
    jam ``fields`` are selected and validated.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fields: Sequence[str] = REQUIRED_FIELDS
    ):
        super().__init__(spark, folder)
        self.fields = fields
        self.clean = self._table("clean")
        self.quarantine = self._table("quarantine")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        snapshots = add_snapshot_timestamp(stream_df).select(
            "snapshot_id", "time", "jams"
        )
        return keep_nested_fields(snapshots, self.fields).dropDuplicates(
            ["snapshot_id"]
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        required = ("time", *self.fields)
        with cached(batch_df):
            sightings = flatten_records(batch_df).select(*SIGHTING_ID, *required)
            is_valid = is_complete(sightings, required)
            missing = array(
                [when(missing_in(sightings, name), name) for name in required]
            )
            annotated_df = sightings.withColumn(
                "missing_columns", array_compact(missing)
            )
            self.clean.append(sightings.filter(is_valid), batch_id)
            self.quarantine.append(annotated_df.filter(~is_valid), batch_id)

    def result(self) -> DataFrame:
        return self.clean.read()


def stream_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed snapshots into a deduplicated table of complete sightings."""
    snapshots = stream_table(spark, data_dir, "feed_snapshots")
    return CleaningStream(spark, new_scratch_path(spark, "stream")).catch_up(snapshots)


class NullProfileStream(StreamJob):
    """Maintains each sighting column's missing rate per capture day in the ``profile`` table."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SPARSE_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.profile = self._table("profile", keys=["capture_day"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        columns = [
            name for name in stream_df.columns if name not in (*SIGHTING_ID, "tiempo")
        ]
        missing_counts = array(
            [count_if(missing_in(stream_df, name)) for name in columns]
        )
        return (
            stream_df.groupBy(truncate_to_day("tiempo").alias("capture_day"))
            .agg(count("*").alias("total_rows"), missing_counts.alias("counts"))
            .select("*", explode(map_from_arrays(lit(columns), "counts")))
            .selectExpr(
                "capture_day", "key AS column_name", "total_rows", "value AS missing"
            )
            .withColumn("null_fraction", col("missing") / col("total_rows"))
            .withColumn("sparse", col("null_fraction") >= self.threshold)
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profile.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.profile.read()


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sightings and flag days when a column's missing rate reaches the sparse threshold."""
    sightings = stream_table(spark, data_dir, "jam_sightings")
    return NullProfileStream(spark, new_scratch_path(spark, "stream")).catch_up(
        sightings
    )


SETTLED_SIGHTINGS_SQL = f"""
SELECT snapshot_id, pos, time, {", ".join(REQUIRED_FIELDS)} FROM {sql.FEED_JAMS}
WHERE NOT ({sql.is_missing_marker("time")} OR {" OR ".join(map(sql.is_missing, REQUIRED_FIELDS))})
"""

DAILY_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT tiempo::DATE AS capture_day, '{name}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({sql.is_missing(name)}) AS missing,
               missing / total_rows AS null_fraction, 10 * missing >= total_rows AS sparse
        FROM jam_sightings GROUP BY 1"""
    for name in JAM_COLUMNS
)
