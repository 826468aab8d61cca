"""Flatten parsed snapshots into Parquet and CSV tables."""

from pyspark.sql import DataFrame, SparkSession

from jamflow.functions.times import truncate_to_day, parse_timestamp
from jamflow.operators.nesting import (
    drop_nested_fields,
    flatten_records_outer,
    flatten_records,
    keep_nested_fields,
    line_endpoints,
    add_snapshot_timestamp,
)
from jamflow.plans import sql
from jamflow.schemas import ATTRIBUTES, ENDPOINTS, JAM_COLUMNS, SIGHTING_ID
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import (
    DAY_PARTITION_COLUMN,
    read_snapshot_csv,
    write_parquet,
    write_snapshot_csv,
)
from jamflow.sources.tables import load_table


def typed_sightings(snapshots: DataFrame) -> DataFrame:
    """Return one row per jam per distinct snapshot, with parsed timestamp and polyline endpoints.

    A snapshot without jams yields a row with ``pos`` -1, to distinguish an empty poll from an outage.
    """
    projected_df = keep_nested_fields(snapshots, ["uuid", *ATTRIBUTES, "line"])
    timestamped_df = projected_df.select(
        "snapshot_id", parse_timestamp("tiempo").alias("tiempo"), "jams"
    )
    sightings = line_endpoints(flatten_records_outer(timestamped_df))
    return sightings.select(
        *SIGHTING_ID, "tiempo", "uuid", *ATTRIBUTES, *ENDPOINTS
    ).distinct()


def save_sightings(snapshots: DataFrame, output: str) -> DataFrame:
    """Write :func:`typed_sightings` partitioned by ``capture_day`` (null if there is no timestamp)."""
    dated_df = typed_sightings(snapshots).withColumn(
        DAY_PARTITION_COLUMN, truncate_to_day("tiempo")
    )
    # Rebalance so that a small partition gets one file and a large one is split across writers.
    return write_parquet(
        dated_df.hint("rebalance", DAY_PARTITION_COLUMN),
        output,
        partition_by=DAY_PARTITION_COLUMN,
    )


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed snapshots into a typed sightings table partitioned by day."""
    snapshots = load_table(spark, data_dir, "feed_snapshots")
    return save_sightings(snapshots, new_scratch_path(spark, "sightings")).drop(
        DAY_PARTITION_COLUMN
    )


def export_csvs(snapshots: DataFrame, output: str) -> DataFrame:
    """Write each distinct snapshot's jams as CSV, without excluded keys, and read them back."""
    timestamped_df = add_snapshot_timestamp(snapshots).select(
        "snapshot_id", "time", "jams"
    )
    deduplicated_df = drop_nested_fields(timestamped_df).dropDuplicates(["snapshot_id"])
    flattened_df = flatten_records(
        deduplicated_df.repartitionByRange("time", "snapshot_id")
    )
    sightings = flattened_df.select(
        *SIGHTING_ID, *flattened_df.drop(*SIGHTING_ID).columns
    )
    write_snapshot_csv(sightings, output, regroup=False)
    return read_snapshot_csv(snapshots.sparkSession, output, sightings.schema)


def export_snapshot_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed snapshots into CSV files grouped by time, preserving all values."""
    return export_csvs(
        load_table(spark, data_dir, "feed_snapshots"), new_scratch_path(spark, "csvs")
    )


FLATTEN_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, pos, tiempo, uuid, {sql.ATTRIBUTE_LIST}, {sql.ENDPOINTS} FROM {sql.FEED_JAMS}
UNION ALL BY NAME
SELECT snapshot_id, -1 AS pos, {sql.readable_time("tiempo")} AS tiempo
FROM {sql.DISTINCT_SNAPSHOTS} WHERE coalesce(len(jams), 0) = 0
"""

EXPORT_SNAPSHOT_CSVS_SQL = f"""
SELECT * REPLACE (
    {sql.expand_template("nullif(@, '') AS @", ("time", "uuid", "city", "endnode", "street", "extratag"))})
FROM (SELECT snapshot_id, pos, time, {", ".join(JAM_COLUMNS)} FROM {sql.FEED_JAMS})
"""
