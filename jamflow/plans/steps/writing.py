"""Standalone round-trip steps that run each writer and read its output back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from jamflow.operators.cleaning import deduplicate_sightings, drop_null_rows
from jamflow.operators.nesting import (
    drop_envelope,
    drop_nested_fields,
    nested_to_json,
    add_snapshot_timestamp,
)
from jamflow.operators.ordering import with_row_index
from jamflow.plans import sql
from jamflow.plans.lifetimes.from_sightings import sighting_lifetimes
from jamflow.schemas import LIFETIME_COLUMNS, SIGHTING_ID
from jamflow.scratch import new_scratch_path
from jamflow.sinks import folders
from jamflow.sources.csv_files import read_written_csv
from jamflow.sources.tables import load_table


def snapshots_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pruned, timestamped snapshots as JSON Lines partitioned by day, and read them back."""
    pruned_df = drop_nested_fields(
        drop_envelope(load_table(spark, data_dir, "feed_snapshots"))
    )
    snapshot_json = to_json(struct("fecha", "tiempo", "jams")).alias("snapshot_json")
    path = new_scratch_path(spark, "json")
    folders.write_clean_json(
        add_snapshot_timestamp(pruned_df, "fecha").select("fecha", snapshot_json), path
    )
    return folders.read_clean_json(spark, path)


def sightings_as_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct sighting's level and delay to CSV by snapshot, and read them back."""
    raw_df = load_table(spark, data_dir, "jam_sightings")
    time_col = col("tiempo").cast("string").alias("time")
    sightings = deduplicate_sightings(raw_df, time_col, "uuid", "level", "delay")
    path = new_scratch_path(spark, "csv")
    folders.write_snapshot_csv(sightings, path)
    return folders.read_snapshot_csv(spark, path, sightings.schema)


def lifetimes_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored lifetimes to CSV in the standard column order, and read them back."""
    lifetimes = load_table(spark, data_dir, "stored_lifetimes")
    return folders.write_csv(
        lifetimes, new_scratch_path(spark, "csv"), LIFETIME_COLUMNS
    )


def lifetimes_appended_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored lifetimes to CSV, append those built from sightings, and read them back."""
    stored_df = load_table(spark, data_dir, "stored_lifetimes").select(
        *LIFETIME_COLUMNS
    )
    path = new_scratch_path(spark, "csv")
    folders.append_csv(stored_df, path)
    folders.append_csv(
        sighting_lifetimes(load_table(spark, data_dir, "jam_sightings")), path
    )
    return read_written_csv(spark, path, stored_df.schema)


def complete_lifetimes_as_indexed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lifetimes with no missing values to CSV, and read them back.

    The first column is a row index, assigned before incomplete rows are dropped.
    """
    indexed_df = with_row_index(
        load_table(spark, data_dir, "stored_lifetimes"), ["uuid"]
    )
    path = new_scratch_path(spark, "csv")
    return folders.write_indexed_csv(drop_null_rows(indexed_df), path, LIFETIME_COLUMNS)


def polylines_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each sighting's polyline to the JSON string used in CSV output."""
    return nested_to_json(
        load_table(spark, data_dir, "jam_sightings").select(*SIGHTING_ID, "line")
    )


SIGHTINGS_AS_SNAPSHOT_CSV_SQL = f"""
SELECT snapshot_id, pos, tiempo::VARCHAR AS time, nullif(uuid, '') AS uuid, level, delay
FROM {sql.DISTINCT_SIGHTINGS}
"""

LIFETIMES_AS_CSV_SQL = f"SELECT {', '.join(LIFETIME_COLUMNS)} FROM stored_lifetimes"

LIFETIMES_APPENDED_AS_CSV_SQL = f"""
{LIFETIMES_AS_CSV_SQL}
UNION ALL BY NAME ({sql.lifetimes("jam_sightings", sql.ATTRIBUTE_LIST, "snapshot_id, pos")})
"""

COMPLETE_LIFETIMES_SQL = f"""
SELECT row_number() OVER (ORDER BY uuid) - 1 AS row_index, {", ".join(LIFETIME_COLUMNS)}
FROM stored_lifetimes QUALIFY NOT ({" OR ".join(map(sql.is_missing, LIFETIME_COLUMNS))})
"""
