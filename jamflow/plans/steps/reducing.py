"""Standalone steps for cleaning sightings and aggregating them into lifetimes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from jamflow.functions.times import duration_seconds, epoch_seconds
from jamflow.operators import cleaning
from jamflow.operators.lifetimes import dedup_by_key, time_bounds
from jamflow.operators.nesting import (
    drop_nested_fields,
    flatten_records,
    add_snapshot_timestamp,
)
from jamflow.operators.ordering import (
    number_rows,
    order_by_snapshot,
    take_rows,
    with_row_index,
)
from jamflow.plans import sql
from jamflow.schemas import SIGHTING_ID, TIME_BOUNDS
from jamflow.sources.tables import load_table


def sightings_with_plain_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and missing-value markers in the sightings with null."""
    return cleaning.nullify_sentinels(load_table(spark, data_dir, "jam_sightings"))


def sightings_in_dense_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse columns from the sightings, keeping all rows."""
    sightings = load_table(spark, data_dir, "jam_sightings")
    return cleaning.drop_sparse_columns(sightings, protected=SIGHTING_ID)


def sightings_lacking_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sightings with any missing value. Few remain, as sparse columns aren't dropped first."""
    return cleaning.drop_null_rows(load_table(spark, data_dir, "jam_sightings"))


def numbered_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sighting a row index, ordered by snapshot and position."""
    sightings = load_table(spark, data_dir, "jam_sightings")
    return with_row_index(sightings.select(*SIGHTING_ID, "uuid"), SIGHTING_ID)


def clean_feed_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parsed snapshots into sightings, then drop sparse columns and incomplete rows."""
    snapshots = load_table(spark, data_dir, "feed_snapshots")
    ordered_df = order_by_snapshot(drop_nested_fields(snapshots), "snapshot_id")
    sightings = flatten_records(
        add_snapshot_timestamp(ordered_df).select("time", "jams")
    ).drop("pos")
    return cleaning.clean_observations(number_rows(sightings), sightings.columns).rows


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest sighting of each jam, with all columns."""
    sightings = load_table(spark, data_dir, "jam_sightings").filter(
        col("uuid").isNotNull()
    )
    return dedup_by_key(sightings, ["uuid"], ["tiempo", *SIGHTING_ID])


def sighting_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last timestamps and the sighting count for each jam."""
    sightings = load_table(spark, data_dir, "jam_sightings")
    return time_bounds(sightings.filter(col("uuid").isNotNull()))


def lifetimes_in_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored jam's start and end timestamps to fractional epoch seconds."""
    lifetimes = load_table(spark, data_dir, "stored_lifetimes")
    return lifetimes.select(
        "uuid", *(epoch_seconds(name).alias(name) for name in TIME_BOUNDS)
    )


def lifetime_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored jam's duration in seconds."""
    lifetimes = load_table(spark, data_dir, "stored_lifetimes")
    return lifetimes.select(
        "uuid", "city", duration_seconds(*TIME_BOUNDS).alias("duracion")
    )


def longest_jams(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` stored jams by duration."""
    return take_rows(lifetime_durations(spark, data_dir), n, [desc("duracion"), "uuid"])


SIGHTINGS_WITH_PLAIN_NULLS_SQL = f"""
SELECT * REPLACE (
    {", ".join(f"if({sql.is_missing(c)}, NULL, {c}) AS {c}" for c in sql.SIGHTING_COLUMNS)})
FROM jam_sightings
"""

SIGHTINGS_LACKING_NOTHING_SQL = f"""
FROM jam_sightings WHERE NOT ({" OR ".join(map(sql.is_missing, sql.SIGHTING_COLUMNS))})
"""

NUMBERED_SIGHTINGS_SQL = """
SELECT snapshot_id, pos, uuid, row_number() OVER (ORDER BY snapshot_id, pos) - 1 AS row_index
FROM jam_sightings
"""

FIRST_SIGHTINGS_SQL = """
FROM jam_sightings WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY tiempo NULLS LAST, snapshot_id, pos) = 1
"""

SIGHTING_TIME_BOUNDS_SQL = """
SELECT uuid, min(tiempo) AS tiempo_min, max(tiempo) AS tiempo_max, count(*) AS n
FROM jam_sightings WHERE uuid IS NOT NULL GROUP BY uuid
"""

LIFETIMES_IN_EPOCH_SECONDS_SQL = f"""
SELECT uuid, {sql.expand_template("epoch_us(@) / 1e6 AS @", TIME_BOUNDS)} FROM stored_lifetimes
"""

LIFETIME_DURATIONS_SQL = (
    f"SELECT uuid, city, {sql.DURATION} AS duracion FROM stored_lifetimes"
)

LONGEST_JAMS_SQL = (
    f"{LIFETIME_DURATIONS_SQL} ORDER BY duracion DESC NULLS LAST, uuid LIMIT 10"
)
