"""Standalone steps for pruning columns, flattening nested data and aligning schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from jamflow.operators import columns, nesting
from jamflow.plans import sql
from jamflow.schemas import (
    ENDPOINTS,
    ENVELOPE_KEYS,
    JAM_COLUMNS,
    SIGHTING_ID,
    TIME_BOUNDS,
)
from jamflow.sources.tables import load_table

_OVERVIEW_COLUMNS = ("uuid", "city", "level", *TIME_BOUNDS, *ENDPOINTS)
_NON_MODEL_COLUMNS = (
    "uuid",
    "city",
    "endNode",
    "speedKMH",
    "updateMillis",
    "pubMillis",
)
_ENGLISH_NAMES = {"tiempo_min": "first_seen", "tiempo_max": "last_seen"}


def snapshots_without_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the envelope (poll metadata) columns from the feed snapshots."""
    return nesting.drop_envelope(load_table(spark, data_dir, "feed_snapshots"))


def snapshots_without_unwanted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unused fields from every element of each snapshot's ``jams`` array."""
    snapshots = load_table(spark, data_dir, "feed_snapshots")
    return nesting.drop_nested_fields(snapshots.select("snapshot_id", "jams"))


def stamped_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the timestamp token from each snapshot's file name as ``fecha``."""
    snapshots = load_table(spark, data_dir, "feed_snapshots")
    return nesting.add_snapshot_timestamp(
        snapshots.select("snapshot_id", "file_name"), "fecha"
    )


def listed_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ingested snapshot into one row per jam, with one column per field."""
    return nesting.flatten_records(snapshots_without_unwanted_keys(spark, data_dir))


def polls_with_their_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ingested snapshot's jams with its timestamp; an empty snapshot keeps one row."""
    snapshots = load_table(spark, data_dir, "feed_snapshots").select(
        "snapshot_id", "tiempo", "jams"
    )
    return nesting.flatten_records_outer(
        nesting.keep_nested_fields(snapshots, ["uuid", "level"])
    )


def jam_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the alert reported as each jam's cause, flattening its nested fields into columns."""
    snapshots = load_table(spark, data_dir, "feed_snapshots")
    causes = snapshots.select(
        "snapshot_id", posexplode("jams.causealert").alias("pos", "cause")
    )
    alerts = nesting.expand_struct(causes.filter(col("cause").isNotNull()), "cause")
    return nesting.expand_struct(alerts, "spot")


def sighting_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first and last points of each sighting's polyline."""
    sightings = load_table(spark, data_dir, "jam_sightings")
    return nesting.line_endpoints(sightings.select(*SIGHTING_ID, "line"))


def lifetime_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the location, time bounds and severity level of each stored jam."""
    return columns.select_columns(
        load_table(spark, data_dir, "stored_lifetimes"), _OVERVIEW_COLUMNS
    )


def lifetimes_for_the_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns the model does not use from the stored lifetimes."""
    return columns.drop_columns(
        load_table(spark, data_dir, "stored_lifetimes"), _NON_MODEL_COLUMNS
    )


def lifetimes_in_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the stored lifetimes' timestamp columns to ``first_seen`` and ``last_seen``."""
    return columns.rename_columns(
        load_table(spark, data_dir, "stored_lifetimes"), _ENGLISH_NAMES
    )


def stored_and_block_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the final and unmerged lifetimes by name; only the latter have a ``block_id``."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("stored_lifetimes", "block_lifetimes")
    )
    return columns.union_by_name(*tables)


SNAPSHOTS_WITHOUT_ENVELOPE_SQL = f"""
SELECT * EXCLUDE ({", ".join(ENVELOPE_KEYS)}) FROM feed_snapshots
"""

SNAPSHOTS_WITHOUT_UNWANTED_KEYS_SQL = f"""
SELECT snapshot_id, [CASE WHEN jam IS NOT NULL
                          THEN struct_pack({sql.expand_template("@ := jam.@", JAM_COLUMNS)})
                     END FOR jam IN jams] AS jams
FROM feed_snapshots
"""

STAMPED_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, file_name, {sql.token("file_name")} AS fecha FROM feed_snapshots
"""

LISTED_JAMS_SQL = f"""
SELECT snapshot_id, pos, {sql.expand_template("jam.@", JAM_COLUMNS)} FROM (
    SELECT snapshot_id, (generate_subscripts(jams, 1) - 1)::INT AS pos, unnest(jams) AS jam
    FROM feed_snapshots)
"""

POLLS_WITH_THEIR_JAMS_SQL = """
SELECT snapshot_id, tiempo, (generate_subscripts(jams, 1) - 1)::INT AS pos,
       unnest(jams).uuid AS uuid, unnest(jams).level AS level
FROM feed_snapshots
UNION ALL
SELECT snapshot_id, tiempo, -1, NULL, NULL FROM feed_snapshots WHERE coalesce(len(jams), 0) = 0
"""

JAM_CAUSES_SQL = """
SELECT snapshot_id, pos, cause.uuid, cause.kind, cause.spot.x, cause.spot.y FROM (
    SELECT snapshot_id, (generate_subscripts(jams, 1) - 1)::INT AS pos,
           unnest(jams).causealert AS cause
    FROM feed_snapshots)
WHERE cause IS NOT NULL
"""

SIGHTING_ENDPOINTS_SQL = f"SELECT snapshot_id, pos, {sql.ENDPOINTS} FROM jam_sightings"

LIFETIME_OVERVIEW_SQL = f"SELECT {', '.join(_OVERVIEW_COLUMNS)} FROM stored_lifetimes"

LIFETIMES_FOR_THE_MODEL_SQL = f"""
SELECT * EXCLUDE ({", ".join(_NON_MODEL_COLUMNS)}) FROM stored_lifetimes
"""

LIFETIMES_IN_ENGLISH_SQL = """
SELECT * RENAME (tiempo_min AS first_seen, tiempo_max AS last_seen) FROM stored_lifetimes
"""

STORED_AND_BLOCK_LIFETIMES_SQL = (
    "FROM stored_lifetimes UNION ALL BY NAME FROM block_lifetimes"
)
