"""Compute lifetimes from the flat sighting table, then upsert them or join them to each row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from jamflow.functions.times import duration_seconds
from jamflow.operators import lifetimes
from jamflow.operators.cleaning import nullify_sentinels
from jamflow.operators.nesting import line_endpoints
from jamflow.plans import sql
from jamflow.schemas import ATTRIBUTES, ENDPOINTS, LIFETIME_COLUMNS, SIGHTING_ID
from jamflow.scratch import materialize, new_scratch_path
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.tables import load_table


def sighting_lifetimes(sightings: DataFrame) -> DataFrame:
    """Aggregate a sighting table into one row per jam."""
    projected = sightings.select(*SIGHTING_ID, "tiempo", "uuid", *ATTRIBUTES, "line")
    valid_sightings = line_endpoints(projected.filter(col("uuid").isNotNull()))
    return lifetimes.reduce_lifetimes(valid_sightings, SIGHTING_ID).select(
        *LIFETIME_COLUMNS
    )


class LifetimeStore:
    """A lifetime ``table`` stored at ``path`` and updated incrementally from batches of sightings.

    ``origin`` records whether a jam came from the initial load (``stored``), from upserted batches
    (``new``) or from ``both``. NaN is stored as null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, keys=["uuid"])

    def fill(self, initial_lifetimes: DataFrame) -> None:
        """Overwrite the table with precomputed lifetimes."""
        self.table.replace(_with_origin(initial_lifetimes, "stored"))

    def upsert(self, sightings: DataFrame) -> None:
        """Insert new jams and extend the time bounds of existing ones.

        Only the jams in this batch are written. A jam's attributes are updated only if the batch
        has a strictly earlier sighting, so the upsert is idempotent.
        """
        updates = _with_origin(sighting_lifetimes(sightings), "new")
        if self.table.exists():
            updates = materialize(updates, "load")
            existing = self.table.read(only=updates).withColumn("side", lit(0))
            combined = existing.unionByName(updates.withColumn("side", lit(1)))
            origin = when(
                F.min("origin") == F.max("origin"), F.min("origin")
            ).otherwise("both")
            updates = lifetimes.merge_lifetimes(
                combined, ["tiempo_min", "side"], origin=origin
            )
        self.table.upsert(updates.select(*LIFETIME_COLUMNS, "origin"))


def upsert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sightings into the stored lifetimes, applying corrections from late-arriving data."""
    store = LifetimeStore(spark, new_scratch_path(spark, "lifetimes"))
    store.fill(load_table(spark, data_dir, "stored_lifetimes"))
    store.upsert(load_table(spark, data_dir, "jam_sightings"))
    return store.table.read()


def with_jam_age(sightings: DataFrame) -> DataFrame:
    """Add the jam's time bounds, the seconds since its first sighting and those until its last."""
    bounds = materialize(lifetimes.time_bounds(sightings), "bounds")
    return lifetimes.attach_time_bounds(sightings, bounds).withColumns(
        {
            "age_seconds": duration_seconds("tiempo_min", "tiempo"),
            "remaining_seconds": duration_seconds("tiempo", "tiempo_max"),
        }
    )


def attach_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sighting with its jam's time bounds, age and remaining duration."""
    sightings = load_table(spark, data_dir, "jam_sightings")
    return with_jam_age(sightings.select(*SIGHTING_ID, "uuid", "tiempo"))


def _with_origin(df: DataFrame, origin: str) -> DataFrame:
    without_nan = nullify_sentinels(df.select(*LIFETIME_COLUMNS), tokens=())
    return without_nan.withColumn("origin", lit(origin))


UPSERT_LIFETIMES_SQL = f"""
WITH sides AS (
    SELECT *, 'stored' AS side FROM stored_lifetimes
    UNION ALL BY NAME
    SELECT *, 'new' AS side
    FROM ({sql.lifetimes("jam_sightings", sql.ATTRIBUTE_LIST, "snapshot_id, pos")})),
merged AS (
    SELECT s.* REPLACE (
               min(s.tiempo_min) OVER jam AS tiempo_min, max(s.tiempo_max) OVER jam AS tiempo_max,
               {sql.expand_template("if(isnan(@), NULL, @) AS @", ("speedkmh", "speed", *ENDPOINTS))}),
           CASE WHEN count(*) OVER jam = 2 THEN 'both' ELSE side END AS origin
    FROM sides s
    WINDOW jam AS (PARTITION BY uuid)
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY s.tiempo_min NULLS LAST, side DESC) = 1)
SELECT {", ".join(LIFETIME_COLUMNS)}, origin FROM merged
"""

ATTACH_TIME_BOUNDS_SQL = f"""
SELECT snapshot_id, pos, uuid, tiempo, tiempo_min, tiempo_max,
       {sql.seconds_between("tiempo_min", "tiempo")} AS age_seconds,
       {sql.seconds_between("tiempo", "tiempo_max")} AS remaining_seconds
FROM jam_sightings LEFT JOIN (
    SELECT uuid, min(tiempo) AS tiempo_min, max(tiempo) AS tiempo_max
    FROM jam_sightings GROUP BY uuid) USING (uuid)
"""
