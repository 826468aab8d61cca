"""Spatial congestion metrics for grid cells, road segments and stretches with recurring jams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    inline,
    try_divide,
)

from jamflow.functions.geometry import SEGMENT_COLUMNS, is_valid_segment, segments
from jamflow.functions.times import truncate_to_day
from jamflow.functions.values import all_of, finite_or_null, is_finite
from jamflow.operators.cleaning import deduplicate_sightings
from jamflow.operators.sequences import with_streak_id
from jamflow.plans import sql
from jamflow.schemas import ENDPOINTS
from jamflow.sources.tables import load_table


def find_recurring_stretches(lifetimes: DataFrame, min_days: int = 2) -> DataFrame:
    """Find stretches, keyed by exact endpoints, where jams started on at least ``min_days`` days."""
    valid_lifetimes = lifetimes.filter(
        col("tiempo_min").isNotNull() & all_of(map(is_finite, ENDPOINTS))
    )
    daily_counts = valid_lifetimes.groupBy(
        *ENDPOINTS, truncate_to_day("tiempo_min").alias("day")
    ).count()
    return (
        with_streak_id(daily_counts, ENDPOINTS, "day")
        .groupBy(*ENDPOINTS, "streak")
        .agg(
            F.sum("count").alias("jams"),
            count("*").alias("length"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .groupBy(*ENDPOINTS)
        .agg(
            F.sum("jams").alias("jams"),
            F.sum("length").alias("days"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("length").alias("longest_streak"),
        )
        .filter(col("days") >= min_days)
    )


def recurring_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stretches where jams recur under new IDs, with their longest streak of consecutive days."""
    return find_recurring_stretches(load_table(spark, data_dir, "stored_lifetimes"))


def build_heat_map(sightings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute the sighting count, distinct jam count and mean level per grid cell.

    A sighting counts once in each cell that contains a point of its polyline.
    """
    points = sightings.select("*", inline("line")).filter(
        is_finite("x") & is_finite("y")
    )
    cell_cols = [
        floor(col(axis) * cells_per_degree).alias(f"cell_{axis}") for axis in "xy"
    ]
    return (
        deduplicate_sightings(points, "uuid", "level", *cell_cols)
        .groupBy("cell_x", "cell_y")
        .agg(
            count("*").alias("sightings"),
            count_distinct("uuid").alias("jams"),
            avg("level").alias("mean_level"),
        )
    )


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of congestion from all polyline points."""
    return build_heat_map(load_table(spark, data_dir, "jam_sightings"))


def aggregate_segment_load(sightings: DataFrame) -> DataFrame:
    """Compute sighting and jam counts, mean speed and last-seen time per directed road segment.

    A jam's polyline rarely changes, so sightings are pre-aggregated before it is exploded into
    segments. Polylines are shuffled as two coordinate arrays, half the size of an array of structs.
    """
    speed = finite_or_null("speedkmh")
    polyline_stats = (
        deduplicate_sightings(
            sightings, "uuid", "line.x", "line.y", "speedkmh", "tiempo"
        )
        .groupBy("uuid", "x", "y")
        .agg(
            count("*").alias("sightings"),
            F.sum(speed).alias("speed_sum"),
            count(speed).alias("speeds"),
            F.max("tiempo").alias("last_seen"),
        )
    )
    return (
        polyline_stats.select("*", inline(segments("x", "y")))
        .filter(is_valid_segment())
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.sum("sightings").alias("sightings"),
            count_distinct("uuid").alias("jams"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speedkmh"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split polylines into road segments and measure the congestion on each."""
    return aggregate_segment_load(load_table(spark, data_dir, "jam_sightings"))


RECURRING_STRETCHES_SQL = f"""
WITH jams AS (
    SELECT x1, y1, x2, y2, tiempo_min::DATE AS day,
           day - (dense_rank() OVER (PARTITION BY x1, y1, x2, y2 ORDER BY day))::INT AS streak
    FROM stored_lifetimes
    WHERE tiempo_min IS NOT NULL AND {sql.expand_template("isfinite(@)", ENDPOINTS, " AND ")})
SELECT x1, y1, x2, y2, count(*) AS jams, count(DISTINCT day) AS days, min(day) AS first_day,
       max(day) AS last_day, max(length) AS longest_streak
FROM (SELECT *, dense_rank() OVER (PARTITION BY x1, y1, x2, y2, streak ORDER BY day) AS length
      FROM jams)
GROUP BY ALL HAVING days >= 2
"""

CONGESTION_GRID_SQL = """
SELECT cell_x, cell_y, count(*) AS sightings, count(DISTINCT uuid) AS jams, avg(level) AS mean_level
FROM (SELECT DISTINCT snapshot_id, pos, uuid, level,
             floor(100 * p.x)::BIGINT AS cell_x, floor(100 * p.y)::BIGINT AS cell_y
      FROM (SELECT *, unnest(line) AS p FROM jam_sightings) WHERE isfinite(p.x) AND isfinite(p.y))
GROUP BY ALL
"""

SEGMENT_LOAD_SQL = """
SELECT from_x, from_y, to_x, to_y, count(*) AS sightings, count(DISTINCT uuid) AS jams,
       avg(speedkmh) FILTER (isfinite(speedkmh)) AS mean_speedkmh, max(tiempo) AS last_seen
FROM (SELECT DISTINCT snapshot_id, pos, uuid, speedkmh, tiempo,
             a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y
      FROM (SELECT *, unnest(line) AS a, unnest(line[2:]) AS b FROM jam_sightings))
WHERE isfinite(from_x) AND isfinite(from_y) AND isfinite(to_x) AND isfinite(to_y)
  AND (from_x <> to_x OR from_y <> to_y)
GROUP BY ALL
"""
