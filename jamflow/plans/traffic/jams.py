"""Jam-level analysis: episodes, evolution, level transitions and duration survival curves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
)

from jamflow.functions.times import duration_seconds
from jamflow.functions.values import finite_or_null
from jamflow.operators.cleaning import deduplicate_sightings
from jamflow.operators.lifetimes import dedup_by_key
from jamflow.operators.sequences import as_spans, consecutive_pairs, sessionize_spans
from jamflow.plans import sql
from jamflow.schemas import POLL_SECONDS, SIGHTING_ID, TIME_BOUNDS
from jamflow.sources.tables import load_table

# A gap between sightings longer than this ends the episode, even if the jam ID reappears.
EPISODE_GAP_SECONDS = 1_800


def split_into_episodes(
    sightings: DataFrame, max_gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize sightings into one row per jam episode, with the gap since the previous one."""
    valid_sightings = deduplicate_sightings(sightings, "uuid", "tiempo").dropna()
    spans = as_spans(valid_sightings).withColumn("sightings", lit(1))
    gap = duration_seconds("previous_end", "tiempo_min").alias("gap_seconds")
    episodes = sessionize_spans(spans, "uuid", max_gap_seconds, sightings=F.sum)
    return episodes.select("uuid", "episode", *TIME_BOUNDS, "sightings", gap)


def jam_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lifetime at long gaps, since a reappearing ID inflates the jam's duration."""
    return split_into_episodes(load_table(spark, data_dir, "jam_sightings"))


def summarize_evolution(sightings: DataFrame) -> DataFrame:
    """Compute each jam's first, last and peak level, maximum length and mean speed."""
    deduped = deduplicate_sightings(
        sightings, "uuid", "tiempo", "level", "length", "speedkmh"
    )
    time_sort_key = struct("tiempo", *SIGHTING_ID)
    peak_sort_key = when(
        col("level").isNotNull(), struct(bitwise_not("level"), "tiempo")
    )
    return (
        deduped.dropna(subset=["uuid", "tiempo"])
        .groupBy("uuid")
        .agg(
            count("*").alias("sightings"),
            min_by("level", time_sort_key).alias("first_level"),
            max_by("level", time_sort_key).alias("last_level"),
            F.max("level").alias("peak_level"),
            min_by("tiempo", peak_sort_key).alias("peak_time"),
            F.max("length").alias("max_length"),
            avg(finite_or_null("speedkmh")).alias("mean_speedkmh"),
        )
    )


def jam_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each jam over all its sightings, not just the one stored in its lifetime record."""
    return summarize_evolution(load_table(spark, data_dir, "jam_sightings"))


def count_transitions(sightings: DataFrame) -> DataFrame:
    """Count level transitions per road type, with each one's ``share`` of its ``from_level``."""
    projected = sightings.select(*SIGHTING_ID, "uuid", "tiempo", "level", "roadtype")
    valid_sightings = projected.dropna(subset=["uuid", "tiempo", "level"])
    deduped = dedup_by_key(valid_sightings, ["uuid", "tiempo"], SIGHTING_ID)
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("roadtype", "from_level")
    )
    return (
        consecutive_pairs(deduped, "uuid", "tiempo", ["roadtype", "level"])
        .selectExpr(
            "earlier.roadtype", "earlier.level AS from_level", "later.level AS to_level"
        )
        .groupBy("roadtype", "from_level", "to_level")
        .agg(count("*").alias("transitions"))
        .withColumn("share", col("transitions") / outgoing_total)
    )


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count congestion level transitions between consecutive sightings of each jam."""
    return count_transitions(load_table(spark, data_dir, "jam_sightings"))


def estimate_survival(
    lifetimes: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Estimate a Kaplan-Meier (1958) survival curve per level, with duration measured in ``polls``.

    A jam last seen within one poll interval of the table's latest timestamp may still be active.
    It is ``censored``: at risk for as long as it was observed, but not counted as ``ended``.
    """
    valid_lifetimes = lifetimes.filter(col("tiempo_min") <= col("tiempo_max"))
    observation_end = valid_lifetimes.select(F.max("tiempo_max")).scalar()
    observations = valid_lifetimes.select(
        "level",
        floor(duration_seconds(*TIME_BOUNDS) / poll_seconds + 0.5).alias("polls"),
        (duration_seconds("tiempo_max", observation_end) < poll_seconds).alias("open"),
    )
    level_window = Window.partitionBy("level")
    at_risk = F.sum(col("ended") + col("censored")).over(
        level_window.orderBy(desc("polls"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        level_window.orderBy("polls")
    )
    return (
        observations.groupBy("level", "polls")
        .agg(count_if(~col("open")).alias("ended"), count_if("open").alias("censored"))
        .withColumn("at_risk", at_risk)
        .withColumn("survival", survival)
    )


def duration_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate jam survival probabilities per level, treating ongoing jams as right-censored."""
    return estimate_survival(load_table(spark, data_dir, "stored_lifetimes"))


# Deduplicated sightings with a non-null ID and timestamp, each with its episode number.
EPISODE_SIGHTINGS_SQL = f"""
SELECT *, 1 + count(*) FILTER (step > {EPISODE_GAP_SECONDS})
              OVER (PARTITION BY uuid ORDER BY tiempo) AS episode
FROM (SELECT uuid, tiempo, level,
             {sql.seconds_between("lag(tiempo) OVER (PARTITION BY uuid ORDER BY tiempo)", "tiempo")} AS step
      FROM {sql.DISTINCT_SIGHTINGS} WHERE uuid IS NOT NULL AND tiempo IS NOT NULL)
"""

JAM_EPISODES_SQL = f"""
SELECT uuid, episode, min(tiempo) AS tiempo_min, max(tiempo) AS tiempo_max, count(*) AS sightings,
       max(step) FILTER (step > {EPISODE_GAP_SECONDS}) AS gap_seconds
FROM ({EPISODE_SIGHTINGS_SQL}) GROUP BY ALL
"""

JAM_EVOLUTION_SQL = f"""
SELECT uuid, count(*) AS sightings,
       first(level ORDER BY tiempo, snapshot_id, pos) AS first_level,
       last(level ORDER BY tiempo, snapshot_id, pos) AS last_level, max(level) AS peak_level,
       first(tiempo ORDER BY level DESC, tiempo) FILTER (level IS NOT NULL) AS peak_time,
       max(length) AS max_length, avg(speedkmh) FILTER (isfinite(speedkmh)) AS mean_speedkmh
FROM {sql.DISTINCT_SIGHTINGS} WHERE uuid IS NOT NULL AND tiempo IS NOT NULL GROUP BY uuid
"""

LEVEL_TRANSITIONS_SQL = """
WITH moments AS (
    SELECT * FROM jam_sightings WHERE uuid IS NOT NULL AND tiempo IS NOT NULL AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid, tiempo ORDER BY snapshot_id, pos) = 1),
steps AS (
    SELECT roadtype, level AS from_level,
           lead(level) OVER (PARTITION BY uuid ORDER BY tiempo) AS to_level
    FROM moments QUALIFY to_level IS NOT NULL)
SELECT roadtype, from_level, to_level, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY roadtype, from_level) AS share
FROM steps GROUP BY roadtype, from_level, to_level
"""

DURATION_SURVIVAL_SQL = f"""
WITH watched AS (
    SELECT level, floor({sql.DURATION} / 300 + 0.5)::BIGINT AS polls,
           {sql.seconds_between("tiempo_max", "max(tiempo_max) OVER ()")} < 300 AS open,
           count(*) OVER (PARTITION BY level ORDER BY polls DESC) AS at_risk
    FROM stored_lifetimes WHERE tiempo_min <= tiempo_max),
steps AS (
    SELECT level, polls, count(*) FILTER (NOT open) AS ended, count(*) FILTER (open) AS censored,
           at_risk
    FROM watched GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY level ORDER BY polls) AS survival
FROM steps
"""
