"""City-level congestion metrics: durations, weekly profiles, concurrency and bottlenecks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hour,
    lead,
    row_number,
    weekday,
    when,
)

from jamflow.functions.times import (
    duration_seconds,
    exact_duration_seconds,
    time_bucket_start,
    time_bucket,
)
from jamflow.functions.values import finite_or_null, text_or_null
from jamflow.operators.cleaning import deduplicate_sightings, drop_null_rows
from jamflow.operators.joins import join_null_safe
from jamflow.operators.statistics import exact_percentiles
from jamflow.plans import sql
from jamflow.schemas import CLOSURE_LEVEL, TIME_BOUNDS
from jamflow.sources.tables import load_table

_SECONDS_PER_HOUR = 3_600


def summarize_durations(lifetimes: DataFrame) -> DataFrame:
    """Compute duration statistics at three grains: ``city_roadtype``, ``city`` and ``all``."""
    group_cols = ["grain", "city", "roadtype"]
    grains_expr = "stack(3, 'city_roadtype', city, roadtype, 'city', city, NULL, 'all', NULL, NULL)"
    durations = (
        lifetimes.dropna(subset=list(TIME_BOUNDS))
        .select("city", "roadtype", duration_seconds(*TIME_BOUNDS).alias("seconds"))
        .select(expr(grains_expr).alias(*group_cols), "seconds")
    )
    totals = durations.groupBy(*group_cols).agg(
        count("*").alias("jams"),
        count_if(col("seconds") == 0).alias("seen_once"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    percents = {"median_seconds": 50, "p90_seconds": 90}
    percentiles = exact_percentiles(durations, group_cols, "seconds", percents)
    return join_null_safe(totals, percentiles, group_cols, "inner").select(
        *group_cols, "jams", "seen_once", "mean_seconds", *percents, "max_seconds"
    )


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize jam durations by city and road type, with subtotals and exact percentiles."""
    return summarize_durations(load_table(spark, data_dir, "stored_lifetimes"))


def build_weekly_profile(sightings: DataFrame) -> DataFrame:
    """Aggregate sightings by city, weekday (Monday is 1) and hour.

    Road closures report a delay of -1, which is excluded from the mean delay.
    """
    deduped = deduplicate_sightings(
        sightings, "tiempo", "city", "uuid", "level", "speedkmh", "delay"
    )
    return (
        deduped.filter(col("tiempo").isNotNull())
        .groupBy(
            text_or_null("city").alias("city"),
            (weekday("tiempo") + 1).alias("weekday"),
            hour("tiempo").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("sightings"),
            count_distinct("uuid").alias("jams"),
            count_if(col("level") == CLOSURE_LEVEL).alias("closures"),
            avg(finite_or_null("speedkmh")).alias("mean_speedkmh"),
            avg(when(col("delay") >= 0, col("delay"))).alias("mean_delay"),
        )
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's congestion by weekday and hour."""
    return build_weekly_profile(load_table(spark, data_dir, "jam_sightings"))


def hourly_concurrency(lifetimes: DataFrame) -> DataFrame:
    """Count ``alive``, ``begun``, ``ended`` and ``peak`` concurrent jams per city and hour.

    A sweep line runs over the start and end events within each hour, so the per-city window only
    processes hourly totals. Each jam produces two events regardless of its duration.
    """
    hourly = _hourly_concurrency_deltas(
        lifetimes.filter(col("tiempo_min") <= col("tiempo_max"))
    )
    city_window = Window.partitionBy("city").orderBy("hour")
    hourly = hourly.select(
        "*",
        F.sum(col("begun") - col("ended")).over(city_window).alias("remaining"),
        lead("hour").over(city_window).alias("next_hour"),
    )
    event_hours = hourly.selectExpr(
        "city",
        "hour",
        "remaining + ended AS alive",
        "begun",
        "ended",
        "remaining + ended - begun + rise AS peak",
    )
    gap_hours = hourly.filter("remaining > 0 AND next_hour > hour + 1").selectExpr(
        "city",
        "explode(sequence(hour + 1, next_hour - 1)) AS hour",
        "remaining AS alive",
        "0 AS begun",
        "0 AS ended",
        "remaining AS peak",
    )
    hour_start = time_bucket_start("hour", _SECONDS_PER_HOUR).alias("hour_start")
    return event_hours.unionByName(gap_hours).select(
        "city", hour_start, "alive", "begun", "ended", "peak"
    )


def concurrent_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly time series of concurrent jams per city from the stored lifetimes."""
    return hourly_concurrency(load_table(spark, data_dir, "stored_lifetimes"))


def rank_end_nodes(lifetimes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's top end nodes by total jam duration, breaking ties by jam count, then name."""
    rank_window = Window.partitionBy("city").orderBy(
        desc("total"), desc("jams"), "endnode"
    )
    return (
        drop_null_rows(lifetimes.select("city", "endnode", *TIME_BOUNDS))
        .groupBy("city", "endnode")
        .agg(
            count("*").alias("jams"),
            F.sum(exact_duration_seconds(*TIME_BOUNDS)).alias("total"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            "city", "place", "endnode", "jams", "double(total) AS total_seconds"
        )
    )


def top_end_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's ten worst bottlenecks by the total duration of the jams ending there."""
    return rank_end_nodes(load_table(spark, data_dir, "stored_lifetimes"))


def _hourly_concurrency_deltas(lifetimes: DataFrame) -> DataFrame:
    """Aggregate start and end events by city and hour, omitting hours without events.

    ``rise`` is the maximum increase in active jams since the start of the hour.
    """
    events = expr("stack(2, tiempo_min, 1, 0, tiempo_max, 0, 1)").alias(
        "at", "begun", "ended"
    )
    event_totals = [F.sum(name).alias(name) for name in ("begun", "ended")]
    hour_window = Window.partitionBy("city", "hour").orderBy("at")
    net_change = F.sum(col("begun") - col("ended")).over(hour_window)
    return (
        lifetimes.select("city", events)
        .groupBy("city", "at")
        .agg(*event_totals)
        .withColumn("hour", time_bucket("at", _SECONDS_PER_HOUR))
        # End times are inclusive, so a jam still counts as active at its end timestamp.
        .withColumn("rise", net_change + col("ended"))
        .groupBy("city", "hour")
        .agg(*event_totals, F.max("rise").alias("rise"))
    )


DURATION_SUMMARY_SQL = f"""
SELECT ['city_roadtype', 'city', NULL, 'all'][grouping(city, roadtype) + 1] AS grain,
       city, roadtype,
       count(*) AS jams, count(*) FILTER (seconds = 0) AS seen_once, avg(seconds) AS mean_seconds,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds,
       max(seconds) AS max_seconds
FROM (SELECT *, {sql.DURATION} AS seconds FROM stored_lifetimes) WHERE seconds IS NOT NULL
GROUP BY ROLLUP (city, roadtype) HAVING count(*) > 0
"""

WEEKLY_PROFILE_SQL = f"""
SELECT CASE WHEN NOT {sql.is_missing_marker("city")} THEN city END AS city, isodow(tiempo)::INT AS weekday,
       hour(tiempo)::INT AS hour_of_day, count(*) AS sightings, count(DISTINCT uuid) AS jams,
       count(*) FILTER (level = 5) AS closures,
       avg(speedkmh) FILTER (isfinite(speedkmh)) AS mean_speedkmh,
       avg(delay) FILTER (delay >= 0) AS mean_delay
FROM {sql.DISTINCT_SIGHTINGS} WHERE tiempo IS NOT NULL GROUP BY 1, 2, 3
"""

CONCURRENT_JAMS_SQL = """
WITH alive AS MATERIALIZED (
    SELECT uuid, city, tiempo_min, tiempo_max,
           unnest(generate_series(date_trunc('hour', tiempo_min), tiempo_max, INTERVAL 1 HOUR))
               AS hour_start
    FROM stored_lifetimes WHERE tiempo_min <= tiempo_max),
crowds AS (
    SELECT a.*, count(*) AS together
    FROM alive a JOIN alive b ON a.city IS NOT DISTINCT FROM b.city AND a.hour_start = b.hour_start
    WHERE greatest(a.tiempo_min, a.hour_start) BETWEEN b.tiempo_min AND b.tiempo_max
    GROUP BY ALL)
SELECT city, hour_start, count(*) AS alive, count(*) FILTER (tiempo_min >= hour_start) AS begun,
       count(*) FILTER (tiempo_max < hour_start + INTERVAL 1 HOUR) AS ended, max(together) AS peak
FROM crowds GROUP BY ALL
"""

TOP_END_NODES_SQL = f"""
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY micros DESC, jams DESC, endnode))::INT
           AS place, endnode, jams, micros / 1e6 AS total_seconds
FROM (SELECT city, endnode, count(*) AS jams,
             sum(epoch_us(tiempo_max) - epoch_us(tiempo_min)) AS micros
      FROM stored_lifetimes
      WHERE tiempo_min IS NOT NULL AND tiempo_max IS NOT NULL
        AND NOT {sql.is_missing_marker("city")} AND NOT {sql.is_missing_marker("endnode")}
      GROUP BY ALL)
QUALIFY place <= 10
"""
