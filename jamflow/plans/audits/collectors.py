"""Collector health checks: clock skew, ingestion delays and outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    when,
)

from jamflow.functions.names import extract_collector_tag, file_name_token
from jamflow.functions.times import (
    truncate_to_day,
    duration_seconds,
    parse_timestamp,
    token_time,
)
from jamflow.operators.sequences import as_spans, sessionize_spans
from jamflow.plans import sql
from jamflow.schemas import POLL_SECONDS
from jamflow.sources.tables import load_table


def report_clock_skew(
    snapshots: DataFrame, tolerance_seconds: int = 60, late_seconds: int = 3_600
) -> DataFrame:
    """Report the skew between file name timestamps and capture times per collector and load day."""
    capture_time = parse_timestamp("tiempo")
    file_name_time = token_time(file_name_token("file_name"))
    return (
        snapshots.select("snapshot_id", "file_name", "loaded_at", "tiempo")
        .distinct()
        .select(
            extract_collector_tag("file_name").alias("collector"),
            truncate_to_day("loaded_at").alias("load_day"),
            F.abs(duration_seconds(capture_time, file_name_time)).alias("offset"),
            duration_seconds(capture_time, "loaded_at").alias("delay"),
        )
        .groupBy("collector", "load_day")
        .agg(
            count("*").alias("snapshots"),
            count("offset").alias("compared"),
            count_if(col("offset") > tolerance_seconds).alias("disagreeing"),
            F.max("offset").alias("max_offset_seconds"),
            count_if(col("delay") > late_seconds).alias("late"),
        )
    )


def compare_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare file name timestamps with snapshot capture times, and count late arrivals."""
    return report_clock_skew(load_table(spark, data_dir, "feed_snapshots"))


def find_outages(
    snapshots: DataFrame, max_gap_seconds: int = POLL_SECONDS * 3 // 2
) -> DataFrame:
    """Find each collector's gaps over 1.5 poll intervals (by default) and count the affected jams.

    ``jams_before`` counts the jams in the last snapshots before the gap. ``jams_across`` counts
    those that also appear in the first snapshots after it.
    """
    polls = snapshots.select(
        extract_collector_tag("file_name").alias("collector"),
        parse_timestamp("tiempo").alias("tiempo"),
        col("jams.uuid").alias("uuids"),
    )
    polls = polls.filter(col("tiempo").isNotNull())
    gap_keys = ("collector", "gap_start", "gap_end")
    gap_boundaries = (
        sessionize_spans(as_spans(polls), "collector", max_gap_seconds)
        .filter(col("previous_end").isNotNull())
        .selectExpr("collector", "previous_end AS gap_start", "tiempo_min AS gap_end")
        .withColumn("tiempo", explode(array("gap_start", "gap_end")))
    )
    return (
        polls.distinct()
        .join(gap_boundaries, ["collector", "tiempo"])
        .select(*gap_keys, "tiempo", explode_outer("uuids").alias("uuid"))
        .groupBy(*gap_keys, "uuid")
        .agg(
            (F.min("tiempo") == col("gap_start")).alias("before"),
            (F.min("tiempo") < F.max("tiempo")).alias("across"),
        )
        .groupBy(
            *gap_keys, duration_seconds("gap_start", "gap_end").alias("gap_seconds")
        )
        .agg(
            count(when(col("before"), col("uuid"))).alias("jams_before"),
            count(when(col("across"), col("uuid"))).alias("jams_across"),
        )
    )


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collector outages and count the jam lifetimes each may have truncated or extended."""
    return find_outages(load_table(spark, data_dir, "feed_snapshots"))


COMPARE_CLOCKS_SQL = f"""
WITH clocks AS (
    SELECT *, {sql.readable_time("tiempo")} AS inner_time,
           abs({sql.seconds_between("inner_time", sql.parse_token_timestamp(sql.token("file_name")))}) AS apart
    FROM {sql.DISTINCT_SNAPSHOTS})
SELECT left(file_name, 5) AS collector, loaded_at::DATE AS load_day, count(*) AS snapshots,
       count(apart) AS compared, count(*) FILTER (apart > 60) AS disagreeing,
       max(apart) AS max_offset_seconds,
       count(*) FILTER ({sql.seconds_between("inner_time", "loaded_at")} > 3600) AS late
FROM clocks GROUP BY ALL
"""

CAPTURE_GAPS_SQL = f"""
WITH polls AS (
    SELECT left(file_name, 5) AS collector, {sql.readable_time("tiempo")} AS gap_start,
           list_distinct(flatten(list(coalesce([jam.uuid FOR jam IN jams], [])))) AS uuids
    FROM feed_snapshots GROUP BY 1, 2 HAVING gap_start IS NOT NULL),
steps AS (
    SELECT *, lead(gap_start) OVER in_time AS gap_end, lead(uuids) OVER in_time AS next_uuids
    FROM polls WINDOW in_time AS (PARTITION BY collector ORDER BY gap_start))
SELECT collector, gap_start, gap_end, {sql.seconds_between("gap_start", "gap_end")} AS gap_seconds,
       len(uuids) AS jams_before, len(list_intersect(uuids, next_uuids)) AS jams_across
FROM steps WHERE gap_seconds > 450
"""
