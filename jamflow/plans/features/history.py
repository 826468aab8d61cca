"""Point-in-time location features, computed as of each jam's start to avoid data leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from jamflow.functions.times import duration_seconds, exact_duration_seconds
from jamflow.functions.values import text_or_null
from jamflow.operators.sequences import running_totals_before
from jamflow.plans import sql
from jamflow.schemas import TIME_BOUNDS
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import write_parquet
from jamflow.sources.tables import load_table

# Lookback window for the city-level features.
RECENT_SECONDS = 3_600


def build_location_history(
    lifetimes: DataFrame, lookback_seconds: int = RECENT_SECONDS
) -> DataFrame:
    """For each jam, aggregate the jams that ended before it started, by end node and by city.

    End node features cover all history; city features cover only the lookback window. Both use
    running totals to avoid a pairwise self-join. The windowed values are the difference of two
    running totals, which is exact because durations are summed as decimals.
    """
    location_keys = ["city", "endnode"]
    jams = lifetimes.select(
        "uuid", *TIME_BOUNDS, *(text_or_null(c).alias(c) for c in location_keys)
    )
    completed_jams = jams.filter("tiempo_min <= tiempo_max").select(
        *location_keys,
        col("tiempo_max").alias("time"),
        exact_duration_seconds(*TIME_BOUNDS).alias("amount"),
    )
    starts = jams.select("uuid", *location_keys, col("tiempo_min").alias("time"))
    location_features = running_totals_before(
        starts, completed_jams, location_keys
    ).select(
        "uuid",
        col("n").alias("place_jams"),
        try_divide(col("total").cast("double"), "n").alias("place_mean_seconds"),
        duration_seconds("latest", "time").alias("place_idle_seconds"),
    )
    window_bounds_expr = f"stack(2, 1, time, -1, time - INTERVAL {lookback_seconds} SECONDS) AS (sign, time)"
    city_totals = running_totals_before(
        starts.selectExpr("uuid", "city", window_bounds_expr), completed_jams, ["city"]
    )
    jam_count, total_seconds = (
        F.sum(col(name) * col("sign")) for name in ("n", "total")
    )
    city_features = city_totals.groupBy("uuid").agg(
        jam_count.alias("city_jams"),
        try_divide(total_seconds.cast("double"), jam_count).alias("city_mean_seconds"),
    )
    features = jams.select("uuid", "tiempo_min").join(location_features, "uuid", "left")
    return features.join(city_features, "uuid", "left").fillna(
        0, ["place_jams", "city_jams"]
    )


def place_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the end node and city history features for each stored jam."""
    features = build_location_history(load_table(spark, data_dir, "stored_lifetimes"))
    return write_parquet(features, new_scratch_path(spark, "place-history"))


PLACE_HISTORY_SQL = f"""
WITH history AS (
    SELECT j.uuid, j.tiempo_min, {sql.seconds_between("h.tiempo_min", "h.tiempo_max")} AS seconds,
           {sql.seconds_between("h.tiempo_max", "j.tiempo_min")} AS ago,
           j.endnode = h.endnode AND NOT {sql.is_missing_marker("h.endnode")} AS same_place
    FROM stored_lifetimes j LEFT JOIN (
        SELECT * FROM stored_lifetimes
        WHERE tiempo_min <= tiempo_max AND NOT {sql.is_missing_marker("city")}
    ) h ON j.city = h.city AND h.tiempo_max < j.tiempo_min)
SELECT uuid, tiempo_min, count(*) FILTER (same_place) AS place_jams,
       avg(seconds) FILTER (same_place) AS place_mean_seconds,
       min(ago) FILTER (same_place) AS place_idle_seconds,
       count(*) FILTER (ago <= {RECENT_SECONDS}) AS city_jams,
       avg(seconds) FILTER (ago <= {RECENT_SECONDS}) AS city_mean_seconds
FROM history GROUP BY uuid, tiempo_min
"""
