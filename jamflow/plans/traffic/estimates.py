"""Fast aggregations over all sightings using sketches and other compact summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from jamflow.functions.times import truncate_to_day
from jamflow.functions.values import is_finite
from jamflow.operators.cleaning import drop_null_rows
from jamflow.operators.ordering import take_rows
from jamflow.plans import sql
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import write_parquet
from jamflow.sources.tables import load_table

MEASURES = ("speedkmh", "length", "delay")
PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2**14 HyperLogLog buckets: 16 kB at most, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Approximate percentiles have a rank error of at most n / 2000.
_PERCENTILE_ACCURACY = 2_000


def build_daily_sketches(sightings: DataFrame) -> DataFrame:
    """Count sightings and build a mergeable HyperLogLog ``sketch`` of jam IDs per city and day."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("uuid"), _HLL_LG_CONFIG_K)
    return (
        sightings.dropna(subset=["uuid", "tiempo"])
        .groupBy("city", truncate_to_day("tiempo").alias("day"))
        .agg(count("*").alias("sightings"), sketch.alias("sketch"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct jams per ``day``, ``month``, ``city`` and ``all``."""
    grains_expr = """stack(4, 'day', city, day, 'month', city, trunc(day, 'month'),
                         'city', city, NULL, 'all', NULL, NULL)"""
    return (
        sketches.select(
            expr(grains_expr).alias("grain", "city", "period"), "sightings", "sketch"
        )
        .groupBy("grain", "city", "period")
        .agg(
            F.sum("sightings").alias("sightings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("jams"),
        )
    )


def approx_distinct_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct jams per city and day, and roll them up without double counting."""
    sketches = build_daily_sketches(load_table(spark, data_dir, "jam_sightings"))
    return roll_up_sketches(
        write_parquet(sketches, new_scratch_path(spark, "sketches"))
    )


def estimate_quantiles(
    sightings: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite, non-negative values for each road type and measure."""
    measures = sightings.select(
        "roadtype", *(col(name).cast("double") for name in MEASURES)
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    estimates = map_from_arrays(lit(list(percents)), quantiles)
    return (
        measures.unpivot("roadtype", list(MEASURES), "measure", "value")
        .filter(is_finite("value") & (col("value") >= 0))
        .groupBy("roadtype", "measure")
        .agg(count("*").alias("n"), estimates.alias("all"))
        .select("*", explode("all").alias("percent", "estimate"))
        .select("roadtype", "measure", "percent", "n", "estimate")
    )


def approx_sighting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of speed, length and delay per road type."""
    return estimate_quantiles(load_table(spark, data_dir, "jam_sightings"))


def get_top_jammed_streets(sightings: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` streets with the most sightings.

    The counts are exact. Street cardinality is low relative to the number of sightings, so partial
    counts are as cheap to shuffle as a sketch and stay accurate when there are no heavy hitters.
    """
    valid_sightings = drop_null_rows(sightings.select("city", "street"))
    counts = valid_sightings.groupBy("city", "street").agg(
        count("*").alias("sightings")
    )
    return take_rows(counts, top_n, [desc("sightings"), "city", "street"])


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most frequently jammed streets."""
    return get_top_jammed_streets(load_table(spark, data_dir, "jam_sightings"))


FREQUENT_STREETS_SQL = f"""
SELECT city, street, count(*) AS sightings FROM jam_sightings
WHERE NOT {sql.is_missing_marker("city")} AND NOT {sql.is_missing_marker("street")}
GROUP BY ALL ORDER BY sightings DESC, city, street LIMIT 100
"""
