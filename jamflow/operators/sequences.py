"""Per-key time series operators.

A window over all the rows of a key would send a long-lived jam to a single task. Rows are
therefore processed within short time buckets first. The per-key window sees only one summary per
bucket, so its size is bounded by the time range, however many rows the key has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from jamflow.functions.times import exact_duration_seconds, time_bucket
from jamflow.operators.joins import salted_lookup

_PAIRING_SLOT_SECONDS = 3_600

# A forward-filled value lasts one period. Longer buckets replicate fewer rows but enlarge groups.
_PERIODS_PER_SLOT = 4


def as_spans(df: DataFrame, time: str = "tiempo") -> DataFrame:
    """Convert timestamps to zero-length spans from ``tiempo_min`` to ``tiempo_max``."""
    return df.withColumns({"tiempo_min": col(time), "tiempo_max": col(time)}).drop(time)


def sessionize_spans(
    spans: DataFrame,
    key: str,
    max_gap_seconds: int,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Merge each key's spans into episodes, split at gaps longer than ``max_gap_seconds``.

    Returns ``episode`` (one-based), ``tiempo_min``, ``tiempo_max`` and ``previous_end``, the end
    of the previous episode. ``agg_funcs`` maps extra columns to an associative aggregate, such as
    ``F.sum`` or ``F.max``. Episodes are spans too, so they can be merged again.
    """
    aggs = [
        F.min("tiempo_min").alias("tiempo_min"),
        F.max("tiempo_max").alias("tiempo_max"),
        *(agg(name).alias(name) for name, agg in agg_funcs.items()),
    ]
    # Spans that start in the same bucket are within the maximum gap, so they share an episode.
    buckets = spans.groupBy(
        key, time_bucket("tiempo_min", max_gap_seconds).alias("slot")
    ).agg(*aggs)
    key_window = Window.partitionBy(key).orderBy("slot")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    exceeds_max_gap = (
        exact_duration_seconds("previous_end", "tiempo_min") > max_gap_seconds
    )
    return (
        buckets.withColumn("previous_end", F.max("tiempo_max").over(preceding_window))
        .withColumn("previous_end", when(exceeds_max_gap, col("previous_end")))
        .withColumn("episode", count("previous_end").over(key_window) + 1)
        .groupBy(key, "episode")
        .agg(*aggs, F.max("previous_end").alias("previous_end"))
    )


def consecutive_pairs(
    df: DataFrame, key: str, time: str, values: Sequence[str]
) -> DataFrame:
    """Pair each row with its key's next row in time, as the structs ``earlier`` and ``later``.

    Timestamps must be unique within a key.
    """
    window = Window.partitionBy(key, "slot").orderBy(time)
    bucket = time_bucket(time, _PAIRING_SLOT_SECONDS)
    rows = df.select(
        key, time, bucket.alias("slot"), struct(*values).alias("earlier")
    ).withColumns(
        {
            "later": lead("earlier").over(window),
            "opening": F.first("earlier").over(window),
        }
    )
    next_bucket_first = lead("opening").over(Window.partitionBy(key).orderBy("slot"))
    cross_bucket_pairs = rows.filter(col("later").isNull()).withColumn(
        "later", next_bucket_first
    )
    pairs = rows.unionByName(cross_bucket_pairs).filter(col("later").isNotNull())
    return pairs.select(key, "earlier", "later")


def forward_fill(
    df: DataFrame,
    key: str,
    time: str,
    tie_breakers: Sequence[str],
    columns: Sequence[str],
    max_age_seconds: int,
) -> DataFrame:
    """Fill nulls in ``columns`` with the key's last non-null value within ``max_age_seconds``.

    A row whose values remain valid past its bucket is replicated to the next bucket, so a single
    window sees every candidate value. Rows with a null key or time are neither filled nor used
    to fill others.
    """
    is_valid = col(key).isNotNull() & col(time).isNotNull()
    order_by = [time, *tie_breakers]
    first, last = (floor((col("_period") + n) / _PERIODS_PER_SLOT) for n in (0, 1))
    # Null keys or times may be common, so hash those rows across buckets to avoid skew.
    buckets = when(is_valid, sequence(first, last)).otherwise(
        array(xxhash64(*order_by))
    )
    replicated_df = (
        df.withColumn("_period", time_bucket(time, max_age_seconds))
        .select(*df.columns, posexplode(buckets).alias("_lent", "_slot"))
        .repartition(key, "_slot")
    )
    # Break remaining ties by value, so a replicated row sorts the same way in both its buckets.
    bucket_window = Window.partitionBy(key, "_slot").orderBy(*order_by, *columns)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def fill_column(name: str) -> Column:
        last_value_time = F.max(when(isnotnull(name), col(time))).over(running_window)
        is_fresh = is_valid & (
            exact_duration_seconds(last_value_time, time) <= max_age_seconds
        )
        return coalesce(
            name, when(is_fresh, F.last(name, ignorenulls=True).over(running_window))
        )

    filled_df = replicated_df.withColumns({name: fill_column(name) for name in columns})
    return filled_df.filter(col("_lent") == 0).select(df.columns)


def running_totals_before(
    df: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``n``, ``total`` and ``latest`` over the key's events strictly before a row's ``time``.

    Events have a ``time`` and an ``amount`` to sum. Rows and events with a null key or time are
    dropped.
    """
    other_cols = [name for name in df.columns if name not in (*keys, "time")]
    events = events.select(*keys, "time", "amount", col("time").alias("happened"))
    timeline = df.unionByName(events, allowMissingColumns=True).dropna(
        subset=[*keys, "time"]
    )
    timeline = timeline.withColumn("slot", time_bucket("time", _PAIRING_SLOT_SECONDS))
    per_time = timeline.groupBy(*keys, "slot", "time").agg(
        count("happened").alias("events"),
        coalesce(F.sum("amount"), lit(0)).alias("total"),
        F.max("happened").alias("latest"),
    )
    agg_funcs = {"events": F.sum, "total": F.sum, "latest": F.max}

    def aggregate_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return struct(
            *(agg(name).over(preceding).alias(name) for name, agg in agg_funcs.items())
        )

    buckets = per_time.groupBy(*keys, "slot").agg(
        *(agg(c).alias(c) for c, agg in agg_funcs.items())
    )
    prior_buckets = buckets.select(
        *keys, "slot", aggregate_preceding(keys, "slot").alias("far")
    )
    within_bucket = per_time.withColumn(
        "near", aggregate_preceding([*keys, "slot"], "time")
    )
    totals = within_bucket.join(prior_buckets, [*keys, "slot"]).selectExpr(
        *keys,
        "time",
        "coalesce(near.events, 0) + coalesce(far.events, 0) AS events",
        "coalesce(near.total, 0) + coalesce(far.total, 0) AS total",
        "coalesce(near.latest, far.latest) AS latest",
    )
    joined = salted_lookup(df.dropna(subset=[*keys, "time"]), totals, [*keys, "time"])
    return joined.select(
        *other_cols, *keys, "time", col("events").alias("n"), "total", "latest"
    )


def with_streak_id(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Add ``streak``, an ID shared by consecutive days. Days must be unique within a key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    return df.withColumn("streak", unix_date(day) - row_number)
