"""Range joins on time spans that share a key, without a per-key cross join.

A *span* is a row with inclusive bounds ``first`` and ``last``, in epoch microseconds. Time is split
into buckets (the ``slot`` column) so that matching becomes a join or window on key and bucket,
which distributes a hot key across its whole time range. Bucket width is chosen per span to roughly
match its length, so a span of weeks is not exploded into thousands of rows, and an instantaneous
span is only compared with its own timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    length,
    lit,
    shiftright,
    struct,
    when,
)

from jamflow.operators.joins import (
    SALT_COLUMN,
    key_counts,
    salt_hot_keys,
    salted_lookup,
)
from jamflow.scratch import materialize

# A bucket of scale s is 2**s microseconds wide. Scales go in steps of 4 up to 36, about 19 hours.
_SCALE_STEP = 4
_LARGEST_SCALE = 36
_SWEEP_SCALE = 32

# Every start point can match every span in its time bucket, so salt buckets are much smaller than
# in a lookup join.
STARTERS_PER_SLICE = 500


def join_starts_within_spans(
    spans: DataFrame, starts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each span to the ``starts`` with the same key whose timestamp ``at`` falls within it.

    Skewed time buckets are salted to distribute their matches across tasks.
    """
    # Buckets one scale step larger than the spans add a few comparisons but shuffle far fewer rows.
    scale = _span_scale(steps_up=1)
    join_keys = [*keys, "scale", "slot"]
    bucketed_spans = _explode_to_buckets(spans, scale)
    probes = _bucket_points_by_scale(spans, scale, starts)
    if _may_be_skewed(starts, keys):
        counts = key_counts(probes, join_keys)
        salt_by = F.hash(*starts.columns)
        probes, bucketed_spans, join_keys = salt_hot_keys(
            probes, bucketed_spans, join_keys, counts, STARTERS_PER_SLICE, salt_by
        )
        # Use an explicit partition count, since AQE would coalesce salt buckets by input size.
        num_partitions = int(
            spans.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        probes = probes.repartition(num_partitions, *join_keys)
        bucketed_spans = bucketed_spans.repartition(num_partitions, *join_keys)
    # Force a sort-merge join: size estimates miss that both sides were exploded, so they could
    # trigger an unsafe broadcast.
    joined = (
        bucketed_spans.hint("merge")
        .join(probes, join_keys)
        .drop("scale", "slot", SALT_COLUMN)
    )
    return joined.filter(col("at").between(col("first"), col("last")))


def min_over_covering_spans(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add to each point the minimum ``value_col`` among same-key spans that contain its ``at``.

    This avoids generating point-span pairs. A span is at least one bucket long, so each of its
    segments touches a bucket boundary, and the result is a running minimum from each direction.
    """
    point_counts = materialize(key_counts(points, [*keys, "at"]), "instants")
    bucket_start = expr("shiftleft(slot, scale)")
    bucket_end = expr("shiftleft(slot + 1, scale) - 1")
    starts_inside = col("first") > bucket_start
    bucket_keys = [*keys, "scale", "slot"]
    segments = _explode_to_buckets(spans, _span_scale()).select(
        *bucket_keys,
        when(starts_inside, col("first"))
        .otherwise(least("last", bucket_end))
        .alias("at"),
        when(starts_inside, col(value_col)).alias("from_here"),
        when(~starts_inside, col(value_col)).alias("up_to_here"),
    )
    bucket_window = Window.partitionBy(*bucket_keys)
    running_min = least(
        F.min("from_here").over(bucket_window.orderBy("at")),
        F.min("up_to_here").over(bucket_window.orderBy(desc("at"))),
    )
    minima = (
        segments.groupBy(*bucket_keys, "at")
        .agg(*(F.min(name).alias(name) for name in ("from_here", "up_to_here")))
        .unionByName(
            _bucket_points_by_scale(spans, _span_scale(), point_counts),
            allowMissingColumns=True,
        )
        .withColumn(value_col, running_min)
        .filter(col("n").isNotNull() & col(value_col).isNotNull())
        .groupBy(*keys, "at")
        .agg(F.min(value_col).alias(value_col))
    )
    return salted_lookup(points, minima, [*keys, "at"], counts=point_counts)


def build_overlap_edges(
    spans: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges that yield the same connected components as all overlapping span pairs.

    Returns the keys, timestamp ``at`` and nodes ``a``, ``b``. One edge per span is enough: spans
    with the same start link to the longest of them, which in turn links to the earlier span with
    the latest end, if the two overlap.
    """
    longest = F.max(struct("last", node_col)).alias("longest")
    starts = spans.groupBy(*keys, "first").agg(longest, count("*").alias("n"))
    starts = materialize(starts, "starts")
    with_longest = salted_lookup(
        spans, starts.filter("n > 1"), [*keys, "first"], counts=starts
    )
    same_start_edges = with_longest.select(
        *keys, "first", node_col, col("longest")[node_col]
    )

    def max_over_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(asc_nulls_first(order_by))
        return F.max("longest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucketed = starts.drop("n").withColumn("slot", shiftright("first", _SWEEP_SCALE))
    carryover_spans = (
        bucketed.groupBy(*keys, "slot")
        .agg(F.max("longest").alias("longest"))
        .withColumn("longest", max_over_preceding(keys, "slot"))
        .filter(shiftright("longest.last", _SWEEP_SCALE) >= col("slot"))
    )
    predecessor_edges = (
        bucketed.unionByName(carryover_spans, allowMissingColumns=True)
        .withColumn("earlier", max_over_preceding([*keys, "slot"], "first"))
        .filter(col("first") <= col("earlier.last"))
        .select(*keys, "first", col("longest")[node_col], col("earlier")[node_col])
    )
    return (
        same_start_edges.union(predecessor_edges)
        .toDF(*keys, "at", "a", "b")
        .filter("a <> b")
    )


def _may_be_skewed(starts: DataFrame, keys: Sequence[str]) -> bool:
    """Check cheaply for skew at the largest scale, whose counts bound those of smaller buckets."""
    bucketed = starts.withColumn("slot", shiftright("at", _LARGEST_SCALE))
    return (
        not key_counts(bucketed, [*keys, "slot"])
        .filter(col("n") > STARTERS_PER_SLICE)
        .isEmpty()
    )


def _span_scale(steps_up: int = 0) -> Column:
    """Return the largest scale whose buckets are no wider than the span, plus ``steps_up`` steps."""
    highest_bit = length(F.bin(col("last") - col("first") + 1)) - 1
    scale = highest_bit - highest_bit % _SCALE_STEP + steps_up * _SCALE_STEP
    return least(scale, lit(_LARGEST_SCALE))


def _explode_to_buckets(spans: DataFrame, scale: Column) -> DataFrame:
    buckets = expr("sequence(shiftright(first, scale), shiftright(last, scale))")
    return spans.withColumn("scale", scale).withColumn("slot", explode(buckets))


def _bucket_points_by_scale(
    spans: DataFrame, scale: Column, points: DataFrame
) -> DataFrame:
    """Assign each point to a bucket at every scale used by the spans (at most ten)."""
    distinct_scales = [row[0] for row in spans.select(scale).distinct().collect()]
    exploded = points.withColumn(
        "scale", explode(lit(distinct_scales).cast("array<int>"))
    )
    return exploded.withColumn("slot", expr("shiftright(at, scale)"))
