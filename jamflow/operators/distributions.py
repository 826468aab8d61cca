"""Compute pair plot aggregates that are small enough to plot regardless of input size."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
)

from jamflow.operators.statistics import Moments

# Values are binned at 1/64 of the bandwidth and kernels are truncated at 10 bandwidths. The
# combined approximation error is well under 1% of the peak density.
_BINS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 10

# Number of bandwidths by which the grid extends beyond the minimum and maximum values.
_GRID_MARGIN = 3


def pairwise_histogram(df: DataFrame, moments: Moments, bins: int = 20) -> DataFrame:
    """Compute an equal-width 2D histogram, with counts ``n``, per column pair in ``moments``."""
    bounds = zip(
        moments.columns, moments.minima.tolist(), moments.maxima.tolist(), strict=True
    )
    binned = df.select(
        [_bin_index(name, low, high, bins).alias(name) for name, low, high in bounds]
    )
    pairs = list(combinations(sorted(moments.columns), 2))
    # Every row is aggregated once per panel, so pack panel and cell into a single cheap integer key.
    cell_exprs = (
        f"{panel * bins**2} + `{a}` * {bins} + `{b}`"
        for panel, (a, b) in enumerate(pairs)
    )
    exploded = binned.selectExpr(f"explode(array({', '.join(cell_exprs)})) AS cell")
    counts = exploded.groupBy("cell").count()
    panel = expr(f"int(cell div {bins**2})")
    return counts.select(
        get(lit([a for a, _ in pairs]), panel).alias("variable_a"),
        get(lit([b for _, b in pairs]), panel).alias("variable_b"),
        expr(f"int(cell div {bins} % {bins})").alias("bin_a"),
        (col("cell") % bins).alias("bin_b"),
        col("count").alias("n"),
    )


def kernel_density(df: DataFrame, moments: Moments, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth for each non-constant column in ``moments``."""
    grids = _density_grids(moments, num_points)
    n = moments.n
    grid = get(grids, col("index"))
    origin, step, bandwidth = (grid[name] for name in ("origin", "step", "bandwidth"))
    fine_bin = floor((col("value") - origin) / bandwidth * _BINS_PER_BANDWIDTH)
    binned = (
        df.select(posexplode(array(*moments.columns)).alias("index", "value"))
        .filter(grid.isNotNull())
        .groupBy("index", fine_bin)
        .agg(count("*").alias("weight"), avg(col("value") - origin).alias("offset"))
    )
    first_point = floor((col("offset") - _KERNEL_RADIUS * bandwidth) / step)
    last_point = ceil((col("offset") + _KERNEL_RADIUS * bandwidth) / step)
    support = sequence(
        greatest(first_point, lit(0)), least(last_point, lit(num_points - 1))
    )
    distance = (col("point") * step - col("offset")) / bandwidth
    contributions = binned.select("*", explode(support).alias("point")).select(
        "index",
        "point",
        (col("weight") * exp(-distance * distance / 2)).alias("height"),
    )
    zero_baseline = (
        df.sparkSession.range(len(moments.columns) * num_points, numPartitions=1)
        .selectExpr(
            f"int(id div {num_points}) AS index",
            f"id % {num_points} AS point",
            "0D AS height",
        )
        .filter(grid.isNotNull())
    )
    return (
        contributions.unionByName(zero_baseline)
        .groupBy("index", "point")
        .agg(F.sum("height").alias("height"))
        .select(
            grid["variable"].alias("variable"),
            col("point").cast("int"),
            (origin + col("point") * step).alias("grid_value"),
            bandwidth.alias("bandwidth"),
            (col("height") / (bandwidth * n * math.sqrt(2 * math.pi))).alias("density"),
        )
    )


def _bin_index(name: str, low: float, high: float, bins: int) -> Column:
    if not low < high:
        return lit(0)
    return least(floor(bins * (col(name) - low) / (high - low)), lit(bins - 1)).cast(
        "int"
    )


def _density_grids(moments: Moments, num_points: int) -> Column:
    """Return an array with each column's evaluation grid, or null for a constant column."""
    grids, n = [], moments.n
    for index, name in enumerate(moments.columns):
        low = float(moments.minima[index])
        high = float(moments.maxima[index])
        if moments.variances[index] > 0:
            bandwidth = math.sqrt(moments.variances[index] * n / (n - 1)) * n**-0.2
            step = (high - low + 2 * _GRID_MARGIN * bandwidth) / (num_points - 1)
            grids.append(
                struct(
                    *map(lit, (name, low - _GRID_MARGIN * bandwidth, step, bandwidth))
                )
            )
        else:
            grids.append(lit(None))
    fields = "variable: string, origin: double, step: double, bandwidth: double"
    return array(grids).cast(f"array<struct<{fields}>>")
