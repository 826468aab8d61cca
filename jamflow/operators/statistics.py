"""Exact moments, percentiles, ranks and correlations of numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    struct,
    var_pop,
    when,
)

from jamflow.operators.joins import join_null_safe, key_counts, salted_lookup
from jamflow.operators.ordering import with_running_total
from jamflow.scratch import materialize

# Lower bound on the standard deviation used as a divisor, so a constant column scales to zeros.
MIN_DEVIATION = 1e-7


@dataclass(frozen=True)
class Moments:
    """Range, mean and population variance of each of ``columns`` over ``n`` rows; NaN if empty."""

    columns: tuple[str, ...]
    n: int
    minima: np.ndarray
    maxima: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @staticmethod
    def aggregate(columns: Sequence[str]) -> Column:
        """Build the aggregate expression whose result :meth:`from_row` parses."""
        statistics = (
            array([agg(name).cast("double") for name in columns])
            for agg in (F.min, F.max, avg, var_pop)
        )
        return struct(count("*"), *statistics)

    @classmethod
    def from_row(cls, columns: Sequence[str], row: Row) -> "Moments":
        """Parse an :meth:`aggregate` result, removing rounding error for constant columns."""
        minima, maxima, means, variances = np.array(row[1:], dtype=float)
        is_constant = minima == maxima
        corrected = np.where(is_constant, minima, means), np.where(
            is_constant, 0.0, variances
        )
        return cls(tuple(columns), row[0], minima, maxima, *corrected)

    @classmethod
    def of_union(cls, parts: Sequence["Moments"]) -> "Moments":
        """Merge the moments of several tables into those of their union. None may be empty."""
        sizes = [part.n for part in parts]
        means = np.average([part.means for part in parts], axis=0, weights=sizes)
        mean_squared_deviations = [
            part.variances + (part.means - means) ** 2 for part in parts
        ]
        minima = np.min([part.minima for part in parts], axis=0)
        maxima = np.max([part.maxima for part in parts], axis=0)
        variances = np.average(mean_squared_deviations, axis=0, weights=sizes)
        return cls.from_row(
            parts[0].columns, Row(sum(sizes), minima, maxima, means, variances)
        )


def feature_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` in one pass. All values must be finite numbers."""
    return Moments.from_row(columns, df.agg(Moments.aggregate(columns)).first()[0])


def standardize(df: DataFrame, moments: Moments) -> DataFrame:
    """Replace each column in ``moments`` with its z-score."""
    stddevs = np.fmax(np.sqrt(moments.variances), MIN_DEVIATION)
    stats = zip(moments.columns, moments.means.tolist(), stddevs.tolist(), strict=True)
    return df.withColumns(
        {name: (col(name) - mean) / stddev for name, mean, stddev in stats}
    )


def cross_products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix: the sum of products for each pair of columns."""
    pairs = combinations_with_replacement(columns, 2)
    sums = df.selectExpr(
        [f"sum(`{left}` * `{right}`)" for left, right in pairs]
    ).first()
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = [value or 0.0 for value in sums]
    return upper + np.triu(upper, 1).T


def pearson_matrix(df: DataFrame, moments: Moments) -> np.ndarray:
    """Compute Pearson correlations between the columns of ``moments``; NaN for constant columns."""
    return _correlations(cross_products(standardize(df, moments), moments.columns))


def spearman_matrix(df: DataFrame, moments: Moments, key: str = "uuid") -> np.ndarray:
    """Compute Spearman correlations: :func:`pearson_matrix` of the ranks, averaged for ties.

    Ranks are computed once per distinct value, for all columns in one sort. They are joined to
    the unpivoted values in a single join, then pivoted back into rows by the unique ``key``.
    """
    columns = moments.columns
    n = moments.n
    join_keys = ["variable", "value"]
    unpivoted_df = df.select(key, posexplode(array(*columns)).alias(*join_keys))
    totals = with_running_total(
        key_counts(unpivoted_df, join_keys), join_keys, "n", "through"
    )
    max_rank = col("through") - col("variable").cast("long") * n
    centred_rank = (max_rank - (col("n") - 1) / 2 - (n + 1) / 2).alias("rank")
    ranks = totals.select(*join_keys, "n", centred_rank)
    ranked_df = salted_lookup(unpivoted_df, ranks, join_keys, counts=ranks)
    aggs = [
        expr(f"max(IF(variable = {i}, rank, NULL)) AS r{i}")
        for i in range(len(columns))
    ]
    pivoted_df = ranked_df.groupBy(key).agg(*aggs).drop(key)
    return _correlations(cross_products(pivoted_df, pivoted_df.columns))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return one column per ``percents`` entry: each group's value at rank ``ceil(n * p / 100)``.

    No group is sorted or collected in full. A histogram with unit-width buckets locates each rank,
    and only that bucket's distinct values are ranked: at most a million for a time in seconds.
    """
    counts = key_counts(df, [*keys, value]).withColumn("unit", floor(value))
    return _values_at_ranks(
        counts, _locate_percentile_ranks(counts, keys, percents), keys, value, percents
    )


def running_percentiles(
    df: DataFrame,
    period: str,
    cutoffs: Sequence[int],
    value: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute :func:`exact_percentiles` per cutoff ``cut``, over rows whose ``period`` is below it.

    Rows are counted once, by period. Only the counts are replicated to the later cutoffs.
    """

    def explode_cutoffs(counts: DataFrame) -> DataFrame:
        cutoff = explode(lit(list(cutoffs)).cast("array<int>"))
        return counts.withColumn("cut", cutoff).filter(col(period) < col("cut"))

    counts = key_counts(df, [period, value]).withColumn("unit", floor(value))
    histogram = explode_cutoffs(
        counts.groupBy(period, "unit").agg(F.sum("n").alias("n"))
    )
    target_ranks = materialize(
        _locate_percentile_ranks(histogram, ["cut"], percents), "places"
    )
    candidate_counts = explode_cutoffs(counts.join(target_ranks, "unit", "left_semi"))
    return _values_at_ranks(candidate_counts, target_ranks, ["cut"], value, percents)


def _locate_percentile_ranks(
    counts: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    target_percent = explode(lit(sorted(set(percents.values())))).alias("percent")
    return (
        counts.groupBy(*keys, "unit")
        .agg(F.sum("n").alias("size"))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("unit")) - col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
        .select("*", target_percent)
        .withColumn("place", expr("(total * percent + 99) div 100 - before"))
        .filter(col("place").between(1, col("size")))
        .select(*keys, "unit", "percent", "place")
    )


def _values_at_ranks(
    counts: DataFrame,
    target_ranks: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
) -> DataFrame:
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*keys, "percent").orderBy(value)
    )
    aggs = [
        F.min(when(col("percent") == percent, col(value))).alias(name)
        for name, percent in percents.items()
    ]
    return (
        join_null_safe(counts, target_ranks, [*keys, "unit"], "inner")
        .withColumn("reached", cumulative_count >= col("place"))
        .filter("reached")
        .groupBy(*keys)
        .agg(*aggs)
    )


def _correlations(centred_products: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.diag(centred_products))
    norms = np.where(norms > 0, norms, np.nan)
    return np.clip(centred_products / np.outer(norms, norms), -1, 1)
