"""Seeded samples and splits of exact sizes.

Rows are ranked by a seeded hash of a unique key, so the sample depends on neither the order nor
the storage layout of the input. The table is never sorted: a histogram of the hashes locates the
bucket containing each split boundary, and only that bucket is ranked. Each split is then a filter.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from jamflow.operators.joins import anti_join

FIT = "fit"
VALIDATION = "validation"
TEST = "test"

_BUCKET_BITS = 14


@dataclass(frozen=True)
class Split:
    """``rows`` labeled with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    n_fit: int
    n_validation: int
    n_test: int

    def is_empty(self) -> bool:
        """Return whether there were no rows to split."""
        return self.n_fit + self.n_validation + self.n_test == 0

    def only(self, *split_names: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(col("split").isin(*split_names))


def split_exact(
    df: DataFrame,
    key: str = "uuid",
    train_fraction: float = 0.8,
    validation_fraction: float = 0.2,
    seed: int = 0,
) -> Split:
    """Label each row ``fit``, ``validation`` or ``test``.

    Samples ``train_fraction`` of the rows for training, rounded to the nearest row. The last
    ``validation_fraction`` of those, rounded up, are held out for validation.
    """
    train_ratio = _exact_fraction(train_fraction)
    fit_ratio = 1 - _exact_fraction(validation_fraction)
    ordering = _SeededOrder(df, key, seed)
    n_train = round(train_ratio * ordering.size)
    n_fit = math.floor(fit_ratio * n_train)
    is_fit, is_train = ordering.among_first([n_fit, n_train])
    label = when(is_fit, FIT).when(is_train, VALIDATION).otherwise(TEST)
    return Split(
        df.withColumn("split", label), n_fit, n_train - n_fit, ordering.size - n_train
    )


def sample_exact(
    df: DataFrame, key: str = "uuid", fraction: float = 0.8, seed: int = 0
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded to the nearest row, without replacement."""
    return split_exact(df, key, fraction, 0, seed).only(FIT).drop("split")


def validation_split(
    train_df: DataFrame, key: str = "uuid", fraction: float = 0.2, seed: int = 0
) -> Split:
    """Hold out the last ``fraction`` of a sample, in the hash order determined by ``seed``."""
    return split_exact(train_df, key, 1, fraction, seed)


def holdout_complement(
    df: DataFrame, train_df: DataFrame, key: str = "uuid"
) -> DataFrame:
    """Return the rows not in ``train_df``, for when only the sampled rows are available."""
    return anti_join(df, train_df, [key])


class _SeededOrder:
    """A deterministic row ordering based on the seeded hash of each key."""

    def __init__(self, df: DataFrame, key: str, seed: int):
        key_hash = xxhash64(lit(seed).cast("long"), key)
        self._df = df
        self._ticket = struct(key_hash.alias("hash"), col(key).alias("key"))
        self._bucket = shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket")
        histogram = df.groupBy(self._bucket).count().toArrow().sort_by("bucket")
        self._buckets = histogram["bucket"].to_pylist()
        self._starts = np.concatenate([[0], np.cumsum(histogram["count"].to_numpy())])
        self.size = int(self._starts[-1])

    def among_first(self, sizes: Sequence[int]) -> list[Column]:
        """Return, for each size, a predicate matching exactly that many leading rows."""
        bounds = self._tickets_at({size for size in sizes if 0 < size < self.size})
        return [
            self._ticket < bounds[size] if size in bounds else lit(size > 0)
            for size in sizes
        ]

    def _tickets_at(self, ranks: set[int]) -> dict[int, Column]:
        if not ranks:
            return {}
        bucket_indices = {
            np.searchsorted(self._starts, rank, side="right") - 1 for rank in ranks
        }
        offsets = {
            self._buckets[index]: int(self._starts[index]) for index in bucket_indices
        }
        offset = coalesce(
            *(when(col("bucket") == b, start) for b, start in offsets.items())
        )
        rank_in_bucket = (
            row_number().over(Window.partitionBy("bucket").orderBy("ticket")) - 1
        )
        boundary_rows = (
            self._df.select(self._bucket, self._ticket.alias("ticket"))
            .filter(col("bucket").isin(*offsets))
            .select((offset.cast("long") + rank_in_bucket).alias("place"), "ticket")
            .filter(col("place").isin(*ranks))
            .collect()
        )
        return {
            rank: struct(
                lit(key_hash).cast("long").alias("hash"), lit(key).alias("key")
            )
            for rank, (key_hash, key) in boundary_rows
        }


def _exact_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction))
