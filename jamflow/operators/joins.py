"""Null-safe joins, with salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from jamflow.functions.values import all_of

SALT_COLUMN = "_salt"

# A key with more rows than this is split across multiple salt buckets.
ROWS_PER_SLICE = 50_000
MAX_SALT_BUCKETS = 10_000

# Caps the broadcast size. Any key outside the top 10,000 accounts for under 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Join to ``lookup``, which has one row per key, salting hot keys to spread them across tasks.

    Pass the :func:`key_counts` of ``df`` as ``counts`` if already available. They may come from an
    ``n`` column of ``lookup`` itself, which is dropped from the result.
    """
    counts = key_counts(df, keys) if counts is None else counts
    df, lookup, join_keys = salt_hot_keys(
        df, lookup.drop("n"), keys, counts, ROWS_PER_SLICE
    )
    return join_null_safe(df, lookup, join_keys, how).drop(SALT_COLUMN)


def salt_hot_keys(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    counts: DataFrame,
    rows_per_bucket: int,
    salt_by: Column | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, with ``SALT_COLUMN`` added if any key is hot.

    Hot-key rows in ``df`` are split into salt buckets, and matching rows in ``other`` are
    replicated to each bucket. The salt comes from the integer ``salt_by``, or by default from the
    input partition ID, which can separate even identical rows and, unlike a random salt, is
    deterministic across task retries.
    """
    num_buckets = least(ceil(col("n") / rows_per_bucket), lit(MAX_SALT_BUCKETS)).cast(
        "int"
    )
    top_keys = (
        counts.filter(col("n") > rows_per_bucket).orderBy(desc("n")).limit(MAX_HOT_KEYS)
    )
    top_keys = top_keys.select(*keys, num_buckets.alias("_slices"))
    # Collect to the driver so that both sides see exactly the same hot keys.
    if not len(collected_keys := top_keys.toArrow()):
        return df, other, list(keys)
    hot_keys = broadcast(
        df.sparkSession.createDataFrame(collected_keys, top_keys.schema)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(side, hot_keys, keys, "left").fillna({"_slices": 1})
        return joined.withColumn(SALT_COLUMN, salt).drop("_slices")

    row_salt = pmod(spark_partition_id() if salt_by is None else salt_by, "_slices")
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    return add_salt(df, row_salt), add_salt(other, all_salts), [*keys, SALT_COLUMN]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return join_null_safe(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return join_null_safe(df, other.select(*keys), keys, "left_anti")
