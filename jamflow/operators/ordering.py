"""Global row numbers and running totals, without a single-partition window.

The sorted table is checkpointed to fix its partition boundaries. One total per partition is
collected, and each partition is then offset by the sum of the preceding totals.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from jamflow.functions.columns import ColumnOrName, array_literal
from jamflow.scratch import checkpoint

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "row_index"
) -> DataFrame:
    """Add a zero-based row index in the given order. Tied rows get consecutive indices."""
    return number_rows(_sort_with_tiebreaker(df, order_by), output_col)


def number_rows(sorted_df: DataFrame, output_col: str = "row_index") -> DataFrame:
    """Add a zero-based row index in the current row order.

    Unnesting preserves order, so files can be sorted while they are still one row each.
    """
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    df = checkpoint(
        sorted_df.withColumns({"_part": spark_partition_id(), output_col: row_offset})
    )
    partition_offset = _lookup_by_partition(_partition_offsets(df, lit(1)))
    return df.withColumn(output_col, col(output_col) + partition_offset).drop("_part")


def unnest_in_order(
    df: DataFrame,
    unnest: Callable[[DataFrame], DataFrame],
    row_counts: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Sort wide rows by string columns, ``unnest`` them, and add a ``row_index`` to the result.

    ``row_counts`` has the ``order_by`` columns of ``df`` and each row's unnested row count ``n``.
    Partition boundaries and offsets are computed from that narrow table alone, so the wide rows
    are shuffled once and are neither sampled nor checkpointed.
    """
    key = array(*order_by)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    ranges = row_counts.repartitionByRange(
        max(parallelism, df.rdd.getNumPartitions()), *order_by
    )
    ranges = ranges.groupBy(spark_partition_id().alias("part")).agg(
        F.min(key), F.sum("n")
    )
    ranges = sorted(ranges.collect())
    lower_bounds = array_literal([row[1] for row in ranges], "array<string>")
    steps = lit([1 << bit for bit in range(len(ranges).bit_length(), -1, -1)])

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(lower_bounds, index + step) <= key, index + step).otherwise(
            index
        )

    assigned_df = df.withColumn("_part", aggregate(steps, lit(0), binary_search_step))
    sorted_df = assigned_df.repartitionById(
        len(ranges) or 1, "_part"
    ).sortWithinPartitions(*order_by)
    unnested_df = unnest(sorted_df.drop("_part")).withColumn(
        "_part", spark_partition_id()
    )
    partition_offset = _lookup_by_partition(
        list(accumulate((row[2] for row in ranges), initial=0))
    )
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return unnested_df.withColumn("row_index", partition_offset + row_offset).drop(
        "_part"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], weight_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``weight_col``, including the current row."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_part", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = _partition_offsets(sorted_df, col(weight_col))
    total = F.sum(weight_col).over(running_window) + _lookup_by_partition(offsets)
    return (
        sorted_df.repartitionById(len(offsets), "_part")
        .withColumn(output_col, total)
        .drop("_part")
    )


def order_by_snapshot(df: DataFrame, *then_by: ColumnOrName) -> DataFrame:
    """Sort lexicographically by ``file_name``, ignoring the month folder."""
    return _sort_with_tiebreaker(df, ["file_name", *then_by])


def take_rows(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps only its local top ``n``."""
    return df.orderBy(*order_by).limit(n)


def _sort_with_tiebreaker(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows, breaking ties by source partition so that a skewed key can span partitions."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.orderBy(*order_by, "_origin").drop("_origin")


def _partition_offsets(checkpointed_df: DataFrame, weight: Column) -> list[int]:
    """Return, for each partition, the total weight of all preceding partitions."""
    totals = dict(checkpointed_df.groupBy("_part").agg(F.sum(weight)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return list(accumulate(ordered_totals, initial=0))


def _lookup_by_partition(values: list[int]) -> Column:
    return get(array_literal(values, "long"), col("_part"))
