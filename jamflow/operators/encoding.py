"""Ordinal and one-hot encoding for string columns of any cardinality.

Code tables are DataFrames that are joined and never collected. Spark ML's indexers would hold
every distinct value in a single process.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    asc_nulls_last,
    col,
    count,
    get,
    lit,
    posexplode,
    struct,
)

from jamflow.operators.joins import key_counts, salted_lookup
from jamflow.operators.ordering import with_row_index


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` for each distinct value of ``column``, including null."""
    return key_counts(df, [column])


def build_code_table(df: DataFrame, column: str) -> DataFrame:
    """Add a zero-based code ``<column>num`` to :func:`value_counts`, in value order, nulls last."""
    return with_row_index(
        value_counts(df, column), [asc_nulls_last(column)], f"{column}num"
    )


def join_code_tables(
    df: DataFrame, code_tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join each column to its code table from :func:`build_code_table`, using null-safe equality.

    Rows with an unmatched value are dropped, or get a null code with ``how="left"``.
    """
    joined = df
    for column, code_table in code_tables.items():
        joined = salted_lookup(
            joined, code_table, [column], value_counts(df, column), how
        )
    return joined


def build_slot_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a one-hot vector index (slot) to each distinct non-null value in ``columns``.

    Returns ``slot``, ``source_column``, ``value`` and the row count ``n``. Slots are zero-based and
    ordered by position in ``columns``, then by value.
    """
    counts = (
        df.select(posexplode(array(*columns)).alias("source", "value"))
        .filter(col("value").isNotNull())
        .groupBy("source", "value")
        .agg(count("*").alias("n"))
    )
    source_column = get(lit(list(columns)), col("source")).alias("source_column")
    indexed = with_row_index(counts, ["source", "value"], "slot")
    return indexed.select("slot", source_column, "value", "n")


def one_hot(
    df: DataFrame, slot_table: DataFrame, columns: Sequence[str], entry: str = "slot"
) -> DataFrame:
    """Add ``<column>_slot`` with each value's one-hot index, or null if the value has none.

    Set ``entry`` to look up a different column of the slot table instead.
    """
    code_tables = {
        column: slot_table.filter(col("source_column") == column).select(
            col("value").alias(column), col(entry).alias(f"{column}_{entry}")
        )
        for column in columns
    }
    return join_code_tables(df, code_tables, how="left")


def indicator_vector(size: Column, columns: Sequence[str]) -> Column:
    """Build a sparse vector (``size``, ``indices``, ``values``) from the :func:`one_hot` slots."""
    indices = array_compact(array(*(f"{column}_slot" for column in columns)))
    ones = array_repeat(lit(1.0), F.size(indices))
    return struct(size.alias("size"), indices.alias("indices"), ones.alias("values"))
