"""Profile missing values, then drop sparse columns and incomplete rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from jamflow.functions.columns import named
from jamflow.functions.values import (
    all_of,
    is_missing_marker,
    is_missing,
    is_null_or_nan,
)
from jamflow.operators.columns import lowercase_columns, select_columns
from jamflow.schemas import MISSING_MARKERS, SIGHTING_ID, SPARSE_THRESHOLD

# Fraction of missing values per column. Each fraction is None for an empty DataFrame.
NullFractions = dict[str, float | None]


@dataclass(frozen=True)
class CleaningResult:
    """Complete ``rows``, the ``kept`` data columns and the null ``fractions`` used to select them."""

    rows: DataFrame
    kept: list[str]
    fractions: NullFractions

    def in_fixed_shape(self, columns: StructType) -> DataFrame:
        """Return the rows with a fixed, data-independent schema.

        Dropped ``columns`` are filled with null, and ``kept_columns`` lists all retained columns.
        """
        values = [
            (named(f.name) if f.name in self.kept else lit(None)).try_cast(f.dataType)
            for f in columns
        ]
        projected = self.rows.select(
            "row_index", *values, lit(",".join(sorted(self.kept)))
        )
        return projected.toDF("row_index", *columns.names, "kept_columns")


def clean_observations(
    indexed_df: DataFrame, columns: Sequence[str], threshold: float = SPARSE_THRESHOLD
) -> CleaningResult:
    """Drop sparse ``columns``, then drop rows with a missing value in any remaining column.

    Columns are dropped first so that a single sparse column does not eliminate most rows. The
    result preserves ``row_index`` and has lowercase column names.
    """
    return clean_with_fractions(
        indexed_df, missing_fractions(indexed_df, columns), threshold
    )


def clean_with_fractions(
    indexed_df: DataFrame, fractions: NullFractions, threshold: float = SPARSE_THRESHOLD
) -> CleaningResult:
    """Like :func:`clean_observations`, but with precomputed missing fractions."""
    kept_columns = dense_columns(fractions, threshold)
    complete_rows = drop_null_rows(
        select_columns(indexed_df, ["row_index", *kept_columns])
    )
    return CleaningResult(
        lowercase_columns(complete_rows),
        [name.lower() for name in kept_columns],
        fractions,
    )


def nullify_sentinels(
    df: DataFrame, tokens: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace NaN and any string in ``tokens`` with null."""
    return df.select(
        [
            when(~is_missing(named(f.name), f.dataType, tokens), named(f.name)).alias(
                f.name
            )
            for f in df.schema
        ]
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its ``null_cells``, ``marker_cells`` and ``null_fraction``."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(is_null_or_nan(named(name), df.schema[name].dataType)).alias(
                "null_cells"
            ),
            count_if(is_missing_marker(named(name), df.schema[name].dataType)).alias(
                "marker_cells"
            ),
        )
        for name in columns or df.columns
    ]
    missing_count = col("null_cells") + col("marker_cells")
    return (
        df.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("null_fraction", try_divide(missing_count, "total_rows"))
    )


def missing_fractions(
    df: DataFrame, columns: Sequence[str] | None = None
) -> NullFractions:
    """Collect each column's missing fraction from :func:`null_profile`."""
    return dict(
        null_profile(df, columns).select("column_name", "null_fraction").collect()
    )


def dense_columns(
    fractions: NullFractions, threshold: float = SPARSE_THRESHOLD
) -> list[str]:
    """Return the columns whose missing fraction is strictly below ``threshold``."""
    return [
        name
        for name, fraction in fractions.items()
        if fraction is not None and fraction < threshold
    ]


def drop_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD, protected: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``protected`` columns and the :func:`dense_columns` among the others."""
    fractions = missing_fractions(
        df, [name for name in df.columns if name not in protected]
    )
    return select_columns(df, [*protected, *dense_columns(fractions, threshold)])


def is_complete(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a predicate for rows with no missing values in ``columns``."""
    return all_of(~missing_in(df, name) for name in columns)


def missing_in(df: DataFrame, column: str) -> Column:
    """Return a predicate for rows where ``column`` is null, NaN or a missing marker."""
    return is_missing(named(column), df.schema[column].dataType)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null, NaN or missing marker."""
    return df.filter(is_complete(df, df.columns))


def deduplicate_sightings(sightings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the sighting ID and ``columns``, removing duplicate deliveries.

    Duplicates are identical in every column, so ``distinct`` is sufficient. Unlike
    ``dropDuplicates`` on the ID, it needs no sort.
    """
    return sightings.select(*SIGHTING_ID, *columns).distinct()
