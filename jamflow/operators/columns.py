"""Select, rename and align columns."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StringType

from jamflow.functions.columns import named

# Default limit on distinct column names. Exceeding it suggests data values are being used as keys.
MAX_COLUMNS = 10_000


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in the given order."""
    _require_columns(df, columns)
    return df.select([named(name) for name in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop ``columns`` if present, matching names case-insensitively."""
    to_drop = {name.lower() for name in columns}
    return select_columns(
        df, [name for name in df.columns if name.lower() not in to_drop]
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two columns can swap names."""
    _require_columns(df, mapping)
    names = [mapping.get(name, name) for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return rename_columns(df, {name: name.lower() for name in df.columns})


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A column that is a string in any input is cast to string in all of them. Otherwise Spark would
    cast it to a number and fail.
    """
    types_by_column = defaultdict(set)
    for field in chain.from_iterable(df.schema for df in dfs):
        types_by_column[field.name].add(field.dataType)
    mixed_columns = {
        name
        for name, types in types_by_column.items()
        if len(types) > 1 and StringType() in types
    }
    aligned = (
        df.withColumns(
            {
                name: named(name).cast("string")
                for name in mixed_columns & set(df.columns)
            }
        )
        for df in dfs
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a regular column's expression into every filter that it pushes down. Wrapping
    the expression in a generator prevents this.
    """
    return df.select("*", explode(array(value)).alias(name))


def collect_column_names(
    names_df: DataFrame, max_columns: int = MAX_COLUMNS
) -> list[str]:
    """Collect the sorted, distinct column names listed in a single-column DataFrame.

    Raises ValueError if there are more than ``max_columns``, which bounds the data sent to the
    driver.
    """
    rows = names_df.distinct().limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise ValueError(
            f"The input has more than {max_columns} column names; raise max_columns"
        )
    return sorted(row[0] for row in rows)


def make_unique_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each of ``names`` to a unique column name, appending ``_2``, ``_3``, etc. on collision.

    Names are compared case-insensitively because Spark cannot write two columns that differ only
    in case. Earlier names take precedence.
    """
    used_names = {"", *(name.lower() for name in reserved)}
    mapping = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        mapping[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(mapping[name].lower())
    return mapping


def _require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    if missing := sorted(set(columns) - set(df.columns)):
        raise ValueError(
            f"No column named {', '.join(missing)} among {', '.join(df.columns)}"
        )
