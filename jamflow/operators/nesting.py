"""Prune and flatten snapshots with a known schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    from_json,
    posexplode,
    posexplode_outer,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from jamflow.functions.columns import named
from jamflow.functions.geometry import extract_endpoints
from jamflow.functions.names import file_name_token
from jamflow.operators.columns import drop_columns
from jamflow.schemas import ENVELOPE_KEYS, EXCLUDED_JAM_KEYS

# Sentinel position for a row that represents a whole snapshot rather than one of its jams.
NO_POSITION = -1


def drop_envelope(snapshots: DataFrame) -> DataFrame:
    """Drop the metadata columns that describe the poll rather than the jams."""
    return drop_columns(snapshots, ENVELOPE_KEYS)


def drop_nested_fields(
    df: DataFrame, array_col: str = "jams", fields: Iterable[str] = EXCLUDED_JAM_KEYS
) -> DataFrame:
    """Drop ``fields``, if present, from every struct in an array column."""
    to_drop = {name.lower() for name in fields}
    element_type = df.schema[array_col].dataType.elementType
    matched_fields = [
        f"`{name}`" for name in element_type.names if name.lower() in to_drop
    ]
    if not matched_fields:
        return df
    return df.withColumn(
        array_col, transform(array_col, lambda item: item.dropFields(*matched_fields))
    )


def keep_nested_fields(
    df: DataFrame, fields: Sequence[str], array_col: str = "jams"
) -> DataFrame:
    """Keep only ``fields`` in each struct of an array column. Null structs become structs of nulls.

    Each field is extracted as a separate array so that Catalyst can apply nested schema pruning at
    the scan.
    """
    pruned = arrays_zip(*(col(array_col)[name].alias(name) for name in fields))
    return df.withColumn(array_col, pruned)


def add_snapshot_timestamp(snapshots: DataFrame, column: str = "time") -> DataFrame:
    """Add the timestamp token from ``file_name`` as a string column."""
    return snapshots.withColumn(column, file_name_token("file_name"))


def expand_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with one column per field."""
    return df.select(
        *(named(name) for name in df.columns if name != column), f"`{column}`.*"
    )


def flatten_records(df: DataFrame, array_col: str = "jams") -> DataFrame:
    """Explode a struct array into rows with ``pos`` and its fields. Empty arrays yield no rows."""
    exploded = df.select("*", posexplode(array_col).alias("pos", "_item"))
    return expand_struct(exploded.drop(array_col), "_item")


def flatten_records_outer(df: DataFrame, array_col: str = "jams") -> DataFrame:
    """Like :func:`flatten_records`, but a null or empty array yields a null row at ``pos`` -1."""
    exploded = df.select("*", posexplode_outer(array_col).alias("pos", "_item"))
    return expand_struct(exploded.drop(array_col).fillna({"pos": NO_POSITION}), "_item")


def line_endpoints(df: DataFrame, column: str = "line") -> DataFrame:
    """Replace a polyline with ``x1``, ``y1``, ``x2``, ``y2``. Apply early, as polylines are large."""
    return df.withColumns(extract_endpoints(column)).drop(column)


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings so they can be written to CSV."""
    nested_columns = [field.name for field in df.schema if _is_nested(field)]
    return df.withColumns({name: to_json(named(name)) for name in nested_columns})


def json_to_nested(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of :func:`nested_to_json` back into the columns of ``schema``."""
    return df.select(
        [
            (
                from_json(named(f.name), f.dataType).alias(f.name)
                if _is_nested(f)
                else named(f.name)
            )
            for f in schema
        ]
    )


def as_text_schema(schema: StructType) -> StructType:
    """Return the schema that :func:`nested_to_json` produces."""
    return StructType(
        [StructField(f.name, StringType()) if _is_nested(f) else f for f in schema]
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)
