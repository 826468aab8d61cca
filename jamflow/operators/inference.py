"""Giving variant and text columns the narrowest type that holds all their values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    lower,
    to_json,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

from jamflow.functions.columns import named
from jamflow.functions.json_text import json_type
from jamflow.functions.values import is_finite, parse_number
from jamflow.scratch import checkpoint

# The kinds of value that a column can hold, as bits, and the mixes that are not read as text.
_NULL = 1
_WHOLE = 2
_FRACTION = 4
_BOOLEAN = 8
_TEXT = 16
_TYPE_BY_FLAGS = {
    _WHOLE: LongType(),
    _FRACTION: DoubleType(),
    _WHOLE | _FRACTION: DoubleType(),
    _BOOLEAN: BooleanType(),
}

_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def aggregate_type_flags(columns: Sequence[str]) -> Column:
    """An aggregate that notes which kinds of value each variant column holds in a group.

    It rides along with another aggregation, which spares the usual inference pass over the input.
    """
    return array([bit_or(_type_flag(named(name))) for name in columns]).cast(
        "array<int>"
    )


def merge_type_flags(columns: Sequence[str]) -> Column:
    """An aggregate that combines the :func:`kinds_seen` of several groups, named ``kinds``."""
    return array([bit_or(col("kinds")[place]) for place in range(len(columns))])


def cast_variant_columns(
    df: DataFrame,
    columns: Sequence[str],
    known: Mapping[str, DataType],
    strict: bool = False,
    required: bool = True,
) -> DataFrame:
    """Cast variant ``columns`` to their ``known`` type, or else by the column ``kinds``.

    ``kinds`` is :func:`kinds_seen`. If ``required``, a column that never had a value, not even a
    JSON null, raises ValueError. A value that does not fit a known type becomes null, or with
    ``strict`` an error.
    """
    df = checkpoint(df)
    overall = merge_type_flags(columns)
    found = dict(zip(columns, df.agg(overall).first()[0], strict=True))
    if absent := [name for name, kinds in found.items() if required and not kinds]:
        raise ValueError(f"No jam has a key named {', '.join(absent)}")
    types = {
        name: known.get(name, resolve_type(kinds)).simpleString()
        for name, kinds in found.items()
    }
    read = variant_get if strict else try_variant_get
    return df.withColumns(
        {name: read(named(name), "$", kind) for name, kind in types.items()}
    )


def aggregate_text_type_flags(text: Column) -> Column:
    """An aggregate that notes which kinds of value a text column spells, for :func:`type_for`.

    A number is a finite decimal without spaces. It is whole if it fits 64 bits, as ``3.0`` does.
    """
    number = (
        when(parse_number(text, LongType()).isNotNull(), _WHOLE)
        .when(is_finite(text.try_cast("double")), _FRACTION)
        .otherwise(_TEXT)
    )
    return bit_or(
        when(text.rlike(_DECIMAL_PATTERN), number)
        .when(lower(text).isin("true", "false"), _BOOLEAN)
        .when(text.isNotNull(), _TEXT)
    )


def resolve_type(kinds: int | None) -> DataType:
    """The type of a column in which these kinds were seen. Without any value it is text."""
    return _TYPE_BY_FLAGS.get((kinds or 0) & ~_NULL, StringType())


def parse_as(text: Column, data_type: DataType) -> Column:
    """The value that a text spells, given the type that :func:`type_for` chose."""
    return (
        parse_number(text, data_type)
        if data_type == LongType()
        else text.try_cast(data_type)
    )


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Give text ``columns`` the types of their values, which takes one pass if there are any."""
    kinds = (
        df.agg(*(aggregate_text_type_flags(named(name)) for name in columns)).first()
        if columns
        else []
    )
    return df.withColumns(
        {n: parse_as(named(n), resolve_type(k)) for n, k in zip(columns, kinds)}
    )


def _type_flag(value: Column) -> Column:
    kind = json_type(value)
    return (
        when(value.isNull(), 0)
        .when(kind == "null", _NULL)
        .when(kind == "boolean", _BOOLEAN)
        .when(kind != "number", _TEXT)
        .when(to_json(value).try_cast("long").isNotNull(), _WHOLE)
        .otherwise(_FRACTION)
    )
