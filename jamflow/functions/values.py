"""Helpers for handling missing, non-finite and unparseable values."""

import operator
import sys
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    isnan,
    length,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, LongType, StringType

from jamflow.functions.columns import ColumnOrName, as_column, array_literal
from jamflow.schemas import MISSING_MARKERS

_NUMBER_PATTERN = r"(?i)\A\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*\z"
_ZERO_PATTERN = r"(?i)\A\s*[+-]?(0+\.?0*|\.0+)(e[+-]?\d+)?\s*\z"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is not NaN or infinite, using a range test for predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null so that aggregates ignore them."""
    return when(is_finite(value), as_column(value))


def is_null_or_nan(value: Column, data_type: DataType) -> Column:
    """Check whether a value is null or, for floating-point types, NaN."""
    if isinstance(data_type, DoubleType | FloatType):
        return value.isNull() | isnan(value)
    return value.isNull()


def is_missing_marker(
    value: Column, data_type: DataType, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Check whether a string equals a missing-value marker, including case and whitespace."""
    if isinstance(data_type, StringType):
        return value.isNotNull() & array_contains(
            array_literal(markers, "string"), value
        )
    return lit(False)


def is_missing(
    value: Column, data_type: DataType, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Check for null, NaN or a missing-value marker. Empty arrays do not count as missing."""
    return is_null_or_nan(value, data_type) | is_missing_marker(
        value, data_type, markers
    )


def text_or_null(
    text: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null."""
    text = as_column(text)
    return when(~text.isin(*markers), text)


def parse_number(text: Column, data_type: LongType | DoubleType) -> Column:
    """Parse a number, or return null if invalid. As a long, ``3.0`` is 3 and ``3.5`` is null."""
    if isinstance(data_type, DoubleType):
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    # A long has at most 19 digits. With more, the decimal cast could round to an integer.
    digits = btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
    decimal_value = when(length(digits) <= 19, text.try_cast("decimal(38,19)"))
    return (
        when(text.rlike(r"\A-?\d+\z"), text.try_cast(data_type))
        # Detect zero by regex, since tiny values such as 1e-30 also round to decimal zero.
        .when(text.rlike(_ZERO_PATTERN), 0).when(
            (decimal_value % 1 == 0) & (decimal_value != 0),
            decimal_value.try_cast(data_type),
        )
    )
