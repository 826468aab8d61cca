"""Helpers for building safe column references and literals."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def named(name: str) -> Column:
    """Return a quoted column reference, since names from the data may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array from one literal, avoiding the per-value JVM calls of ``F.lit``/``isin``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable so that it is evaluated only once."""
    return transform(array(value), func)[0]
