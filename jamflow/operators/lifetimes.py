"""Aggregate the sightings of each jam into its lifetime.

Time bounds and payload are computed in a single aggregation. All its expressions support map-side
partial aggregation, so even a jam that appears in every snapshot shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct, when

from jamflow.functions.columns import named
from jamflow.operators.joins import salted_lookup
from jamflow.schemas import TIME_BOUNDS


def reduce_lifetimes(
    df: DataFrame,
    tie_breakers: Sequence[str],
    keys: Sequence[str] = ("uuid",),
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key with its min and max ``tiempo`` and its first sighting's payload.

    Sightings are ordered by ``tiempo`` (nulls last), then by ``tie_breakers``, which are not
    returned. The entire payload comes from the first sighting, including nulls. Gaps never split a
    lifetime. ``aggregates`` defines additional output columns.
    """
    order_by = ["tiempo", *tie_breakers]
    payload = [name for name in df.columns if name not in (*keys, *order_by)]
    return _first_row_per_key(
        df,
        keys,
        order_by,
        payload,
        {**_time_bound_aggregates("tiempo", "tiempo"), **aggregates},
    )


def merge_lifetimes(
    partials: DataFrame, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Merge lifetimes by ``uuid``, keeping the overall time bounds and the first row's payload.

    Rows are ordered by ``order_by`` (nulls last). ``aggregates`` defines additional output columns.
    """
    all_aggregates = {**_time_bound_aggregates(*TIME_BOUNDS), **aggregates}
    payload = [
        name
        for name in partials.columns
        if name not in ("uuid", *order_by, *all_aggregates)
    ]
    with_uuid = partials.filter(col("uuid").isNotNull())
    return _first_row_per_key(with_uuid, ["uuid"], order_by, payload, all_aggregates)


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (nulls last)."""
    payload = [name for name in df.columns if name not in keys]
    return _first_row_per_key(df, keys, order_by, payload, {}).select(
        *map(named, df.columns)
    )


def time_bounds(
    df: DataFrame, key: str = "uuid", time_col: str = "tiempo"
) -> DataFrame:
    """Return ``tiempo_min``, ``tiempo_max`` and the row count ``n`` for each key.

    Rows with a null key do not represent a single jam, so they are counted but get null bounds.
    """
    masked = df.withColumn(time_col, when(col(key).isNotNull(), col(time_col)))
    bounds = [
        value.alias(name)
        for name, value in _time_bound_aggregates(time_col, time_col).items()
    ]
    return masked.groupBy(key).agg(*bounds, count("*").alias("n"))


def attach_time_bounds(
    df: DataFrame, bounds: DataFrame, key: str = "uuid"
) -> DataFrame:
    """Join each row to its key's ``bounds``, which must be the :func:`time_bounds` of ``df``."""
    return salted_lookup(df, bounds, [key], counts=bounds)


def _time_bound_aggregates(start_col: str, end_col: str) -> dict[str, Column]:
    return {"tiempo_min": F.min(start_col), "tiempo_max": F.max(end_col)}


def _first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    payload: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    nulls_last_key = struct(
        [part for name in order_by for part in (isnull(name), col(name))]
    )
    first_row = min_by(struct(*map(named, payload)), nulls_last_key)
    return (
        df.groupBy(*keys)
        .agg(
            first_row.alias("_first"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
        .select(*keys, "_first.*", *aggregates)
    )
