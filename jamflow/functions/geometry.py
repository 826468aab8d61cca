"""Polyline and coordinate functions. ``x`` is longitude and ``y`` is latitude, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    asin,
    cos,
    expr,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_element_at,
)

from jamflow.functions.columns import ColumnOrName, as_column
from jamflow.functions.values import all_of, is_finite

EARTH_RADIUS_METRES = 6_371_000
SEGMENT_COLUMNS = ("from_x", "from_y", "to_x", "to_y")


def extract_endpoints(line: ColumnOrName) -> dict[str, Column]:
    """Return the jam's tail (``x1``, ``y1``) and head (``x2``, ``y2``); null for an empty line."""
    tail = try_element_at(line, lit(1))
    head = try_element_at(line, lit(-1))
    return {"x1": tail["x"], "y1": tail["y"], "x2": head["x"], "y2": head["y"]}


def segments(xs: ColumnOrName, ys: ColumnOrName) -> Column:
    """Return the distinct segments between consecutive points, given a line's x and y arrays."""
    starts = (as_column(xs), as_column(ys))
    ends = (F.slice(coords, 2, array_size(coords)) for coords in starts)
    fields = (
        coords.alias(name)
        for coords, name in zip((*starts, *ends), SEGMENT_COLUMNS, strict=True)
    )
    return array_distinct(arrays_zip(*fields))


def is_valid_segment() -> Column:
    """Check whether a row from :func:`segments` has two distinct, finite endpoints."""
    return all_of(map(is_finite, SEGMENT_COLUMNS)) & expr(
        "from_x <> to_x OR from_y <> to_y"
    )


def haversine_metres(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = sin(radians(y2 - y1) / 2)
    lon_term = sin(radians(x2 - x1) / 2)
    hav = (
        lat_term * lat_term + cos(radians(y1)) * cos(radians(y2)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(hav, lit(1.0))))


def to_ecef(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return ECEF coordinates in metres, which are continuous at the poles and the antimeridian."""
    lon, lat = radians(x), radians(y)
    xy_radius = EARTH_RADIUS_METRES * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_METRES * sin(lat)
