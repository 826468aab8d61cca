"""Schemas and constants for the traffic feed and its derived tables.

JSON and CSV files keep the feed's key casing (``speedKMH``); typed tables use lowercase names.
"""

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Files smaller than this are never valid snapshots (e.g. they contain only an error message).
MIN_FILE_BYTES = 50

# A column is dropped as sparse when at least this fraction of its values is missing.
SPARSE_THRESHOLD = 0.10

# Interval at which a collector polls the feed.
POLL_SECONDS = 300

# The congestion level that indicates a road closure.
CLOSURE_LEVEL = 5

# The snapshot key that holds the capture time. The feed writes it with a trailing space.
TIME_KEY = "tiempo "

# Snapshot keys that hold poll metadata rather than jam data.
ENVELOPE_KEYS = (
    "alerts",
    "endTimeMillis",
    "startTimeMillis",
    "startTime",
    "endTime",
    "users",
)

# Jam keys dropped during cleaning.
EXCLUDED_JAM_KEYS = (
    "country",
    "segments",
    "id",
    "blockingAlertID",
    "blockExpiration",
    "blockStartTime",
    "blockUpdate",
    "blockingAlertUuid",
    "blockDescription",
    "causeAlert",
)

# Jam keys included in a lifetime record by default, in output order.
LIFETIME_KEYS = (
    "city",
    "speedKMH",
    "uuid",
    "endNode",
    "speed",
    "severity",
    "level",
    "length",
    "roadType",
    "delay",
    "updateMillis",
    "pubMillis",
)

# Strings that CSV readers commonly parse as null on an exact match (the pandas defaults).
CSV_MISSING_MARKERS = (
    "",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The CSV markers plus the feed's own missing-value marker.
MISSING_MARKERS = ("NONE", *CSV_MISSING_MARKERS)

POLYLINE = ArrayType(
    StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
)

# Data types of the jam keys in sighting tables, in column order.
JAM_TYPES: dict[str, DataType] = {
    "uuid": StringType(),
    "city": StringType(),
    "speedKMH": DoubleType(),
    "endNode": StringType(),
    "speed": DoubleType(),
    "severity": LongType(),
    "level": LongType(),
    "length": LongType(),
    "roadType": LongType(),
    "delay": LongType(),
    "updateMillis": LongType(),
    "pubMillis": LongType(),
    "street": StringType(),
    "extraTag": StringType(),
    "line": POLYLINE,
}

JAM_COLUMNS = tuple(key.lower() for key in JAM_TYPES)
ATTRIBUTES = tuple(key.lower() for key in LIFETIME_KEYS if key != "uuid")
TIME_BOUNDS = ("tiempo_min", "tiempo_max")
ENDPOINTS = ("x1", "y1", "x2", "y2")
LIFETIME_HEADER = (*LIFETIME_KEYS, *TIME_BOUNDS, *ENDPOINTS)
LIFETIME_COLUMNS = tuple(name.lower() for name in LIFETIME_HEADER)

# Deduplication key: sightings that match on these columns are duplicates.
SIGHTING_ID = ("snapshot_id", "pos")


def build_jam_schema(keys: Iterable[str]) -> StructType:
    """Build the schema for reading ``keys`` from a jam. Unknown keys default to ``StringType``."""
    return StructType(
        [StructField(key, JAM_TYPES.get(key, StringType())) for key in keys]
    )


def order_jam_keys(keys: Collection[str]) -> list[str]:
    """Return jam keys in column order: known keys, then ``time``, then the rest sorted by name."""
    known_keys = [key for key in (*JAM_TYPES, "time") if key in keys]
    return known_keys + sorted(set(keys) - set(known_keys))
