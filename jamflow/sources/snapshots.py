"""Parse snapshots from a file table in a single pass, without a shuffle.

A file is read either as a *document* (the whole text is one snapshot, pretty-printed or not) or
as *lines* (each non-blank line is a snapshot). Both readers keep one row per file and add
``status``: ``ok``, ``too_small`` or ``corrupt``. One malformed line marks the whole file as
corrupt, which Spark's built-in parse modes cannot express because they apply per record.

For duplicate JSON keys, the last value is used. The readers enable this for the whole session.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    raise_error,
    split,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from jamflow.functions.columns import evaluate_once
from jamflow.functions.geometry import extract_endpoints
from jamflow.functions.json_text import (
    UNLIMITED_STRING_OPTIONS,
    is_object,
    parse_object,
    parse_record,
)
from jamflow.functions.times import parse_timestamp
from jamflow.operators.columns import with_column_evaluated_once
from jamflow.schemas import MIN_FILE_BYTES, POLYLINE, TIME_KEY

OK = "ok"
TOO_SMALL = "too_small"
CORRUPT = "corrupt"

# Tie-breaker for sightings with the same timestamp: the first in this order represents the jam.
FILE_ORDER = ("file_path", "line_number", "pos")

# Schema for jams whose keys are not known in advance.
UNTYPED_JAM_SCHEMA = MapType(StringType(), VariantType())

# Parses the text of one snapshot, returning null unless it is exactly one JSON object.
Parser = Callable[[Column], Column]


def untyped_parser(text: Column) -> Column:
    """Parse a snapshot as a variant. Fails the job if it exceeds the 128 MB variant size limit."""
    size_error = raise_error(
        concat(lit("A snapshot is too large to read in "), "file_path")
    )
    return coalesce(parse_object(text), when(is_object(text), size_error))


def make_typed_parser(jam_schema: StructType | MapType, strict: bool = False) -> Parser:
    """Build a parser for the capture time (a string) and ``jams`` (an array of ``jam_schema``).

    A type mismatch does not mark a snapshot as corrupt. Mismatched values and non-object elements
    of ``jams`` are read as null, or fail the job if ``strict`` is set.
    """
    snapshot_schema = (
        StructType().add(TIME_KEY, StringType()).add("jams", ArrayType(jam_schema))
    )

    def parse_jam(value: Column) -> Column:
        text = to_json(value)
        return when(
            text.startswith("{"), from_json(text, jam_schema, UNLIMITED_STRING_OPTIONS)
        )

    def handle_type_mismatch(text: Column) -> Column:
        if strict:
            return raise_error(
                concat(lit("A value has the wrong type in "), "file_path")
            )
        return evaluate_once(untyped_parser(text), from_variant)

    def from_variant(value: Column) -> Column:
        jams = try_variant_get(value, "$.jams", "array<variant>")
        return struct(
            try_variant_get(value, f'$["{TIME_KEY}"]', "string").alias(TIME_KEY),
            transform(jams, parse_jam).alias("jams"),
        )

    return lambda text: coalesce(
        parse_record(text, snapshot_schema),
        when(is_object(text), handle_type_mismatch(text)),
    )


def syntax_only(text: Column) -> Column:
    """Validate JSON syntax only, for callers that just need each file's status."""
    return when(is_object(text), True)


def read_json_documents(files: DataFrame, parser: Parser = untyped_parser) -> DataFrame:
    """Add ``status`` and ``snapshot``, which is null unless the status is ``ok``."""
    _allow_duplicate_keys(files)
    parsed = with_column_evaluated_once(
        files, "snapshot", when(~_is_too_small(), parser(col("file_text")))
    )
    return parsed.withColumn("status", _file_status(corrupt=col("snapshot").isNull()))


def read_json_lines(files: DataFrame, parser: Parser = untyped_parser) -> DataFrame:
    """Add ``status``, ``first_bad_line`` and ``lines``, which is null unless the status is ``ok``.

    ``lines`` contains a 1-based ``line_number`` and a ``snapshot`` for each non-blank line.
    """

    def parse_line(text: Column, index: Column) -> Column:
        line = struct((index + 1).alias("line_number"), parser(text).alias("snapshot"))
        return when(text.startswith("{") | text.rlike(r"\S"), line)

    _allow_duplicate_keys(files)
    # Split only when needed: splitting decodes the whole text, and most files are a single line.
    file_text = col("file_text")
    raw_lines = when(file_text.contains("\n"), split(file_text, "\n")).otherwise(
        array(file_text)
    )
    lines = array_compact(transform(raw_lines, parse_line))
    bad_lines = F.filter("lines", lambda line: line["snapshot"].isNull())
    is_corrupt = col("first_bad_line").isNotNull()
    return (
        with_column_evaluated_once(files, "lines", when(~_is_too_small(), lines))
        .withColumn("first_bad_line", get(bad_lines, 0)["line_number"].cast("long"))
        .withColumns(
            {
                "status": _file_status(is_corrupt),
                "lines": when(~is_corrupt, col("lines")),
            }
        )
    )


def skip_corrupt_files(files: DataFrame) -> DataFrame:
    """Keep files that meet the minimum size and have exactly one JSON object per non-blank line."""
    validated = read_json_lines(files, syntax_only)
    return validated.filter(col("status") == OK).select(files.columns)


def get_skipped_files(files: DataFrame) -> DataFrame:
    """Return ``file_path``, ``size_bytes`` and ``status`` for each corrupt or undersized file."""
    validated = read_json_lines(files, syntax_only)
    return validated.filter(col("status") != OK).select(
        "file_path", "size_bytes", "status"
    )


def explode_sightings(
    parsed: DataFrame,
    *passthrough_columns: str,
    time_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Explode typed :func:`read_json_lines` output into one row per sighting.

    Returns ``passthrough_columns`` plus ``line_number``, ``tiempo``, ``pos`` and ``jam``. A file
    or snapshot without jams keeps one row with a null ``jam``, so skipped files can be reported
    in the same pass.
    """
    snapshots = parsed.select(*passthrough_columns, inline_outer("lines")).select(
        *passthrough_columns,
        "line_number",
        parse_timestamp(col("snapshot")[TIME_KEY], time_format, strict).alias("tiempo"),
        "snapshot.jams",
    )
    return snapshots.select(
        *passthrough_columns,
        "line_number",
        "tiempo",
        posexplode_outer("jams").alias("pos", "jam"),
    )


def read_jam_lines(
    files: DataFrame, fields: StructType, strict: bool = False
) -> DataFrame:
    """Call :func:`read_json_lines`, parsing only ``fields`` and the polyline of each jam."""
    jam_schema = StructType([*fields, StructField("line", POLYLINE)])
    return read_json_lines(files, make_typed_parser(jam_schema, strict))


def flatten_sightings(
    parsed: DataFrame,
    fields: StructType,
    time_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten the jams from :func:`read_jam_lines`, reducing polylines to their endpoints.

    A skipped file produces one row of nulls, with its path, size and status in ``skipped``.
    """
    skipped = when(col("status") != OK, struct("file_path", "size_bytes", "status"))
    parsed = parsed.withColumn("skipped", skipped)
    jams = explode_sightings(
        parsed, "file_path", "skipped", time_format=time_format, strict=strict
    )
    return jams.select(
        "skipped",
        *FILE_ORDER,
        "tiempo",
        *(col("jam")[key].alias(key) for key in fields.names),
        *(value.alias(name) for name, value in extract_endpoints("jam.line").items()),
    )


def _allow_duplicate_keys(files: DataFrame) -> None:
    """Allow duplicate JSON keys in variants for the session.

    Spark reads this setting at execution time, so it cannot be restored on return.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_too_small() -> Column:
    return col("size_bytes") < MIN_FILE_BYTES


def _file_status(corrupt: Column) -> Column:
    return when(_is_too_small(), TOO_SMALL).when(corrupt, CORRUPT).otherwise(OK)
