"""Microsecond-precision ``TIMESTAMP_NTZ`` functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    lit,
    raise_error,
    regexp_replace,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

from jamflow.functions.columns import ColumnOrName, as_column

# Pass instead of a datetime pattern to parse ISO timestamps with an optional trailing Z.
ISO_OPTIONAL_Z_FORMAT = "iso-z"

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
)
_COMPACT_TIMESTAMP_PATTERN = r"\A(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\d*"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(
    text: ColumnOrName, fmt: str | None = None, strict: bool = False
) -> Column:
    """Parse a timestamp. Invalid input returns null, or raises an error if ``strict`` is set.

    Without ``fmt``, the text must match ``yyyy-MM-dd HH:mm:ss``, with a space or ``T`` separator
    and up to six fractional digits. A plain cast would also accept date-only strings and silently
    drop time zones. ``fmt`` is ``ISO_OPTIONAL_Z_FORMAT`` or a Spark datetime pattern.
    """
    text = as_column(text)
    if fmt in (None, ISO_OPTIONAL_Z_FORMAT):
        stripped = regexp_replace(text, r"Z\z", "") if fmt else text
        time = when(
            stripped.rlike(_ISO_TIMESTAMP_PATTERN), stripped.try_cast("timestamp_ntz")
        )
    else:
        time = to_utc_ntz(try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X")))
    if strict:
        parse_error = raise_error(concat(lit("Not a readable time: "), text))
        time = coalesce(time, when(text.isNotNull(), parse_error))
    return time


def token_time(token: ColumnOrName) -> Column:
    """Parse a token's first 14 digits as ``yyyyMMddHHmmss``, returning null if invalid."""
    digits = regexp_replace(token, "[^0-9]", "")
    return parse_timestamp(
        regexp_replace(digits, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    )


def parse_token_date(token: ColumnOrName) -> Column:
    """Return the date part of :func:`token_time`."""
    return truncate_to_day(token_time(token))


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)


def exact_duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds as a decimal, for exact sums and comparisons."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds as a double."""
    return exact_duration_seconds(start, end).cast("double")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return fractional seconds since the Unix epoch, treating ``time`` as UTC."""
    return duration_seconds(expr(_EPOCH), time)


def epoch_micros(time: ColumnOrName) -> Column:
    """Return integer microseconds since the Unix epoch, treating ``time`` as UTC."""
    return (exact_duration_seconds(expr(_EPOCH), time) * 1_000_000).cast("long")


def time_bucket(time: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``time``."""
    whole_seconds = floor(exact_duration_seconds(expr(_EPOCH), time)).cast("long")
    return floor(whole_seconds / seconds)


def time_bucket_start(bucket: ColumnOrName, seconds: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return expr(_EPOCH) + expr(f"INTERVAL {seconds} SECONDS") * as_column(bucket)


def truncate_to_day(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(truncate_to_day(time), "month")
