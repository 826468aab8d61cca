"""Aggregate raw snapshot files into one row per jam, using one scan and one shuffle."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jamflow.operators.columns import lowercase_columns
from jamflow.plans import sql
from jamflow.plans.lifetimes.options import LifetimeOptions
from jamflow.schemas import JAM_TYPES, LIFETIME_COLUMNS, LIFETIME_KEYS
from jamflow.scratch import materialize, new_scratch_path
from jamflow.session import using_settings
from jamflow.sinks.folders import write_csv
from jamflow.sources.files import scan_globs, select_by_globs, skip_small_files
from jamflow.sources.snapshots import FILE_ORDER, get_skipped_files
from jamflow.sources.tables import load_archive, repartition_if_needed

log = logging.getLogger(__name__)

BLOCK_MB = 1_500

# Input globs for the street report: all month folders, any other January and February files,
# retries and the legacy layout.
STREET_GLOBS = ("*/*/*.json", "*/0[12]/*", "*/*/retry/*", "old/*.json")
STREET_KEYS = ("uuid", "street", "heading", "level")


def lifetimes_from_globs(
    spark: SparkSession,
    patterns: Sequence[str],
    output: str,
    block_mb: int = BLOCK_MB,
    keys: Sequence[str] = LIFETIME_KEYS,
    verbose: bool = False,
    time_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build lifetimes from the files matching ``patterns`` and overwrite the CSV table ``output``.

    ``block_mb`` caps the input size per task and does not affect the result. ``verbose`` logs
    every skipped file, which requires an extra pass to validate each file's syntax.
    """
    with using_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_mb * 10**6)}
    ):
        files = scan_globs(spark, patterns)
        if verbose:
            skipped_files = materialize(get_skipped_files(files), "skipped")
            for path, size, status in skipped_files.toLocalIterator():
                log.warning("Skipped %s (%d bytes): %s", path, size, status)
        return write_csv(build_lifetimes(files, keys, time_format, strict), output)


def build_lifetimes(
    files: DataFrame,
    keys: Sequence[str] = LIFETIME_KEYS,
    time_format: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Aggregate a file table into one row per jam, with ``keys``, time bounds and endpoints.

    Each line is a snapshot, and ``keys`` keep their source spelling. Undersized and corrupt files
    are skipped entirely. See :class:`LifetimeOptions` for the other arguments.
    """
    options = LifetimeOptions(tuple(keys), time_format, strict)
    sightings = options.sightings(options.parse(skip_small_files(files)))
    return options.finish(
        options.reduce(sightings.filter("uuid IS NOT NULL").drop("skipped"))
    )


def jam_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archive into one row per jam, with time bounds, attributes and endpoints."""
    lifetimes = build_lifetimes(
        repartition_if_needed(load_archive(spark, data_dir), "file_path")
    )
    return lowercase_columns(write_csv(lifetimes, new_scratch_path(spark, "lifetimes")))


def lifetimes_by_globs(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = STREET_GLOBS,
    keys: Sequence[str] = STREET_KEYS,
) -> DataFrame:
    """Build lifetimes with the requested columns from the archive files that match any glob."""
    files = repartition_if_needed(
        select_by_globs(load_archive(spark, data_dir), patterns), "file_path"
    )
    lifetimes = build_lifetimes(files, keys)
    return lowercase_columns(write_csv(lifetimes, new_scratch_path(spark, "lifetimes")))


JAM_LIFETIMES_SQL = f"""
WITH sightings AS (SELECT *, {sql.jam_fields(JAM_TYPES)} FROM {sql.LINE_JAMS})
SELECT {", ".join(LIFETIME_COLUMNS)}
FROM ({sql.lifetimes("sightings", sql.ATTRIBUTE_LIST, ", ".join(FILE_ORDER))})
"""

STREET_GLOBS_SQL = r"""regexp_full_match(file_path,
    '[^/]*/[^/]*/[^/]*\.json|[^/]*/0[12]/[^/]*|[^/]*/[^/]*/retry/[^/]*|old/[^/]*\.json')"""

LIFETIMES_BY_GLOBS_SQL = f"""
WITH sightings AS (
    SELECT *, {sql.jam_fields(JAM_TYPES)}, (jam -> 'heading')::BIGINT AS heading
    FROM {sql.LINE_JAMS} WHERE {STREET_GLOBS_SQL})
{sql.lifetimes("sightings", "street, heading, level", ", ".join(FILE_ORDER))}
"""
