"""Read folders into a DataFrame with one row per file.

A *file table* has ``file_path``, ``modified_at``, ``size_bytes`` and ``file_text``. Every raw-file
job takes one as input, so the same job runs on a live folder or a Parquet archive.

Zero-byte files and names that begin with ``_`` or ``.`` are included, although Spark skips them.
"""

import logging
import posixpath
from collections.abc import Sequence
from itertools import takewhile
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode

from jamflow import filesystem
from jamflow.functions.names import has_wildcard, in_tree, matches_globs
from jamflow.functions.times import to_utc_ntz
from jamflow.schemas import MIN_FILE_BYTES
from jamflow.sources.overlooked import read_spark_ignored_files
from jamflow.sources.tables import MAX_BATCH_BYTES, bounded_stream_reader

log = logging.getLogger(__name__)

_WHOLE_FILE_OPTIONS = {
    "wholetext": "true",
    "recursiveFileLookup": "true",
    # Hadoop's checksumming local file system cannot open file names with a colon, e.g. 08:54:59.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively. Paths start with the folder name, e.g. ``2024/01/...``."""
    return _relative_to_parent(_scan(spark, [folder]), folder)


def stream_folder(
    spark: SparkSession, folder: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a folder like :func:`scan_folder`, in micro-batches of up to about ``max_bytes``.

    Streams cannot read files that Spark ignores. Logs a warning for those that already exist.
    """
    if (ignored_files := read_spark_ignored_files(spark, [folder])) is not None:
        for (path,) in (
            skip_small_files(ignored_files).select("file_path").toLocalIterator()
        ):
            log.warning(
                "A stream does not read %s; rename it, or load it as a backlog", path
            )
    text_df = (
        bounded_stream_reader(spark, max_bytes)
        .options(**_WHOLE_FILE_OPTIONS)
        .load(folder, "text")
    )
    return _relative_to_parent(_to_file_table(text_df), folder)


def scan_year_folder(spark: SparkSession, year_folder: str) -> DataFrame:
    """Read the ``.json`` files directly inside the month folders of ``year_folder``."""
    return scan_folder(spark, year_folder).filter(in_tree("file_path"))


def scan_globs(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read the files matching any glob pattern, with absolute paths and no duplicates.

    Hadoop globbing fails on names with a colon and on patterns with no matches, so this lists the
    folder before each pattern's first wildcard and filters the listing instead.
    """
    roots, globs = {}, []
    for pattern in patterns:
        root, glob_suffix = _split_at_wildcard(pattern)
        if filesystem.exists(spark, root):
            absolute_root = PurePosixPath(filesystem.get_absolute_path(spark, root))
            roots[absolute_root] = root
            globs.append(str(absolute_root / glob_suffix))
    if not roots:
        raise _no_match_error(patterns)
    top_level_roots = [
        root for path, root in roots.items() if roots.keys().isdisjoint(path.parents)
    ]
    return select_by_globs(_scan(spark, top_level_roots), globs)


def select_by_globs(files: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Filter a file table to paths matching any glob pattern. Raises if nothing matches."""
    matching_files = files.filter(matches_globs("file_path", patterns))
    if matching_files.isEmpty():
        raise _no_match_error(patterns)
    return matching_files


def skip_small_files(files: DataFrame, min_bytes: int = MIN_FILE_BYTES) -> DataFrame:
    """Filter out files smaller than ``min_bytes``. In a folder scan they are never opened."""
    return files.filter(col("size_bytes") >= min_bytes)


def _scan(spark: SparkSession, roots: list[str]) -> DataFrame:
    files = _to_file_table(
        spark.read.options(**_WHOLE_FILE_OPTIONS).load(roots, "text")
    )
    ignored_files = read_spark_ignored_files(spark, roots)
    return files if ignored_files is None else files.unionByName(ignored_files)


def _to_file_table(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _decode_file_path("_metadata.file_path"),
        to_utc_ntz("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_size").alias("size_bytes"),
        col("value").alias("file_text"),
    )


def _decode_file_path(uri_col: str) -> Column:
    encoded_path = regexp_replace(uri_col, r"\A[^:/]+:(//[^/]*)?", "")
    # url_decode treats "+" as a space (form encoding), but in a path it is a literal character.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file_path")


def _relative_to_parent(files: DataFrame, folder: str) -> DataFrame:
    parent = posixpath.dirname(filesystem.get_absolute_path(files.sparkSession, folder))
    start = len(posixpath.join(parent, "")) + 1
    return files.withColumn("file_path", substr("file_path", lit(start)))


def _split_at_wildcard(pattern: str) -> tuple[str, str]:
    parts = pattern.split("/")
    literal_parts = list(takewhile(lambda part: not has_wildcard(part), parts))
    root = "/".join(literal_parts) or ("/" if literal_parts else ".")
    return root, "/".join(parts[len(literal_parts) :])


def _no_match_error(patterns: Sequence[str]) -> FileNotFoundError:
    return FileNotFoundError(f"No file matches any of: {', '.join(patterns)}")
