"""Read the files that Spark's built-in file source ignores.

Spark skips zero-byte files and paths with a component starting with ``_`` or ``.``. The search for
these files is distributed across tasks by subfolder, so no file listing passes through the driver.
"""

import logging
import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from jamflow import filesystem
from jamflow.scratch import materialize
from jamflow.shipping import register_module_by_value
from jamflow.sources.tables import create_small_df

register_module_by_value(__name__)

log = logging.getLogger(__name__)

_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_(?!metadata|common_metadata|[^/]*=))")

# Spark and Hadoop metadata and temporary files, which should still be skipped.
_METADATA_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|\.[^/]*\.crc)\Z|/(_temporary|_spark_metadata)/"
)

_LOCATION_SCHEMA = "uri string, root string, below string"
_FILE_TABLE_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, size_bytes long, file_text binary"
)


def read_spark_ignored_files(
    spark: SparkSession, roots: Sequence[str]
) -> DataFrame | None:
    """Return a file table of the ignored files at or under ``roots``, or None if there are none.

    Paths are absolute. If PyArrow does not support the file system, logs a warning and returns None.
    """
    places = [
        (filesystem.to_arrow_uri(spark, r), filesystem.get_absolute_path(spark, r), "")
        for r in roots
    ]
    try:
        for uri, _, _ in places:
            fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError) as error:
        log.warning(
            "Empty files and names that begin with _ or . are not seen: %s", error
        )
        return None
    top_level_entries = create_small_df(spark, places, _LOCATION_SCHEMA).mapInArrow(
        _list_top_level, _LOCATION_SCHEMA
    )
    files = top_level_entries.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(_read_ignored_batches, _FILE_TABLE_SCHEMA)
    files = materialize(
        files.withColumn("file_text", files.file_text.cast("string")), "overlooked"
    )
    return None if files.isEmpty() else files


def _list_top_level(roots: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for location, _, entry in _iter_entries(roots, recursive=False):
        if not entry.is_file or _is_ignored_by_spark(entry, location["below"]):
            yield pa.RecordBatch.from_pylist([location])


def _read_ignored_batches(places: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for location, arrow_fs, entry in _iter_entries(places, recursive=True):
        if entry.is_file and _is_ignored_by_spark(entry, location["below"]):
            with arrow_fs.open_input_stream(entry.path, compression=None) as file:
                yield pa.record_batch(
                    {
                        "file_path": [location["root"] + location["below"]],
                        "modified_at": pa.array([entry.mtime], pa.timestamp("us")),
                        "size_bytes": [entry.size],
                        "file_text": [file.read()],
                    }
                )


def _iter_entries(places: Iterator[pa.RecordBatch], recursive: bool) -> Iterator[tuple]:
    """Yield (location, file system, file info) for every entry at or under each input location."""
    for location in (row for batch in places for row in batch.to_pylist()):
        arrow_fs, base_path = fs.FileSystem.from_uri(location["uri"])
        entries = [arrow_fs.get_file_info(base_path + location["below"])]
        if entries[0].type == fs.FileType.Directory:
            entries = _walk(arrow_fs, entries[0].path, recursive)
        for entry in entries:
            yield location | {
                "below": entry.path.removeprefix(base_path)
            }, arrow_fs, entry


def _walk(
    arrow_fs: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    for entry in _list_directory(arrow_fs, folder):
        yield entry
        if recursive and entry.type == fs.FileType.Directory:
            yield from _walk(arrow_fs, entry.path, recursive)


def _list_directory(arrow_fs: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct children. PyArrow lists eagerly, so local folders use ``scandir``."""
    if not isinstance(arrow_fs, fs.LocalFileSystem):
        yield from arrow_fs.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as dir_entries:
        entries = (arrow_fs.get_file_info(dir_entry.path) for dir_entry in dir_entries)
        yield from (entry for entry in entries if entry.type != fs.FileType.NotFound)


def _is_ignored_by_spark(file_info: fs.FileInfo, relative_path: str) -> bool:
    path = relative_path or f"/{file_info.base_name}"
    return bool(
        file_info.size == 0 or _HIDDEN_PATH_PATTERN.search(path)
    ) and not _METADATA_PATH_PATTERN.search(path)
