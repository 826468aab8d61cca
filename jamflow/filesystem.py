"""Path utilities for any Hadoop-compatible file system."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark would and return a fully qualified URI for ``pyarrow.fs``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    scheme, _, rest = (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a Hadoop glob, relative to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Concatenate in the JVM, since fetching paths individually takes three Py4J calls each.
    joined = (
        spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\0")
        if matches
        else ""
    )
    return ["/".join(path.split("/")[-depth:]) for path in joined.split("\0") if path]


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class TempDirectoryManager:
    """Generates and tracks temporary directory paths. Only tracked paths can be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, set()

    def new(self, prefix: str) -> str:
        """Register and return a unique path that starts with ``prefix``."""
        self._paths.add(path := f"{prefix}-{uuid4().hex}")
        return path

    def remove_all(self, keep: Collection[str] = ()) -> None:
        """Delete all tracked directories except those in ``keep``."""
        for path in self._paths.difference(keep):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
