"""Scratch storage for intermediate results that must survive executor loss.

All files are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jamflow.filesystem import TempDirectoryManager

_SCOPE: ContextVar[TempDirectoryManager | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scratch_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Downstream steps benefit from column pruning, and the planner sees the table's actual size.
    """
    spark = df.sparkSession
    path = (_SCOPE.get() or TempDirectoryManager(spark)).new(
        f"{_scratch_root(spark).rstrip('/')}/{label}"
    )
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialize` inside the ``with`` block."""
    temp_dirs = TempDirectoryManager(spark)
    token = _SCOPE.set(temp_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        temp_dirs.remove_all()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so its partitions and the row order within them stay fixed."""
    spark = df.sparkSession
    root = _scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="jamflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
