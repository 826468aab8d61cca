"""Helpers for creating and configuring Spark sessions and running jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The default Arrow batch of 10,000 rows is far too large when each row holds an entire document.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Snapshots are a few kilobytes each; the default of 4 MB would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "jamflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for snapshot archives.

    The master and resource settings are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def alongside(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run independent Spark actions concurrently with a ``with`` block to use idle cores.

    The actions inherit the caller's job group. On exit, wait for all of them and re-raise the first
    failure in argument order, unless the block raised its own exception.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
    for future in futures:
        future.result()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply Spark SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
