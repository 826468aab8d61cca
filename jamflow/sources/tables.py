"""Read Parquet tables from a data folder. Table ``name`` is the file or folder ``name.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Default input size limit for a streaming micro-batch.
MAX_BATCH_BYTES = 1_500_000_000


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``archive_files`` as a file table."""
    return with_file_size(load_table(spark, data_dir, "archive_files"))


def with_file_size(files: DataFrame) -> DataFrame:
    """Add ``size_bytes`` so archived files match the file table schema."""
    return files.withColumn("size_bytes", octet_length("file_text").cast("long"))


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan only if it would otherwise leave at least half the cores idle.

    Archived text compresses more than 10x in Parquet, so a small split can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the existing and newly arriving files of table ``name``."""
    schema = load_table(spark, data_dir, name).schema
    # File streams need a folder or a glob; the braces form a glob that also matches a single file.
    return (
        bounded_stream_reader(spark, max_bytes)
        .schema(schema)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def bounded_stream_reader(spark: SparkSession, max_bytes: int) -> DataStreamReader:
    """Return a file stream reader that limits batch size and accepts late files of any age."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as a training history."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
