"""Output folders of CSV, JSON or Parquet part files. A rerun overwrites the previous output."""

import re
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, get_json_object, lit
from pyspark.sql.types import DateType, StructField, StructType

from jamflow import filesystem
from jamflow.functions.times import parse_token_date
from jamflow.operators.columns import select_columns
from jamflow.operators.nesting import as_text_schema, nested_to_json, json_to_nested
from jamflow.sources.csv_files import CSV_DIALECT, read_written_csv

# Partition snapshot output by day. Partitioning by snapshot would create millions of small files.
DAY_PARTITION_COLUMN = "capture_day"

# Restarts depend on the _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_CSV_OPTIONS = {**CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Top-level entries that a complete or partial Spark write leaves in an output folder.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"\.?(_SUCCESS|_temporary|__magic|part-\d{5}).*|\w+=.*"
)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a ``_SUCCESS`` marker."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def reserve_output_folder(spark: SparkSession, folder: str, *settings: object) -> None:
    """Reserve a folder for job runs whose input and ``settings`` have the same ``repr``.

    Call this before resuming from saved state. Raises ValueError if the existing state was
    written with different settings.
    """
    settings_marker = f"_settings-{sha256(repr(settings).encode()).hexdigest()[:32]}"
    if set(filesystem.matching(spark, folder, "_settings-*")) - {settings_marker}:
        raise ValueError(
            f"{folder} was made from other input or settings; use a new folder"
        )
    filesystem.create_directory(spark, f"{folder}/{settings_marker}")


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table, optionally partitioned by ``partition_by``, and read it back."""
    _safe_overwrite_writer(df, path).parquet(path, partitionBy=partition_by)
    return select_columns(
        df.sparkSession.read.schema(df.schema).parquet(path), df.columns
    )


def write_csv(
    df: DataFrame, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite a CSV table with ``columns`` in the given order, and read it back.

    Nested values are serialized as JSON strings.
    """
    selected_df = df if columns is None else select_columns(df, columns)
    serialized_df = nested_to_json(selected_df)
    _safe_overwrite_writer(serialized_df, path).options(**_CSV_OPTIONS).csv(path)
    return json_to_nested(
        read_written_csv(df.sparkSession, path, serialized_df.schema),
        selected_df.schema,
    )


def write_indexed_csv(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Call :func:`write_csv` with ``row_index`` first, so index gaps identify dropped rows."""
    return write_csv(df, path, ["row_index", *columns])


def append_csv(df: DataFrame, path: str) -> None:
    """Append to a CSV table, creating it if needed. Column names and order must match."""
    spark = df.sparkSession
    if is_write_complete(spark, path):
        header = spark.read.options(**CSV_DIALECT).csv(path).columns
        if header != df.columns:
            raise ValueError(
                f"Cannot append {df.columns} to {path}, which has {header}"
            )
    nested_to_json(df).write.mode("append").options(
        **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS
    ).csv(path)


def write_snapshot_csv(
    sightings: DataFrame,
    path: str,
    snapshot_col: str = "snapshot_id",
    position_col: str = "pos",
    columns: Sequence[str] | None = None,
    regroup: bool = True,
) -> None:
    """Overwrite a CSV table partitioned by the date in each ``time`` token.

    Rows with the same ``snapshot_col`` are written contiguously to one file, ordered by
    ``position_col``. Pass ``regroup=False`` to skip the shuffle when the rows were just exploded
    from snapshots already partitioned by time or day.
    """
    if regroup:
        sightings = sightings.repartitionByRange("time", snapshot_col)
    dated_df = sightings.withColumn(DAY_PARTITION_COLUMN, parse_token_date("time"))
    sorted_df = dated_df.sortWithinPartitions(
        DAY_PARTITION_COLUMN, "time", snapshot_col, position_col
    )
    serialized_df = nested_to_json(
        select_columns(
            sorted_df, [*(columns or sightings.columns), DAY_PARTITION_COLUMN]
        )
    )
    _safe_overwrite_writer(serialized_df, path).partitionBy(
        DAY_PARTITION_COLUMN
    ).options(**_CSV_OPTIONS).csv(path)


def read_snapshot_csv(
    spark: SparkSession, path: str, schema: StructType, time: str | None = None
) -> DataFrame:
    """Read :func:`write_snapshot_csv` output. Filtering by ``time`` scans only one partition."""
    storage_schema = as_text_schema(schema).add(
        StructField(DAY_PARTITION_COLUMN, DateType())
    )
    df = read_written_csv(spark, path, storage_schema, empty_is_null=True)
    if time is not None:
        df = df.filter(
            _day_partition_filter(time) & col("time").eqNullSafe(time or None)
        )
    return json_to_nested(df, schema)


def write_clean_json(snapshots: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``snapshot_json`` as JSON Lines, partitioned by ``fecha`` date."""
    lines = snapshots.select(
        "snapshot_json", parse_token_date("fecha").alias(DAY_PARTITION_COLUMN)
    )
    _safe_overwrite_writer(
        lines.hint("rebalance", DAY_PARTITION_COLUMN), path
    ).partitionBy(DAY_PARTITION_COLUMN).text(path)


def read_clean_json(
    spark: SparkSession, path: str, fecha: str | None = None
) -> DataFrame:
    """Read :func:`write_clean_json` output. Filtering by ``fecha`` scans only one partition."""
    lines = spark.read.schema(
        f"snapshot_json string, {DAY_PARTITION_COLUMN} date"
    ).text(path)
    snapshots = lines.withColumn("fecha", get_json_object("snapshot_json", "$.fecha"))
    if fecha is not None:
        snapshots = snapshots.filter(
            _day_partition_filter(fecha) & (col("fecha") == fecha)
        )
    return snapshots.select("fecha", "snapshot_json")


def _day_partition_filter(token: str) -> Column:
    return col(DAY_PARTITION_COLUMN).eqNullSafe(parse_token_date(lit(token)))


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises if ``path`` contains anything but Spark output."""
    for name in filesystem.matching(df.sparkSession, path, "*"):
        if not _OUTPUT_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(f"{path} holds {name}, which is not earlier output")
    return df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
