"""Feature extraction for jam lifetimes: eleven numeric features and the label ``duracion``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col
from pyspark.sql.types import DoubleType, StringType, StructType, TimestampNTZType

from jamflow.functions.times import duration_seconds, epoch_seconds
from jamflow.functions.values import all_of, is_finite
from jamflow.schemas import ENDPOINTS, TIME_BOUNDS
from jamflow.sources.csv_files import read_csv_columns

# Network input columns, in order. tiempo_min is encoded as epoch seconds.
FEATURES = (
    "speed",
    "severity",
    "level",
    "length",
    "roadtype",
    "delay",
    "tiempo_min",
    *ENDPOINTS,
)
LABEL = "duracion"
MODEL_COLUMNS = (*FEATURES, LABEL)

_NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TIME_BOUNDS)


def feature_values(start_col: str = "tiempo_min") -> list[Column]:
    """Return the feature columns as doubles, using ``start_col`` as the jam's start time."""
    return [
        (
            col(name).cast("double")
            if name in _NUMERIC_FEATURES
            else epoch_seconds(start_col)
        ).alias(name)
        for name in FEATURES
    ]


def label_value() -> Column:
    """Return the jam duration in seconds, which is 0 for a jam observed only once."""
    return duration_seconds(*TIME_BOUNDS).alias(LABEL)


def has_features(start_col: str = "tiempo_min") -> Column:
    """Check that all features are non-null and finite."""
    return col(start_col).isNotNull() & all_of(
        is_finite(name) for name in _NUMERIC_FEATURES
    )


def has_features_and_label() -> Column:
    """Check that a lifetime has all features and a label."""
    return has_features() & col("tiempo_max").isNotNull()


def build_duration_features(
    lifetimes: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select ``uuid``, the features, the label and any ``extra_cols`` for each valid lifetime."""
    return lifetimes.filter(has_features_and_label()).select(
        "uuid", *feature_values(), label_value(), *extra_cols
    )


def assemble_features(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace the feature columns with a single ``features`` array, keeping the label separate."""
    return df.withColumn("features", array(*feature_cols)).drop(*feature_cols)


def read_lifetimes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the model's required columns by header name from a lifetimes CSV file or directory."""
    schema = StructType().add("uuid", StringType())
    for name in (*_NUMERIC_FEATURES, *TIME_BOUNDS):
        schema.add(name, TimestampNTZType() if name in TIME_BOUNDS else DoubleType())
    return read_csv_columns(spark, path, schema)
