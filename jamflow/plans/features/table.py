"""Build, split and standardize the feature table."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from jamflow.ml import features
from jamflow.ml.features import FEATURES, label_value
from jamflow.operators import statistics
from jamflow.operators.ordering import take_rows
from jamflow.operators.sampling import split_exact
from jamflow.operators.statistics import Moments, standardize
from jamflow.plans import sql
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import write_parquet
from jamflow.sources.tables import load_table, create_small_df

log = logging.getLogger(__name__)

TRIAL_ROWS = 2_000

_MOMENTS_SCHEMA = (
    "place int, feature string, n long,"
    " minimum double, maximum double, mean double, variance double"
)


def load_examples(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Build the feature table from the stored lifetimes, including any ``extra_columns``."""
    return features.build_duration_features(
        load_table(spark, data_dir, "stored_lifetimes"), *extra_columns
    )


def save_features(lifetimes: DataFrame, output: str) -> DataFrame:
    """Write the feature table and log how many lifetimes were dropped as incomplete."""
    features_df = write_parquet(features.build_duration_features(lifetimes), output)
    dropped_count = lifetimes.count() - features_df.count()
    log.info("Left out %d lifetimes that lack a feature or a time", dropped_count)
    return features_df


def duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model features for the stored lifetimes, with duration as the label."""
    lifetimes = load_table(spark, data_dir, "stored_lifetimes")
    return save_features(lifetimes, new_scratch_path(spark, "features"))


def save_split(
    examples: DataFrame,
    output: str,
    seed: int = 0,
    train_fraction: float = 0.8,
    validation_fraction: float = 0.2,
) -> DataFrame:
    """Write a feature table partitioned by ``split``: ``fit``, ``validation`` and ``test``."""
    split = split_exact(examples, "uuid", train_fraction, validation_fraction, seed)
    return write_parquet(split.rows, output, partition_by="split")


def split_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the valid lifetimes to three reproducible random splits of exact sizes."""
    split_df = save_split(
        load_examples(spark, data_dir), new_scratch_path(spark, "split")
    )
    return split_df.select("uuid", "split")


def get_earliest_lifetimes(lifetimes: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` lifetimes with the earliest start times."""
    return take_rows(lifetimes, n, [asc_nulls_last("tiempo_min"), "uuid"])


def first_lifetimes(
    spark: SparkSession, data_dir: str, n: int = TRIAL_ROWS
) -> DataFrame:
    """Return the earliest lifetimes with their label, as a subset for trial runs and previews."""
    earliest = get_earliest_lifetimes(
        load_table(spark, data_dir, "stored_lifetimes"), n
    )
    # The window is unpartitioned, but it only processes the n selected rows.
    row_number = F.row_number().over(
        Window.orderBy(asc_nulls_last("tiempo_min"), "uuid")
    )
    row_index = (row_number - 1).cast("long").alias("row_index")
    return earliest.select(
        row_index, "uuid", "city", "level", "tiempo_min", label_value()
    )


def save_moments(spark: SparkSession, moments: Moments, output: str) -> DataFrame:
    """Write moments as a table with one row per feature."""
    stats = (moments.minima, moments.maxima, moments.means, moments.variances)
    rows = [
        (
            index,
            name,
            moments.n,
            *(stat[index] if moments.n else None for stat in stats),
        )
        for index, name in enumerate(moments.columns)
    ]
    return write_parquet(create_small_df(spark, rows, _MOMENTS_SCHEMA), output)


def load_moments(spark: SparkSession, path: str) -> Moments:
    """Load the output of :func:`save_moments` to standardize new rows with training statistics."""
    _, names, counts, *stats = zip(
        *sorted(spark.read.parquet(path).collect()), strict=True
    )
    return Moments.from_row(names, (counts[0], *stats))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save each feature's mean and population variance."""
    moments = statistics.feature_moments(load_examples(spark, data_dir), FEATURES)
    moments_df = save_moments(spark, moments, new_scratch_path(spark, "moments"))
    return moments_df.select("feature", "n", "mean", "variance")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to zero mean and unit variance. The label stays in seconds."""
    examples = load_examples(spark, data_dir)
    return standardize(examples, statistics.feature_moments(examples, FEATURES))


DURATION_FEATURES_SQL = f"SELECT * FROM {sql.LABELED_EXAMPLES}"

FIRST_LIFETIMES_SQL = f"""
SELECT row_number() OVER (ORDER BY tiempo_min NULLS LAST, uuid) - 1 AS row_index,
       uuid, city, level, tiempo_min, {sql.DURATION} AS duracion
FROM stored_lifetimes QUALIFY row_index < {TRIAL_ROWS}
"""

FEATURE_MOMENTS_SQL = f"""
SELECT feature, count(value) AS n, avg(value) AS mean, var_pop(value) AS variance
FROM unnest({list(FEATURES)}) t(feature) LEFT JOIN {sql.UNPIVOTED_VALUES} ON variable = feature
GROUP BY feature
"""

_Z_SCORE_SQL = """CASE WHEN min(@) OVER () = max(@) OVER () THEN 0
    ELSE (@ - avg(@) OVER ()) / greatest(stddev_pop(@) OVER (), 1e-7) END AS @"""

STANDARDIZE_FEATURES_SQL = f"""
SELECT uuid, {sql.expand_template(_Z_SCORE_SQL, FEATURES)}, duracion FROM {sql.LABELED_EXAMPLES}
"""
