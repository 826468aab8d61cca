"""Feature analysis before and after training: pair plots, correlations and drift."""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    stddev_pop,
)

from jamflow.functions.times import truncate_to_month
from jamflow.ml.features import FEATURES, MODEL_COLUMNS, feature_values, has_features
from jamflow.ml.network import Network
from jamflow.ml.store import get_latest_network
from jamflow.operators import distributions
from jamflow.operators.statistics import (
    MIN_DEVIATION,
    feature_moments,
    pearson_matrix,
    spearman_matrix,
)
from jamflow.plans import sql
from jamflow.plans.features.table import load_examples
from jamflow.sources.tables import load_table, create_small_df


def pairwise_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram of lifetimes for each pair of model columns (features and label)."""
    examples = load_examples(spark, data_dir)
    histograms_df = distributions.pairwise_histogram(
        examples, feature_moments(examples, MODEL_COLUMNS)
    )
    return histograms_df.withColumnRenamed("n", "jams")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a kernel density estimate at 200 points for each feature and the label."""
    examples = load_examples(spark, data_dir)
    return distributions.kernel_density(
        examples, feature_moments(examples, MODEL_COLUMNS)
    )


def compute_correlations(examples: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of variables in a feature table."""
    moments = feature_moments(examples, sorted(MODEL_COLUMNS))
    matrices = pearson_matrix(examples, moments), spearman_matrix(examples, moments)
    rows = [
        (a, b, moments.n, *(None if math.isnan(m[i, j]) else m[i, j] for m in matrices))
        for (i, a), (j, b) in combinations(enumerate(moments.columns), 2)
    ]
    schema = (
        "variable_a string, variable_b string, n long, pearson double, spearman double"
    )
    return create_small_df(examples.sparkSession, rows, schema)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the features correlate with each other and with duration."""
    return compute_correlations(load_examples(spark, data_dir))


def measure_drift(
    lifetimes: DataFrame, network: Network, outlier_z: float = 3.0
) -> DataFrame:
    """Summarize z-scores per month and feature, using the training statistics of ``network``.

    On the training data, the z-scores have mean 0 and standard deviation 1.
    """
    stddevs = np.maximum(np.sqrt(network.variances), MIN_DEVIATION)
    feature_stats = zip(
        feature_values(), network.means.tolist(), stddevs.tolist(), strict=True
    )
    z_scores = array([(value - mean) / stddev for value, mean, stddev in feature_stats])
    return (
        lifetimes.filter(has_features())
        .withColumn("start_month", truncate_to_month("tiempo_min"))
        .select("start_month", posexplode(z_scores).alias("place", "z"))
        .groupBy("start_month", "place")
        .agg(
            get(lit(list(FEATURES)), col("place")).alias("feature"),
            count("*").alias("n"),
            avg("z").alias("mean_z"),
            stddev_pop("z").alias("deviation_z"),
            count_if(F.abs("z") > outlier_z).alias("outliers"),
        )
        .drop("place")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly feature drift relative to the latest network's training statistics."""
    _, network = get_latest_network(load_table(spark, data_dir, "saved_networks"))
    return measure_drift(load_table(spark, data_dir, "stored_lifetimes"), network)


PAIRWISE_HISTOGRAM_SQL = f"""
WITH binned AS (
    SELECT uuid, variable, min(value) OVER v AS low, max(value) OVER v AS high,
           CASE WHEN low = high THEN 0
                ELSE least(floor(20 * (value - low) / (high - low)), 19) END::INT AS bin
    FROM {sql.UNPIVOTED_VALUES} WINDOW v AS (PARTITION BY variable))
SELECT a.variable AS variable_a, b.variable AS variable_b, a.bin AS bin_a, b.bin AS bin_b,
       count(*) AS jams
FROM binned a JOIN binned b ON a.uuid = b.uuid AND a.variable < b.variable
GROUP BY ALL
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, {sql.expand_template(
        "rank() OVER (ORDER BY @) + (count(*) OVER (PARTITION BY @) - 1) / 2 AS @_rank", MODEL_COLUMNS)}
    FROM {sql.LABELED_EXAMPLES})
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
               nullif(corr({a}, {b}), 'NaN') AS pearson,
               nullif(corr({a}_rank, {b}_rank), 'NaN') AS spearman FROM ranked"""
    for a, b in combinations(sorted(MODEL_COLUMNS), 2)
)

FEATURE_DRIFT_SQL = f"""
WITH scales AS (
    SELECT unnest({list(FEATURES)}) AS feature, unnest(means) AS mean, unnest(variances) AS variance
    FROM {sql.LATEST_NETWORK}),
scores AS (
    SELECT date_trunc('month', began)::DATE AS start_month, feature,
           (value - mean) / greatest(sqrt(variance), 1e-7) AS z
    FROM (UNPIVOT {sql.FEATURE_ROWS} ON {", ".join(FEATURES)} INTO NAME feature VALUE value)
    JOIN scales USING (feature))
SELECT start_month, feature, count(*) AS n, avg(z) AS mean_z, stddev_pop(z) AS deviation_z,
       count(*) FILTER (abs(z) > 3) AS outliers
FROM scores GROUP BY ALL
"""
