"""Score lifetimes with saved networks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    explode_outer,
    lit,
    map_from_arrays,
)

from jamflow.ml.features import (
    FEATURES,
    LABEL,
    feature_values,
    has_features_and_label,
    label_value,
)
from jamflow.ml.network import Network
from jamflow.ml.scoring import (
    PREDICTION_COLUMN,
    mean_absolute_error,
    prediction_expr,
    predictions,
)
from jamflow.ml.store import iter_network_batches, get_latest_network
from jamflow.operators.columns import union_by_name
from jamflow.plans import sql
from jamflow.plans.features.table import load_examples
from jamflow.scratch import materialize, new_scratch_path
from jamflow.sinks.folders import write_parquet
from jamflow.sources.tables import load_table


def run_scoring(lifetimes: DataFrame, saved: DataFrame, output: str) -> DataFrame:
    """Write the latest network's prediction for each lifetime, or null if a feature is missing."""
    model_id, network = get_latest_network(saved)
    scored = lifetimes.select(
        "uuid",
        lit(model_id).cast("long").alias("model_id"),
        prediction_expr(network, feature_values()).alias(PREDICTION_COLUMN),
        label_value(),
    )
    return write_parquet(scored, output)


def score_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every stored jam's duration with the latest saved network."""
    lifetimes = load_table(spark, data_dir, "stored_lifetimes")
    saved_networks = load_table(spark, data_dir, "saved_networks")
    return run_scoring(
        lifetimes, saved_networks, new_scratch_path(spark, "predictions")
    )


def compare_networks(
    lifetimes: DataFrame, networks: Mapping[int, Network]
) -> DataFrame:
    """Compute each network's errors on valid lifetimes, by ``level`` and overall, in one scan."""
    prediction_array = predictions(list(networks.values()), feature_values())
    prediction_map = map_from_arrays(lit(list(networks)), prediction_array).cast(
        "map<long,double>"
    )
    scored = (
        lifetimes.filter(has_features_and_label())
        .select(
            "level",
            label_value(),
            explode_outer(prediction_map).alias("model_id", PREDICTION_COLUMN),
        )
        .filter(col("model_id").isNotNull())
        .selectExpr(
            "model_id",
            LABEL,
            PREDICTION_COLUMN,
            "stack(2, 'level', level, 'all', NULL) AS (scope, level)",
        )
    )
    return mean_absolute_error(scored, "model_id", "scope", "level")


def evaluate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all saved networks by mean absolute error, overall and per congestion level."""
    lifetimes = load_table(spark, data_dir, "stored_lifetimes")
    batches = iter_network_batches(load_table(spark, data_dir, "saved_networks"))
    return union_by_name(
        *(
            materialize(compare_networks(lifetimes, batch), "errors")
            for batch in batches
        )
    )


def compute_feature_importance(examples: DataFrame, network: Network) -> DataFrame:
    """Compute the ``mae`` with each feature ablated and its ``increase``, in one scan."""

    def mae_expr(model: Network) -> Column:
        return avg(F.abs(prediction_expr(model) - col(LABEL)))

    ablated_maes = array(
        [mae_expr(network.blind_to(index)) for index in range(len(FEATURES))]
    )
    mae_by_feature = map_from_arrays(lit(list(FEATURES)), ablated_maes).alias(
        "by_feature"
    )
    return (
        examples.agg(mae_by_feature, mae_expr(network).alias("with_all"))
        .select(explode("by_feature").alias("feature", "mae"), "with_all")
        .selectExpr("feature", "mae", "mae - with_all AS increase")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest network's feature importance to show the impact of missing feed values."""
    _, network = get_latest_network(load_table(spark, data_dir, "saved_networks"))
    return compute_feature_importance(load_examples(spark, data_dir), network)


SCORE_LIFETIMES_SQL = f"""
SELECT uuid, (SELECT max(model_id) FROM saved_networks) AS model_id, predicted_seconds,
       {sql.DURATION} AS duracion
FROM stored_lifetimes LEFT JOIN (
    SELECT uuid, predicted_seconds
    FROM ({sql.score_rows(sql.FEATURE_ROWS, sql.LATEST_NETWORK)})) USING (uuid)
"""

EVALUATE_NETWORKS_SQL = f"""
SELECT model_id, CASE WHEN level IS NULL THEN 'all' ELSE 'level' END AS scope,
       level::BIGINT AS level, count(*) AS n, avg(abs(predicted_seconds - duracion)) AS mae,
       avg(predicted_seconds - duracion) AS mean_error
FROM ({sql.score_rows(sql.LABELED_EXAMPLES, "saved_networks")})
GROUP BY GROUPING SETS ((model_id, level), (model_id))
"""

# Copy 0 is the baseline network. In copy i, an infinite variance fixes feature i at its mean.
_ABLATED_NETWORKS_SQL = f"""(
    SELECT i AS model_id, means, layers,
           list_transform(variances, lambda v, j: if(j = i, 'inf'::DOUBLE, v)) AS variances
    FROM (SELECT *, unnest(range({len(FEATURES) + 1})) AS i FROM {sql.LATEST_NETWORK}))"""

FEATURE_IMPORTANCE_SQL = f"""
WITH errors AS MATERIALIZED (
    SELECT model_id, avg(abs(predicted_seconds - duracion)) AS mae
    FROM ({sql.score_rows(sql.LABELED_EXAMPLES, _ABLATED_NETWORKS_SQL)}) GROUP BY model_id)
SELECT feature, mae, mae - (SELECT mae FROM errors WHERE model_id = 0) AS increase
FROM unnest({list(FEATURES)}) WITH ORDINALITY t(feature, model_id) LEFT JOIN errors USING (model_id)
"""
