"""Standalone steps for feature preparation, model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamflow.ml.estimator import NetworkModel, fit_mlp_regressor, history_to_dataframe
from jamflow.ml.features import FEATURES, LABEL, MODEL_COLUMNS, assemble_features
from jamflow.ml.scoring import PREDICTION_COLUMN, mean_absolute_error
from jamflow.ml.store import networks_to_dataframe, get_latest_network
from jamflow.ml.training import TrainingConfig, Trial, train
from jamflow.operators import encoding, sampling
from jamflow.operators.statistics import feature_moments, standardize
from jamflow.plans import sql
from jamflow.plans.features.table import load_examples
from jamflow.sources.tables import load_table

FINE_TUNING_RECIPE = TrainingConfig(epochs=10)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each valid lifetime's features into an array, keeping the label separate."""
    return assemble_features(load_examples(spark, data_dir))


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 80% of the feature table with seed 0."""
    return sampling.sample_exact(load_examples(spark, data_dir))


def held_out_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that are not in :func:`training_sample`."""
    examples = load_examples(spark, data_dir)
    return sampling.holdout_complement(examples, sampling.sample_exact(examples))


def fit_and_validation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of :func:`training_sample` to the fit (80%) or validation (20%) split."""
    return sampling.validation_split(training_sample(spark, data_dir)).rows.select(
        "uuid", "split"
    )


def standardized_held_out_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the holdout rows with the training set's moments, as the network does."""
    split = sampling.split_exact(load_examples(spark, data_dir))
    moments = feature_moments(split.only(sampling.FIT, sampling.VALIDATION), FEATURES)
    return standardize(split.only(sampling.TEST).drop("split"), moments)


def trained_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new duration network and return it as a row in the ``saved_networks`` schema."""
    model = fit_mlp_regressor(sampling.split_exact(load_examples(spark, data_dir)))
    return networks_to_dataframe(spark, {1: model.network()})


def fine_tuning_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest saved network for ten epochs and return the loss history.

    Shows whether further training would help.
    """
    _, network = get_latest_network(load_table(spark, data_dir, "saved_networks"))
    split = sampling.validation_split(load_examples(spark, data_dir))
    examples = split.rows.withColumn("fold", col("split") == sampling.VALIDATION)
    trial = Trial(FINE_TUNING_RECIPE, network)
    train(examples, [*MODEL_COLUMNS, "fold"], split.n_fit + split.n_validation, [trial])
    return history_to_dataframe(spark, trial.history)


def predicted_and_true_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the latest saved network's prediction for each valid lifetime."""
    _, network = get_latest_network(load_table(spark, data_dir, "saved_networks"))
    scored_df = NetworkModel.of(network).transform(
        load_examples(spark, data_dir, "city")
    )
    return scored_df.select("uuid", "city", LABEL, PREDICTION_COLUMN)


def errors_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest saved network's mean absolute error per city."""
    return mean_absolute_error(predicted_and_true_durations(spark, data_dir), "city")


def distinct_end_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored lifetimes per end node."""
    return encoding.value_counts(
        load_table(spark, data_dir, "stored_lifetimes"), "endnode"
    )


def sightings_with_street_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each sighting's street as an integer."""
    streets = load_table(spark, data_dir, "jam_sightings").select(
        "snapshot_id", "pos", "street"
    )
    return encoding.join_code_tables(
        streets, {"street": encoding.build_code_table(streets, "street")}
    )


def sightings_with_city_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sighting's one-hot index among the stored jams' cities; null if unseen."""
    vocabulary = encoding.build_slot_table(
        load_table(spark, data_dir, "stored_lifetimes"), ["city"]
    )
    cities = load_table(spark, data_dir, "jam_sightings").select(
        "snapshot_id", "pos", "city"
    )
    return encoding.one_hot(cities, vocabulary, ["city"])


FEATURE_VECTORS_SQL = f"""
SELECT uuid, duracion, [{", ".join(FEATURES)}] AS features FROM {sql.LABELED_EXAMPLES}
"""

PREDICTED_AND_TRUE_DURATIONS_SQL = f"""
SELECT uuid, city, duracion, predicted_seconds
FROM ({sql.score_rows(sql.FEATURE_ROWS, sql.LATEST_NETWORK)}) WHERE duracion IS NOT NULL
"""

ERRORS_BY_CITY_SQL = f"""
SELECT city, count(*) AS n, avg(abs(predicted_seconds - duracion)) AS mae,
       avg(predicted_seconds - duracion) AS mean_error
FROM ({PREDICTED_AND_TRUE_DURATIONS_SQL}) GROUP BY city
"""

DISTINCT_END_NODES_SQL = (
    "SELECT endnode, count(*) AS n FROM stored_lifetimes GROUP BY endnode"
)

SIGHTINGS_WITH_STREET_CODES_SQL = """
SELECT snapshot_id, pos, street, dense_rank() OVER (ORDER BY street NULLS LAST) - 1 AS streetnum
FROM jam_sightings
"""

SIGHTINGS_WITH_CITY_SLOTS_SQL = """
SELECT snapshot_id, pos, city, city_slot FROM jam_sightings LEFT JOIN (
    SELECT city, row_number() OVER (ORDER BY city) - 1 AS city_slot
    FROM stored_lifetimes WHERE city IS NOT NULL GROUP BY city) USING (city)
"""
