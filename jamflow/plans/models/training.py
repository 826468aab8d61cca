"""Training and holdout evaluation of the duration network."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jamflow.ml.baselines import median_baseline_loss
from jamflow.ml.descent import run_gradient_descent
from jamflow.ml.estimator import NetworkModel, fit_mlp_regressor, history_to_dataframe
from jamflow.ml.features import LABEL, read_lifetimes_csv
from jamflow.ml.places import PLACE_COLUMNS, PlaceModel, fit_place_model
from jamflow.ml.scoring import PREDICTION_COLUMN, mean_absolute_error
from jamflow.ml.store import load_network, get_latest_network, save_network
from jamflow.ml.training import TrainingConfig
from jamflow.operators.sampling import TEST, Split, split_exact
from jamflow.plans.features.table import (
    get_earliest_lifetimes,
    load_examples,
    save_features,
)
from jamflow.scratch import new_scratch_path
from jamflow.sinks.folders import write_csv, write_parquet
from jamflow.sinks.versioned import VersionedTable
from jamflow.sources.tables import load_table, create_small_df

log = logging.getLogger(__name__)

# The network overfits on rare one-hot locations, so keep the epoch with the best validation loss.
LOCATION_TRAINING_CONFIG = TrainingConfig(keep_best=True)


def train_from_csv(
    spark: SparkSession,
    lifetimes_csv: str,
    output_dir: str,
    seed: int = 0,
    limit: int | None = None,
    epochs: int = TrainingConfig.epochs,
) -> DataFrame:
    """Call :func:`run_training` on a lifetimes CSV, or its earliest ``limit`` rows for a trial run.

    Also writes the test rows with their features, label and prediction to ``output_dir/held_out``.
    """
    lifetimes = read_lifetimes_csv(spark, lifetimes_csv)
    if limit is not None:
        lifetimes = get_earliest_lifetimes(lifetimes, limit)
    history = run_training(
        lifetimes, output_dir, TrainingConfig(epochs=epochs, seed=seed)
    )
    test_df = split_exact(spark.read.parquet(f"{output_dir}/features"), seed=seed).only(
        TEST
    )
    model = NetworkModel.of(load_network(spark, f"{output_dir}/network"))
    write_csv(model.transform(test_df.drop("split")), f"{output_dir}/held_out")
    return history


def run_training(
    lifetimes: DataFrame, output_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on valid lifetimes and return the history with the median baseline's validation loss.

    Writes ``features``, ``network`` and ``history`` under ``output_dir``.
    """
    spark = lifetimes.sparkSession
    split = split_exact(
        save_features(lifetimes, f"{output_dir}/features"), seed=config.seed
    )
    model = fit_mlp_regressor(split, config)
    save_network(spark, model.network(), f"{output_dir}/network")
    history = history_to_dataframe(spark, model.history()).withColumns(
        {
            "baseline_loss": lit(median_baseline_loss(split)).cast("double"),
            "n_fit": lit(split.n_fit).cast("long"),
            "n_validation": lit(split.n_validation).cast("long"),
            "n_test": lit(split.n_test).cast("long"),
        }
    )
    return write_csv(history, f"{output_dir}/history")


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration network on the stored lifetimes and report its training history."""
    lifetimes = load_table(spark, data_dir, "stored_lifetimes")
    return run_training(lifetimes, new_scratch_path(spark, "model"))


def run_holdout(
    examples: DataFrame, output_dir: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on a feature table, save ``output_dir/network``, then reload it and score all rows."""
    spark = examples.sparkSession
    network_path = f"{output_dir}/network"
    split = split_exact(examples, seed=config.seed)
    if split.is_empty():
        return save_empty_predictions(split, output_dir)
    save_network(spark, fit_mlp_regressor(split, config).network(), network_path)
    reloaded_model = NetworkModel.of(load_network(spark, network_path))
    return save_predictions(reloaded_model.transform(split.rows), output_dir)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration network and score every valid jam, including the holdout set."""
    return run_holdout(
        load_examples(spark, data_dir), new_scratch_path(spark, "holdout")
    )


def run_holdout_with_locations(
    examples: DataFrame,
    output_dir: str,
    config: TrainingConfig = LOCATION_TRAINING_CONFIG,
) -> DataFrame:
    """Train and score like :func:`run_holdout`, adding one-hot encoded end node and city features.

    The encoding is saved to ``output_dir/places``.
    """
    split = split_exact(examples, seed=config.seed)
    if split.is_empty():
        return save_empty_predictions(split, output_dir)
    fit_place_model(split, config).save(output_dir)
    model = PlaceModel.load(examples.sparkSession, output_dir)
    return save_predictions(model.transform(split.rows), output_dir)


def duration_model_with_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the duration network with city and end node as extra features, and score every jam."""
    examples = load_examples(spark, data_dir, *PLACE_COLUMNS)
    return run_holdout_with_locations(examples, new_scratch_path(spark, "places"))


def save_predictions(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``output/predictions`` and, to ``output/errors``, each split's mean absolute error."""
    predictions = scored_df.select("uuid", "split", LABEL, PREDICTION_COLUMN)
    saved_predictions = write_parquet(predictions, f"{output_dir}/predictions")
    report_errors(saved_predictions, f"{output_dir}/errors")
    return saved_predictions


def report_errors(scored_df: DataFrame, path: str, label_col: str = LABEL) -> None:
    """Write and log the mean absolute error of each split."""
    labeled_df = scored_df.dropna(subset=[label_col, PREDICTION_COLUMN])
    metrics = sorted(
        mean_absolute_error(labeled_df, "split", label=label_col).collect()
    )
    schema = "split string, n long, mae double, mean_error double"
    write_csv(create_small_df(scored_df.sparkSession, metrics, schema), path)
    for row in metrics:
        log.info(
            "%s: mean absolute error %.1f s over %d rows",
            row["split"],
            row["mae"],
            row["n"],
        )


def save_empty_predictions(split: Split, output_dir: str) -> DataFrame:
    """Log a warning and write empty predictions when there are no valid lifetimes to train on."""
    log.warning("No lifetime is usable, so nothing was trained")
    return save_predictions(
        split.rows.withColumn(PREDICTION_COLUMN, lit(None).cast("double")), output_dir
    )


def resume_latest_network(
    examples: DataFrame, saved: DataFrame, output_dir: str, steps: int = 20
) -> DataFrame:
    """Run full-batch gradient descent on the latest saved network and return the loss per step.

    Saves the result to ``output_dir/network`` with the next model ID. Rerunning an interrupted job
    with the same ``output_dir`` resumes from the last checkpointed weights and optimizer state.
    """
    spark = examples.sparkSession
    model_id, network = get_latest_network(saved)
    result = run_gradient_descent(
        examples, network, VersionedTable(spark, f"{output_dir}/progress"), steps
    )
    save_network(spark, result.network, f"{output_dir}/network", model_id + 1)
    losses = [(step, result.n, loss) for step, loss in enumerate(result.losses)]
    return create_small_df(spark, losses, "step int, n long, loss double")


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the latest saved network on all stored lifetimes, reproducibly."""
    saved_networks = load_table(spark, data_dir, "saved_networks")
    return resume_latest_network(
        load_examples(spark, data_dir),
        saved_networks,
        new_scratch_path(spark, "resumed"),
    )
