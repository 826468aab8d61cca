"""Models for traffic operations: a jam's remaining time and an upper bound on its duration."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from jamflow.functions.times import duration_seconds
from jamflow.ml.features import (
    FEATURES,
    LABEL,
    MODEL_COLUMNS,
    feature_values,
    has_features,
)
from jamflow.ml.scoring import PREDICTION_COLUMN, prediction_expr
from jamflow.ml.store import save_network
from jamflow.ml.training import TrainingConfig, Scale, Trial, init_network, train
from jamflow.operators.joins import salted_lookup
from jamflow.operators.lifetimes import dedup_by_key
from jamflow.operators.nesting import line_endpoints
from jamflow.operators.sampling import FIT, TEST, split_exact
from jamflow.plans.features.table import save_features
from jamflow.plans.models.training import report_errors
from jamflow.schemas import SIGHTING_ID
from jamflow.scratch import materialize, releasing_scratch, new_scratch_path
from jamflow.sinks.folders import write_csv, write_parquet
from jamflow.sources.tables import load_table

log = logging.getLogger(__name__)

LIVE = "live"
AGE = "age_seconds"
REMAINING = "remaining_seconds"
UPPER = "upper_seconds"


def build_sighting_examples(sightings: DataFrame, seed: int = 0) -> DataFrame:
    """Build one example per jam and timestamp, with the jam's age and remaining duration.

    Deduplication keeps the first row, which is then dropped if it lacks a feature. The data is
    split by jam to prevent train/test leakage. Jams still active at the table's latest timestamp
    go to the ``live`` split because their end time is unknown.
    """
    valid_sightings = line_endpoints(sightings.dropna(subset=["uuid", "tiempo"]))
    is_usable = has_features("tiempo").alias("usable")
    features_df = valid_sightings.select(
        *SIGHTING_ID, "uuid", "tiempo", is_usable, *feature_values("tiempo")
    )
    features_df = materialize(
        dedup_by_key(features_df, ["uuid", "tiempo"], SIGHTING_ID), "sightings"
    )
    jams = features_df.groupBy("uuid").agg(
        F.min("tiempo").alias("began"),
        F.max("tiempo").alias("ended"),
        expr("count_if(usable) n"),
    )
    jams = materialize(jams, "jams")
    latest_time = lit(jams.agg(F.max("ended").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    jams = jams.filter("n > 0")
    completed_jams = split_exact(
        jams.filter(col("ended") < latest_time), seed=seed
    ).rows
    live_jams = jams.filter(col("ended") == latest_time).withColumn("split", lit(LIVE))
    remaining_seconds = when(col("split") != LIVE, duration_seconds("tiempo", "ended"))
    return salted_lookup(
        features_df.filter("usable"),
        completed_jams.union(live_jams),
        ["uuid"],
        counts=jams,
    ).select(
        "uuid",
        "tiempo",
        "split",
        *FEATURES,
        duration_seconds("began", "tiempo").alias(AGE),
        remaining_seconds.alias(REMAINING),
    )


def run_remaining_time_model(
    sightings: DataFrame, output: str, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train a remaining-duration model on sighting features and jam age, then score every example.

    Writes ``network``, ``predictions`` and ``errors`` under ``output``. If the fit split is empty,
    no network is saved and the predictions are null.
    """
    spark = sightings.sparkSession
    feature_columns = [*FEATURES, AGE]
    with releasing_scratch(spark):
        examples = materialize(
            build_sighting_examples(sightings, config.seed), "examples"
        )
        keyed_examples = examples.withColumn("key", struct("uuid", "tiempo"))
        (prediction,) = _fit_and_save(
            keyed_examples,
            feature_columns,
            REMAINING,
            "key",
            {f"{output}/network": config},
        )
        scored = examples.select(
            "uuid",
            "tiempo",
            "split",
            AGE,
            REMAINING,
            prediction.alias(PREDICTION_COLUMN),
        )
        predictions = write_parquet(scored, f"{output}/predictions")
    report_errors(predictions, f"{output}/errors", REMAINING)
    return predictions


def remaining_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the jam's remaining duration at each sighting, including for active jams."""
    sightings = load_table(spark, data_dir, "jam_sightings")
    return run_remaining_time_model(sightings, new_scratch_path(spark, "remaining"))


def run_upper_bounds(
    lifetimes: DataFrame,
    output: str,
    config: TrainingConfig = TrainingConfig(),
    quantile: float = 0.9,
) -> DataFrame:
    """Predict each valid jam's duration and an upper bound at the given ``quantile``.

    A second network is trained by quantile regression in the same passes as the first. Writes
    ``features``, ``network``, ``upper_network``, ``predictions``, ``held_out`` (the test rows) and
    ``report`` (their error and coverage) under ``output``. If the fit split is empty, both the
    prediction and the bound are null.
    """
    examples = split_exact(
        save_features(lifetimes, f"{output}/features"), seed=config.seed
    ).rows
    configs = {"network": config, "upper_network": replace(config, quantile=quantile)}
    configs_by_path = {
        f"{output}/{name}": model_config for name, model_config in configs.items()
    }
    point_estimate, quantile_estimate = _fit_and_save(
        examples, FEATURES, LABEL, "uuid", configs_by_path
    )
    upper_bound = when(
        isnotnull(PREDICTION_COLUMN), greatest(UPPER, PREDICTION_COLUMN, lit(0.0))
    )
    scored = examples.withColumns(
        {PREDICTION_COLUMN: point_estimate, UPPER: quantile_estimate}
    ).withColumn(UPPER, upper_bound)
    predictions = write_parquet(scored, f"{output}/predictions")
    held_out = predictions.filter(col("split") == TEST)
    write_csv(
        held_out,
        f"{output}/held_out",
        ["uuid", *MODEL_COLUMNS, PREDICTION_COLUMN, UPPER],
    )
    report = held_out.agg(
        count("*").alias("n"),
        avg(F.abs(col(PREDICTION_COLUMN) - col(LABEL))).alias("mae"),
        avg((col(LABEL) <= col(UPPER)).cast("int")).alias("share_within_bound"),
    )
    metrics = write_csv(report, f"{output}/report").first()
    log.info(
        "%d test jams: mean absolute error %s s, share within their bound %s", *metrics
    )
    return predictions.select("uuid", "split", LABEL, PREDICTION_COLUMN, UPPER)


def duration_upper_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 90th percentile duration for each stored jam."""
    lifetimes = load_table(spark, data_dir, "stored_lifetimes")
    return run_upper_bounds(lifetimes, new_scratch_path(spark, "bounds"))


def _fit_and_save(
    examples: DataFrame,
    feature_columns: Sequence[str],
    label: str,
    key: str,
    configs_by_path: Mapping[str, TrainingConfig],
) -> list[Column]:
    """Train one network per path on the fit split, save it and return the prediction columns."""
    fit_df = examples.filter(col("split") == FIT).withColumn("fold", lit(0))
    scale = Scale.learn(fit_df, feature_columns, label)
    if not scale.moments.n:
        log.warning("There is no row to fit, so nothing was trained")
        return [lit(None).cast("double")] * len(configs_by_path)
    trials = [
        Trial(config, init_network(scale, config))
        for config in configs_by_path.values()
    ]
    train(
        fit_df,
        [*feature_columns, label, "fold"],
        scale.moments.n,
        trials,
        key,
        keep_history=False,
    )
    for path, trial in zip(configs_by_path, trials, strict=True):
        save_network(examples.sparkSession, trial.network, path)
    return [prediction_expr(trial.network, feature_columns) for trial in trials]
