"""Model selection: hyperparameter tuning, backtesting and a linear baseline."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    date_from_unix_date,
    get,
    greatest,
    lit,
    unix_date,
    when,
)

from jamflow.functions.times import truncate_to_month
from jamflow.ml.baselines import fit_ridge, median_baseline_loss
from jamflow.ml.features import FEATURES, LABEL, MODEL_COLUMNS, build_duration_features
from jamflow.ml.scoring import (
    PREDICTION_COLUMN,
    mean_absolute_error,
    routed_prediction_expr,
)
from jamflow.ml.store import save_network
from jamflow.ml.training import TrainingConfig, Scale, Trial, init_network, train
from jamflow.operators.sampling import FIT, VALIDATION, split_exact
from jamflow.operators.statistics import Moments, running_percentiles
from jamflow.plans.features.table import load_examples
from jamflow.schemas import TIME_BOUNDS
from jamflow.scratch import new_scratch_path
from jamflow.sources.tables import load_table, create_small_df

_CANDIDATES_SCHEMA = (
    "width int, learning_rate double, n_fit long, n_validation long,"
    " best_epoch int, val_loss double, baseline_loss double, chosen boolean"
)


def run_tuning(
    examples: DataFrame,
    output_path: str,
    widths: Sequence[int] = (32, 64),
    learning_rates: Sequence[float] = (0.001, 0.01),
    base_config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Run a grid search over layer width and learning rate, and report each trial's best epoch.

    All trials share the same passes over the data. The trial with the lowest validation loss
    is saved to ``output_path`` with the weights from its best epoch.
    """
    split = split_exact(examples, seed=base_config.seed)
    train_df = split.only(FIT, VALIDATION).withColumn(
        "fold", col("split") == VALIDATION
    )
    scale = Scale.learn(train_df, FEATURES, when(~col("fold"), col(LABEL)))
    configs = [
        replace(base_config, hidden=(width, width), learning_rate=rate)
        for width, rate in product(widths, learning_rates)
    ]
    trials = [Trial(config, init_network(scale, config)) for config in configs]
    train(train_df, [*MODEL_COLUMNS, "fold"], scale.moments.n, trials)

    best_trial = min(trials, key=lambda trial: trial.best_epoch().val_loss)
    save_network(examples.sparkSession, best_trial.best_network, output_path)
    split_sizes = (split.n_fit, split.n_validation)
    baseline_loss = median_baseline_loss(split)
    rows = []
    for trial in trials:
        params = (trial.recipe.hidden[0], trial.recipe.learning_rate)
        best = trial.best_epoch()
        rows.append(
            (
                *params,
                *split_sizes,
                best.epoch,
                best.val_loss,
                baseline_loss,
                trial is best_trial,
            )
        )
    return create_small_df(examples.sparkSession, rows, _CANDIDATES_SCHEMA)


def tune_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the network's width, learning rate and stopping epoch by validation loss."""
    return run_tuning(load_examples(spark, data_dir), new_scratch_path(spark, "tuned"))


def run_backtest(
    lifetimes: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Run a monthly expanding-window backtest.

    Jams that start in a month are scored by a network trained on jams that ended before it.
    All networks share the same passes over the data. Months with no training data yield no rows.
    """
    examples = build_duration_features(
        lifetimes,
        _month_number(col("tiempo_min")).alias("began"),
        _month_number(greatest(*TIME_BOUNDS)).alias("ended"),
    )
    months = sorted(row[0] for row in examples.select("began").distinct().collect())
    scales = _historical_scales(examples, months)
    medians = dict(
        running_percentiles(examples, "ended", months, LABEL, {"median": 50}).collect()
    )
    trials = [
        Trial(config, init_network(scale, config), month)
        for month, scale in scales.items()
    ]
    if trials:
        last_month = max(scales)
        train_df = examples.filter(col("ended") < last_month)
        train(
            train_df,
            [*MODEL_COLUMNS, "ended"],
            scales[last_month].moments.n,
            trials,
            keep_history=False,
        )

    def lookup_by_month(values: list, data_type: str) -> Column:
        return get(lit(values).cast(f"array<{data_type}>"), col("place"))

    month_index = (
        array_position(lit(list(scales)).cast("array<int>"), col("began")).cast("int")
        - 1
    )
    return (
        examples.withColumn("place", month_index)
        .filter("place >= 0")
        .select(
            "uuid",
            date_from_unix_date("began").alias("test_month"),
            lookup_by_month(
                [scale.moments.n for scale in scales.values()], "long"
            ).alias("n_train"),
            LABEL,
            lookup_by_month([medians[month] for month in scales], "double").alias(
                "baseline_seconds"
            ),
            routed_prediction_expr([trial.network for trial in trials], "place").alias(
                PREDICTION_COLUMN
            ),
        )
    )


def duration_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the duration network by training on historical data and scoring the next month."""
    return run_backtest(load_table(spark, data_dir, "stored_lifetimes"))


def describe_linear_fit(examples: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Return ridge coefficients (in seconds per standard deviation), intercept and training MAE."""
    rows = []
    if model := fit_ridge(examples, penalty):
        mae = mean_absolute_error(model.transform(examples)).first()["mae"]
        terms = {**model.weights, "intercept": model.intercept}
        rows = [(term, coefficient, mae) for term, coefficient in terms.items()]
    return create_small_df(
        examples.sparkSession, rows, "term string, coefficient double, mae double"
    )


def linear_duration_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear duration model as an interpretable baseline for the network."""
    return describe_linear_fit(load_examples(spark, data_dir))


def _historical_scales(examples: DataFrame, months: Sequence[int]) -> dict[int, Scale]:
    """Compute scaling statistics for each month with prior data by merging end-month aggregates."""
    nonzero_count = count_if(col(LABEL) != 0)
    summaries = examples.groupBy("ended").agg(
        *Scale.aggregates(FEATURES, LABEL), nonzero_count
    )
    summaries, scales = sorted(summaries.collect()), {}
    for month in months:
        if prior_summaries := [
            summary for summary in summaries if summary["ended"] < month
        ]:
            moments = Moments.of_union(
                [Moments.from_row(FEATURES, row[1]) for row in prior_summaries]
            )
            log_sum = sum(
                n * np.log(geometric_mean)
                for _, _, geometric_mean, n in prior_summaries
                if n
            )
            scales[month] = Scale(
                moments,
                np.exp(log_sum / max(sum(row[3] for row in prior_summaries), 1)),
            )
    return scales


def _month_number(timestamp: Column) -> Column:
    """Return the start of the timestamp's month in days since the epoch, for use as a fold ID."""
    return unix_date(truncate_to_month(timestamp))
