"""Tests for the model jobs, evaluated on held-out jams."""

import logging
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from jamflow.ml.estimator import fit_mlp_regressor
from jamflow.ml.features import FEATURES, LABEL, MODEL_COLUMNS
from jamflow.ml.places import PLACE_COLUMNS, PlaceModel
from jamflow.ml.store import load_network, get_latest_network
from jamflow.ml.training import TrainingConfig
from jamflow.operators.sampling import split_exact
from jamflow.operators.statistics import feature_moments
from jamflow.plans.features import table
from jamflow.plans.lifetimes.blocks import write_lifetimes_csv
from jamflow.plans.models import end_to_end, outlook, selection, training
from jamflow.plans.steps import learning
from jamflow.sources.tables import load_table
from tests.compare import read_csv_rows, collect_sorted_rows
from tests.tables import time_at, make_df, make_polyline

SHORT_TRAINING_CONFIG = TrainingConfig(epochs=4)


def error_relative_to_baseline(predictions):
    """Return test MAE relative to a fit-set median baseline, for jams of up to six hours."""
    predictions_pdf = predictions.toPandas()
    assert (
        np.isfinite(predictions_pdf["predicted_seconds"]).all()
        and predictions_pdf["uuid"].is_unique
    )
    median = predictions_pdf.loc[predictions_pdf["split"] == "fit", LABEL].median()
    test_pdf = predictions_pdf[
        (predictions_pdf["split"] == "test") & (predictions_pdf[LABEL] <= 21_600)
    ]
    error = (test_pdf["predicted_seconds"] - test_pdf[LABEL]).abs().sum()
    return error / (median - test_pdf[LABEL]).abs().sum()


def test_training_history(spark, medium_dir):
    history = training.duration_model(spark, medium_dir).orderBy("epoch").collect()
    first, last = history[0], history[-1]
    assert [row["epoch"] for row in history] == list(range(100))
    assert (
        last["loss"] < first["loss"] and last["val_loss"] < 0.85 * last["baseline_loss"]
    )

    split_pdf = split_exact(table.load_examples(spark, medium_dir)).rows.toPandas()
    labels = split_pdf.groupby("split")[LABEL]
    fit, validation, test = map(labels.get_group, ("fit", "validation", "test"))
    assert last[-3:] == (len(fit), len(validation), len(test))
    baseline_mae = (validation - fit.median()).abs().mean()
    assert last["baseline_loss"] == pytest.approx(baseline_mae, rel=1e-3)


@pytest.mark.parametrize(
    "job", [training.predict_holdout, training.duration_model_with_places]
)
def test_holdout_predictions_beat_median_baseline(spark, medium_dir, job):
    predictions = job(spark, medium_dir)
    assert predictions.count() == table.load_examples(spark, medium_dir).count()
    assert error_relative_to_baseline(predictions) < 0.85


def test_holdout_labels_and_test_features_do_not_leak_into_weights(spark, small_dir):
    split = split_exact(table.load_examples(spark, small_dir))

    def perturb(name, condition):
        return when(expr(condition), col(name) * 50 + 7).otherwise(col(name))

    feature_exprs = {name: perturb(name, "split = 'test'") for name in FEATURES}
    perturbed_df = split.rows.withColumns(
        {**feature_exprs, LABEL: perturb(LABEL, "split <> 'fit'")}
    )
    before = fit_mlp_regressor(split, SHORT_TRAINING_CONFIG).network()
    after = fit_mlp_regressor(
        split_exact(perturbed_df), SHORT_TRAINING_CONFIG
    ).network()
    np.testing.assert_array_equal(after.means, before.means)
    np.testing.assert_array_equal(after.weights, before.weights)


def test_train_from_csv_logs_dropped_row_count(spark, awkward_dir, tmp_path, caplog):
    lifetimes = load_table(spark, awkward_dir, "stored_lifetimes")
    write_lifetimes_csv(lifetimes, f"{tmp_path}/csv")
    with caplog.at_level(logging.INFO, "jamflow"):
        training.train_from_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/out", epochs=3)
    examples = table.load_examples(spark, awkward_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/features")
    ) == collect_sorted_rows(examples)
    assert f"Left out {lifetimes.count() - examples.count()} lifetimes" in caplog.text
    assert [row["epoch"] for row in read_csv_rows(tmp_path / "out/history")] == [
        "0",
        "1",
        "2",
    ]

    limited_history = training.train_from_csv(
        spark, f"{tmp_path}/csv", f"{tmp_path}/out", limit=50, epochs=1
    )
    assert 0 < sum(limited_history.first()[-3:]) <= 50


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows to fit"):
        training.duration_model(spark, empty_dir)


@pytest.mark.parametrize(
    "job",
    [
        training.predict_holdout,
        training.duration_model_with_places,
        end_to_end.snapshots_to_predictions,
        outlook.remaining_duration_model,
    ],
)
def test_predictions_are_empty_without_valid_jams(spark, empty_dir, job):
    predictions = job(spark, empty_dir)
    assert predictions.isEmpty() and predictions.dtypes[-1] == (
        "predicted_seconds",
        "double",
    )


def test_place_model_learns_location_effects(spark, like_a_cluster, tmp_path):
    examples = spark.range(4_000).selectExpr(
        "string(id) AS uuid",
        *(f"hash(id, '{name}') / 1e9 AS {name}" for name in FEATURES),
        "nullif(string(id % 4), '0') AS city",
        "if(id % 50 = 0, string(id), 'common') AS endnode",
        f"300D + 600 * (id % 4) AS {LABEL}",
    )
    assert (
        error_relative_to_baseline(
            training.run_holdout_with_locations(examples, str(tmp_path))
        )
        < 0.5
    )

    model = PlaceModel.load(spark, str(tmp_path))
    fit_df = split_exact(examples).only("fit")
    vocabulary = {
        (name, row[name])
        for row in fit_df.collect()
        for name in PLACE_COLUMNS
        if row[name]
    }
    assert (
        set(collect_sorted_rows(model.places.select("source_column", "value")))
        == vocabulary
    )
    unseen_places_df = examples.limit(5).withColumns(
        dict.fromkeys(PLACE_COLUMNS, lit("new"))
    )
    predictions = model.transform(unseen_places_df)
    values = np.array(predictions.select(*FEATURES, "predicted_seconds").collect())
    np.testing.assert_allclose(values[:, -1], model.network.predict(values[:, :-1]))


def test_tuning_saves_best_model_at_best_epoch(spark, medium_dir, tmp_path):
    examples = table.load_examples(spark, medium_dir)
    candidates = selection.run_tuning(examples, str(tmp_path)).collect()
    assert {row[:2] for row in candidates} == {
        (32, 0.001),
        (32, 0.01),
        (64, 0.001),
        (64, 0.01),
    }
    (best,) = [row for row in candidates if row["chosen"]]
    assert best["val_loss"] == min(row["val_loss"] for row in candidates)
    assert best["val_loss"] < best["baseline_loss"]

    network = load_network(spark, str(tmp_path))
    rows = np.array(
        split_exact(examples).only("validation").select(*MODEL_COLUMNS).collect()
    )
    assert network.sizes[1] == best["width"]
    mae = np.abs(network.predict(rows[:, :-1]) - rows[:, -1]).mean()
    assert mae == pytest.approx(best["val_loss"], rel=1e-5)


def test_backtest_trains_only_on_prior_months(spark, medium_dir):
    result = selection.duration_backtest(spark, medium_dir).toPandas()
    lifetimes = load_table(spark, medium_dir, "stored_lifetimes")
    labels = table.load_examples(spark, medium_dir).select("uuid", LABEL)
    labeled_pdf = lifetimes.join(labels, "uuid").toPandas()
    end_times = labeled_pdf[["tiempo_min", "tiempo_max"]].max(axis=1)
    months = labeled_pdf["tiempo_min"].dt.to_period("M").dt.start_time
    assert len(result) == (months > months.min()).sum()
    for month, fold_pdf in result.groupby("test_month"):
        train_labels = labeled_pdf.loc[end_times < pd.Timestamp(month), LABEL]
        assert set(fold_pdf["uuid"]) == set(
            labeled_pdf.loc[months == pd.Timestamp(month), "uuid"]
        )
        assert set(fold_pdf["n_train"]) == {len(train_labels)}
        assert set(fold_pdf["baseline_seconds"]) == {
            train_labels.quantile(0.5, interpolation="lower")
        }
    eval_pdf = result[(result["n_train"] >= 1_000) & (result[LABEL] <= 21_600)]
    predictions = eval_pdf[["predicted_seconds", "baseline_seconds"]]
    errors = predictions.sub(eval_pdf[LABEL], axis=0).abs().sum()
    assert errors["predicted_seconds"] < 0.9 * errors["baseline_seconds"]


def test_backtest_is_empty_without_prior_training_data(spark):
    times = {"tiempo_min": time_at(0), "tiempo_max": time_at(0) + timedelta(40)}
    row = dict.fromkeys(FEATURES, 1) | times | {"uuid": "a"}
    later_row = row | {"uuid": "b", "tiempo_min": time_at(0) + timedelta(30)}
    assert (
        selection.run_backtest(
            make_df(spark, "stored_lifetimes", [row, later_row])
        ).collect()
        == []
    )


def test_linear_baseline_matches_ridge_solution(spark, awkward_dir, empty_dir):
    examples = table.load_examples(spark, awkward_dir).withColumn("level", lit(0.1))
    rows = np.array(examples.select(*MODEL_COLUMNS).collect())
    features, labels = rows[:, :-1], rows[:, -1]
    z = np.where(np.ptp(features, axis=0) > 0, features - features.mean(axis=0), 0)
    z /= np.maximum(features.std(axis=0), 1e-7)
    design = np.vstack([z, np.sqrt(0.01 * len(z)) * np.eye(11)])
    weights = np.linalg.lstsq(design, np.append(labels - labels.mean(), np.zeros(11)))[
        0
    ]

    result = selection.describe_linear_fit(examples).collect()
    assert [row["term"] for row in result] == [*FEATURES, "intercept"]
    coefficients = [row["coefficient"] for row in result]
    np.testing.assert_allclose(coefficients, [*weights, labels.mean()], atol=1e-6)
    assert result[0]["mae"] == pytest.approx(
        np.abs(z @ weights + labels.mean() - labels).mean()
    )
    assert selection.linear_duration_baseline(spark, empty_dir).isEmpty()


def test_resumed_training_saves_network_with_next_id(spark, small_dir, tmp_path):
    saved = load_table(spark, small_dir, "saved_networks")
    examples = table.load_examples(spark, small_dir)
    losses = training.resume_latest_network(
        examples, saved, str(tmp_path), steps=3
    ).collect()
    assert [row["step"] for row in losses] == [0, 1, 2, 3] and losses[3][
        "loss"
    ] < losses[0]["loss"]
    result = spark.read.parquet(f"{tmp_path}/network")
    assert result.dtypes == saved.dtypes
    assert get_latest_network(result)[0] == get_latest_network(saved)[0] + 1


def test_pipeline_resumes_after_last_completed_stage(
    spark, medium_dir, tmp_path, monkeypatch
):
    snapshots = load_table(spark, medium_dir, "feed_snapshots")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "save_predictions", interrupt)
        end_to_end.run_pipeline(snapshots, str(tmp_path))
    for completed_stage in (
        "write_lifetimes_csv",
        "save_features",
        "fit_mlp_regressor",
    ):
        monkeypatch.setattr(end_to_end, completed_stage, interrupt)
    predictions = end_to_end.run_pipeline(snapshots, str(tmp_path))

    assert error_relative_to_baseline(predictions) < 0.95
    assert len(read_csv_rows(tmp_path / "history")) == 100
    assert [row["split"] for row in read_csv_rows(tmp_path / "errors")] == [
        "fit",
        "test",
        "validation",
    ]
    monkeypatch.setattr(end_to_end, "save_predictions", interrupt)
    assert collect_sorted_rows(
        end_to_end.run_pipeline(snapshots, str(tmp_path))
    ) == collect_sorted_rows(predictions)
    lifetimes = {row["uuid"]: row for row in read_csv_rows(tmp_path / "lifetimes")}
    for uuid, seconds in predictions.select("uuid", LABEL).collect():
        duration = pd.Timestamp(lifetimes[uuid]["tiempo_max"]) - pd.Timestamp(
            lifetimes[uuid]["tiempo_min"]
        )
        assert seconds == pytest.approx(duration.total_seconds())


def test_pipeline_beats_median_baseline_on_large_dataset(spark, large_dir):
    predictions = end_to_end.snapshots_to_predictions(spark, large_dir)
    assert (
        predictions.count() > 2_000 and error_relative_to_baseline(predictions) < 0.85
    )


def test_pipeline_rejects_resume_with_different_input_or_config(
    spark, small_dir, tmp_path
):
    snapshots = load_table(spark, small_dir, "feed_snapshots")
    end_to_end.run_pipeline(snapshots, str(tmp_path), SHORT_TRAINING_CONFIG)
    end_to_end.run_pipeline(
        snapshots.repartition(3), str(tmp_path), SHORT_TRAINING_CONFIG
    )
    for changed_args in [
        (snapshots.limit(5), SHORT_TRAINING_CONFIG),
        (snapshots, replace(SHORT_TRAINING_CONFIG, seed=1)),
    ]:
        with pytest.raises(ValueError, match="other input or settings"):
            end_to_end.run_pipeline(changed_args[0], str(tmp_path), changed_args[1])


def test_upper_bounds_have_90_percent_coverage_and_beat_constant_baseline(
    spark, medium_dir
):
    bounds_pdf = outlook.duration_upper_bounds(spark, medium_dir).toPandas()
    assert (
        bounds_pdf["upper_seconds"] >= bounds_pdf["predicted_seconds"].clip(lower=0)
    ).all()
    fit_pdf, test_pdf = (
        bounds_pdf[bounds_pdf["split"] == name] for name in ("fit", "test")
    )
    assert 0.82 <= (test_pdf[LABEL] <= test_pdf["upper_seconds"]).mean() <= 0.97
    test_pdf = test_pdf[test_pdf[LABEL] <= 21_600]

    def quantile_loss(bound):
        return np.maximum(9 * (test_pdf[LABEL] - bound), bound - test_pdf[LABEL]).mean()

    assert quantile_loss(test_pdf["upper_seconds"]) < 0.8 * quantile_loss(
        fit_pdf[LABEL].quantile(0.9)
    )


def test_age_and_remaining_time_include_sightings_with_null_features(spark):
    base_row = dict.fromkeys(FEATURES, 1) | {"pos": 0, "line": make_polyline((0, 0))}
    sightings = [
        ("a", 0, None),
        ("a", 0, 1),
        ("a", 60.5, 1),
        ("a", 90, None),
        ("b", 10, 1),
    ]
    sightings += [("b", 100, None), (None, 500, 1)]
    rows = [
        base_row
        | {"snapshot_id": n, "uuid": uuid, "tiempo": time_at(second), "level": level}
        for n, (uuid, second, level) in enumerate(sightings)
    ]
    examples = outlook.build_sighting_examples(
        make_df(spark, "jam_sightings", rows)
    ).drop(*FEATURES)
    expected = [
        ("a", time_at(60.5), "validation", 60.5, 29.5),
        ("b", time_at(10), "live", 0, None),
    ]
    assert collect_sorted_rows(examples) == expected


def test_remaining_duration_model_beats_median_baseline(spark, large_dir):
    result = outlook.remaining_duration_model(spark, large_dir).toPandas()
    assert np.isfinite(result["predicted_seconds"]).all()
    assert result.groupby("uuid")["split"].nunique().max() == 1
    remaining = result["remaining_seconds"]
    eval_mask = (result["split"] == "test") & (
        result["age_seconds"] + remaining <= 21_600
    )
    baseline_mae = (
        (remaining[result["split"] == "fit"].median() - remaining)[eval_mask]
        .abs()
        .mean()
    )
    assert (result["predicted_seconds"] - remaining)[
        eval_mask
    ].abs().mean() < 0.95 * baseline_mae


def test_saved_split_is_unbiased_and_partitioned_by_split(spark, medium_dir, tmp_path):
    split_pdf = table.save_split(
        table.load_examples(spark, medium_dir), str(tmp_path)
    ).toPandas()
    for sort_column in ("tiempo_min", "uuid"):
        lower_half = split_pdf[sort_column].rank(method="first") <= len(split_pdf) / 2
        assert lower_half.groupby(split_pdf["split"]).mean().between(0.42, 0.58).all()
    holdout_df = spark.read.parquet(f"{tmp_path}/split=test")
    assert holdout_df.count() == len(split_pdf) - round(0.8 * len(split_pdf))


def test_moments_save_load_round_trip(spark, small_dir, tmp_path):
    moments = feature_moments(table.load_examples(spark, small_dir), FEATURES)
    table.save_moments(spark, moments, str(tmp_path))
    np.testing.assert_equal(
        vars(table.load_moments(spark, str(tmp_path))), vars(moments)
    )


def test_individual_steps_match_full_split(spark, small_dir):
    split_df = table.split_lifetimes(spark, small_dir)
    train_df = split_df.where("split <> 'test'")
    test_df = split_df.where("split = 'test'")
    sample_df = learning.training_sample(spark, small_dir)
    holdout_df = learning.held_out_examples(spark, small_dir)
    assert collect_sorted_rows(
        learning.fit_and_validation_sets(spark, small_dir)
    ) == collect_sorted_rows(train_df)
    assert collect_sorted_rows(sample_df.select("uuid")) == collect_sorted_rows(
        train_df.select("uuid")
    )
    assert collect_sorted_rows(holdout_df.select("uuid")) == collect_sorted_rows(
        test_df.select("uuid")
    )

    scaled_df = learning.standardized_held_out_examples(spark, small_dir)
    x_train, x_test, z = (
        np.array(df.orderBy("uuid").select(*FEATURES).collect())
        for df in (sample_df, holdout_df, scaled_df)
    )
    np.testing.assert_allclose(
        z, (x_test - x_train.mean(axis=0)) / x_train.std(axis=0), atol=1e-9
    )


def test_trained_network_beats_median_baseline_on_holdout(spark, medium_dir):
    _, network = get_latest_network(learning.trained_network(spark, medium_dir))
    rows = np.array(
        learning.held_out_examples(spark, medium_dir).select(*MODEL_COLUMNS).collect()
    )
    labels = rows[:, -1]
    errors = np.abs(network.predict(rows[:, :-1]) - rows[:, -1])
    assert network.sizes == (11, 64, 64, 1)
    assert errors.mean() < np.abs(np.median(labels) - labels).mean()


def test_fine_tuning_reduces_loss(spark, small_dir):
    history = learning.fine_tuning_history(spark, small_dir).collect()
    assert len(history) == 10 and history[-1]["loss"] < history[0]["loss"]
