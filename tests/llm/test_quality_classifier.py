"""Tests for the ordinal regression quality classifier on synthetic and held-out documents."""

import numpy as np
import pytest

from jamflow.llm.quality_classifier import (
    cumulative_link_loss,
    document_grades,
    drop_low_quality,
    fit_quality,
    grade_quality,
)
from jamflow.sources.tables import load_table, create_small_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

SPAM_WORDS = {1: 45, 2: 20, 3: 6, 5: 0}


def make_graded_text(grade: int, seed: int) -> str:
    words = generate_text(seed, 60).split()
    return " ".join(
        f"{word}$$$" if n < SPAM_WORDS[grade] else word for n, word in enumerate(words)
    )


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, label int")


@pytest.fixture(scope="module")
def model(spark):
    grades = list(SPAM_WORDS) * 60
    return fit_quality(
        make_labelled_df(
            spark, [(make_graded_text(g, n), g) for n, g in enumerate(grades)]
        )
    )


def test_loss_is_negative_log_likelihood_and_gradients_match_finite_differences():
    scores = np.array([0.3, -1.0, 2.0])
    thresholds = np.array([-0.5, 1.0])
    ranks = np.arange(3)
    loss, *gradients = cumulative_link_loss(scores, thresholds, ranks)
    cumulative_probs = 1 / (
        1 + np.exp(scores[:, None] - np.array([-np.inf, *thresholds, np.inf]))
    )
    assert loss == pytest.approx(-np.log(np.diff(cumulative_probs).diagonal()).sum())
    for values, gradient in zip((scores, thresholds), gradients):
        for index in range(len(values)):
            values[index] += 1e-6
            numeric_gradient = (
                cumulative_link_loss(scores, thresholds, ranks)[0] - loss
            ) / 1e-6
            values[index] -= 1e-6
            assert numeric_gradient == pytest.approx(gradient[index], abs=1e-4)


def test_distinguishes_four_grades_on_unseen_texts(model):
    grades = list(SPAM_WORDS) * 10
    texts = [make_graded_text(grade, 1_000 + n) for n, grade in enumerate(grades)]
    predicted_grades, tail_probs, keep_mask = model.judge(
        texts, min_grade=3, min_probability=0.5
    )
    assert (np.diff(model.thresholds) > 0).all() and np.abs(
        predicted_grades - grades
    ).mean() < 0.35
    assert keep_mask.tolist() == [grade >= 3 for grade in grades]
    assert (model.judge(texts, 2, 0.5)[1] >= tail_probs).all()


def test_grades_edge_case_rows_and_drops_blank_texts(spark, model):
    docs_df = make_documents_df(spark, edge_case_rows())
    result = collect_and_check_passthrough(grade_quality(docs_df, model, min_grade=3))
    assert len(result) == len(edge_case_rows())
    assert all(
        1 <= r["expected_grade"] <= 5 and 0 <= r["tail_probability"] <= 1
        for r in result
    )
    kept_ids = [row["doc_id"] for row in result if row["kept"]]
    assert {9001, 9002, 9003}.isdisjoint(kept_ids) and {9008, 9009, None} <= set(
        kept_ids
    )
    filtered_df = drop_low_quality(
        docs_df.selectExpr("*", "'old' AS kept"), model, min_grade=3
    )
    assert filtered_df.select("doc_id", "kept").collect() == [
        (doc_id, "old") for doc_id in kept_ids
    ]


@pytest.mark.parametrize(
    ("rows", "grade"), [([], 1), ([("a b", 4), ("a c", 4), ("d", None)], 4)]
)
def test_empty_or_single_class_training_data_gives_constant_grade(spark, rows, grade):
    model = fit_quality(make_labelled_df(spark, rows))
    assert model.judge(["anything"], 1, 0.5) == [[grade], [1], [True]]
    assert grade_quality(make_documents_df(spark, []), model).collect() == []


def test_held_out_predictions_agree_with_quality_labels(spark, medium_dir):
    labels_df = load_table(spark, medium_dir, "labels")
    result_pdf = (
        document_grades(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    keep_rates = result_pdf.groupby("quality")["kept"].mean()
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.98
