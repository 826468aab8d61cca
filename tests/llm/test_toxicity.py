"""Tests for toxicity scoring. The insults are synthetic test data."""

import zlib
from collections import Counter

import numpy as np
import pytest

from jamflow.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactual_pairs,
    document_toxicity,
    fit_toxicity,
    score_toxicity,
)
from jamflow.sources.tables import load_table, create_small_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def biased(spark):
    """Return a biased training set in which one identity term appears only in toxic examples."""
    insults = ("idiot", "scum", "moron", "loser")
    toxic_rows = [
        (f"{generate_text(n, 6)} muslim {insults[n % 4]}", 1) for n in range(80)
    ]
    non_toxic_rows = [(f"{generate_text(n, 6)} neighbour", 0) for n in range(80, 300)]
    rows = [*toxic_rows, *non_toxic_rows, (None, 1), ("idiot", None)]
    return create_small_df(spark, rows, "text string, label int")


def test_counterfactual_pairs_swap_only_whole_identity_terms():
    pairs = list(
        generate_counterfactual_pairs(
            ["A human wrote. The Man is here!"], IDENTITY_TERMS, 1
        )
    )
    assert pairs == [(" the man is here", " the woman is here")]


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_insults(biased):
    texts = [
        "she is muslim",
        "she is christian",
        "she is an idiot",
        "a christian idiot",
    ]
    baseline = fit_toxicity(biased, counterfactual_weight=0).scores(texts)
    debiased = fit_toxicity(biased).scores(texts)
    assert baseline[0] > 0.5 > baseline[1]
    assert (
        debiased[0] < 0.5
        and abs(debiased[0] - debiased[1]) < 0.02
        and (debiased[2:] > 0.9).all()
    )


def test_preserves_edge_case_rows_and_gives_blank_texts_intercept_only_score(
    spark, biased
):
    rows = [*edge_case_rows(), (1, f"{generate_text(1, 300)} idiot scum moron")]
    model = fit_toxicity(biased)
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'old' AS Score")
    result = collect_and_check_passthrough(score_toxicity(docs_df, model))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    scores = {row["doc_id"]: row["score"] for row in result}
    assert scores[9001] == scores[9002] == pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert max(scores, key=scores.get) == 1
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in result)


def test_training_and_scoring_handle_empty_input(spark, biased):
    untrained_model = fit_toxicity(biased.limit(0))
    assert untrained_model.scores(["idiot"]) == pytest.approx(1 / 3)
    assert score_toxicity(make_documents_df(spark, []), untrained_model).collect() == []


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, large_dir
):
    labels_df = load_table(spark, large_dir, "labels")
    result_pdf = (
        document_toxicity(spark, large_dir).join(labels_df, "doc_id").toPandas()
    )
    assert result_pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result_pdf["doc_id"]
    ]
    positive_rates = (
        result_pdf[result_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


def test_supports_mixed_case_and_multiword_identity_terms():
    terms = [("South Asian", "Nordic"), ("South", "North")]
    pairs = generate_counterfactual_pairs(
        ["I am South Asian. Asian food. Southern"], terms, 1
    )
    assert list(pairs) == [("i am south asian", "i am nordic")]
    assert list(generate_counterfactual_pairs(["I am South Asian."], [], 1)) == []


def test_rejects_out_of_range_labels(spark):
    labelled_df = create_small_df(
        spark, [(generate_text(n), n + 1) for n in range(5)], "text string, label int"
    )
    with pytest.raises(ValueError, match="from 0 to 1"):
        fit_toxicity(labelled_df)
