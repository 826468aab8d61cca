"""Grade text quality using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed features gives each text a latent score. Ordered thresholds map
scores to grades: ``P(grade >= g) = sigmoid(score - threshold[g])``. Unlike with a separate
classifier per grade, the tail probabilities are guaranteed to be monotonic.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jamflow.llm.corpus import (
    collect_examples,
    is_held_out,
    sample_labelled_texts,
    load_documents,
    text_or_empty,
    unique_column_name,
)
from jamflow.llm.linear import SparseRows, to_dense_weights, minimize, sigmoid
from jamflow.llm.tasks import compute_columns
from jamflow.llm.words import RangeHashes, Words, folded, mix64, map_characters
from jamflow.sources.tables import load_table

# Grades derived from the ``quality`` and ``toxic`` flags in the ``labels`` table.
JUNK, READABLE, READABLE_AND_CIVIL = 0, 1, 2

MAX_EXAMPLES = 5_000


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model. ``thresholds[i]`` is the score where ``P(grade >= grades[i + 1]) = 0.5``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def grade_probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        scores = _extract_features(texts).times(self.weights)
        tail_probs = sigmoid(scores[:, None] - _pad_with_infinity(self.thresholds))
        return tail_probs[:, :-1] - tail_probs[:, 1:]

    def judge(
        self, texts: Sequence[str], min_grade: float, min_probability: float
    ) -> list:
        """Return each text's expected grade, ``P(grade >= min_grade)`` and whether to keep it."""
        probabilities = self.grade_probabilities(texts)
        tail_probs = np.minimum(probabilities @ (self.grades >= min_grade), 1.0)
        has_text = np.array([bool(text.strip()) for text in texts])
        return [
            probabilities @ self.grades,
            tail_probs,
            has_text & (tail_probs >= min_probability),
        ]


def fit_quality(
    labelled_df: DataFrame,
    l2_penalty: float = 0.1,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = 32_000_000,
) -> OrdinalModel:
    """Fit a model on the columns ``text`` and ``label``, a numeric grade where higher is better.

    Training uses a sample of at most ``max_examples`` untruncated texts and ``max_bytes`` bytes.
    Duplicates count once, and rows with nulls are dropped. If the sample has only one grade, the
    model always predicts it; if the sample is empty, it always predicts ``READABLE``.
    """
    texts, labels = collect_examples(labelled_df, max_examples, max_bytes)
    grades = np.unique(labels or [READABLE]).astype(float)
    grade_indices = np.searchsorted(grades, labels)
    features = SparseRows.of_texts(texts, _extract_features)
    columns = features.shared_columns()
    features = features.restricted_to(columns)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, raw_thresholds = np.split(params, [len(columns)])
        scores = features.times(weights)
        loss, score_grad, threshold_grad = cumulative_link_loss(
            scores, _to_ordered_thresholds(raw_thresholds), grade_indices
        )
        raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1]
        raw_threshold_grad[1:] *= np.exp(raw_thresholds[1:])
        weight_grad = (
            features.transposed_times(score_grad, len(columns)) + l2_penalty * weights
        )
        return loss + l2_penalty * weights @ weights / 2, np.append(
            weight_grad, raw_threshold_grad
        )

    best_params = minimize(
        objective, np.zeros(len(columns) + len(grades) - 1), max_steps=80
    )
    weights, raw_thresholds = np.split(best_params, [len(columns)])
    return OrdinalModel(
        to_dense_weights(columns, weights),
        _to_ordered_thresholds(raw_thresholds),
        grades,
    )


def cumulative_link_loss(
    scores: np.ndarray, thresholds: np.ndarray, grade_indices: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. the scores and thresholds."""
    cutpoints = _pad_with_infinity(thresholds)
    lower = cutpoints[grade_indices] - scores
    upper = cutpoints[grade_indices + 1] - scores
    # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors for numerical stability.
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(
        np.logaddexp(0.0, -upper) + np.logaddexp(0.0, lower) - np.log(gap_factor)
    )
    gap_grad = (1 - gap_factor) / gap_factor
    lower_grad = sigmoid(lower) + gap_grad
    upper_grad = -sigmoid(-upper) - gap_grad
    cutpoint_grad = np.zeros(len(cutpoints))
    np.add.at(cutpoint_grad, grade_indices, lower_grad)
    np.add.at(cutpoint_grad, grade_indices + 1, upper_grad)
    return loss, -(lower_grad + upper_grad), cutpoint_grad[1:-1]


def grade_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float = READABLE,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` columns without a shuffle.

    The tail probability is ``P(grade >= min_grade)``. A text is kept if this is at least
    ``min_probability``. Null, empty and blank texts are graded but never kept.
    """
    predict = partial(model.judge, min_grade=min_grade, min_probability=min_probability)
    schema = "expected_grade double, tail_probability double, kept boolean"
    return compute_columns(docs, [text_or_empty(text_col)], predict, schema)


def drop_low_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: float = READABLE,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`grade_quality` marks as kept, with their original columns."""

    def predict_keep_mask(texts: list[str]) -> list[np.ndarray]:
        return model.judge(texts, min_grade, min_probability)[-1:]

    kept_col = unique_column_name(docs, "kept")
    flagged_df = compute_columns(
        docs, [text_or_empty(text_col)], predict_keep_mask, f"{kept_col} boolean"
    )
    return flagged_df.filter(kept_col).drop(kept_col)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit a model on the ``quality`` and ``toxic`` flags, excluding held-out documents."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), READABLE)
        .when(col("quality") == 1, READABLE_AND_CIVIL)
    )
    train_labels = labels.filter(~is_held_out()).select("doc_id", grade.alias("label"))
    return fit_quality(sample_labelled_texts(docs, train_labels, MAX_EXAMPLES))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is predicted to be readable."""
    docs = load_documents(spark, data_dir)
    model = fit_on_labels(docs, load_table(spark, data_dir, "labels"))
    return grade_quality(docs, model).select(
        "doc_id",
        "kept",
        "tail_probability",
        "expected_grade",
        is_held_out().alias("held_out"),
    )


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters (first threshold, then log gaps) to increasing thresholds."""
    return np.cumsum(np.append(raw_thresholds[:1], np.exp(raw_thresholds[1:])))


def _pad_with_infinity(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _extract_features(texts: Sequence[str]) -> SparseRows:
    """Return square-root term frequencies of words, word-ending shapes and repeat distances."""
    words = Words(texts, folded)
    word_hashes = words.hashes()
    shapes = map_characters("\n".join(["", *texts, "", ""]), _character_shape)
    shape_hashes = RangeHashes(shapes)(words.ends - 1, words.ends + 2)
    repeat_hashes = mix64(
        _repeat_distance_classes(word_hashes, words.row).astype(np.uint64)
        + np.uint64(1)
    )
    tokens = [
        (words.row, hashes) for hashes in (word_hashes, ~shape_hashes, repeat_hashes)
    ]
    counts = SparseRows.of_counts(tokens, len(texts))
    return replace(counts, value=np.sqrt(counts.value / words.counts[counts.row]))


def _character_shape(character: str) -> int:
    category = unicodedata.category(character)
    return ord(
        "A" if category == "Lu" else {"L": "a", "N": "0"}.get(category[0], character)
    )


def _repeat_distance_classes(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Encode each word's log2 distance to its last use in the text and a repeated-bigram flag."""
    order = np.argsort(hashes, kind="stable")
    previous, current = order[:-1], order[1:]
    is_repeat = (hashes[previous] == hashes[current]) & (
        row_ids[previous] == row_ids[current]
    )
    distance = np.zeros(len(hashes), dtype=np.int64)
    distance[current[is_repeat]] = (current - previous)[is_repeat]
    is_repeated_bigram = (distance > 0) & (np.diff(distance, prepend=0) == 0)
    return 2 * np.frexp(distance)[1] + is_repeated_bigram
