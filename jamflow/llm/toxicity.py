"""Toxicity scoring with identity-term bias mitigation.

Abusive text often names its target, so a naive classifier learns that identity terms are toxic.
To counter this, each labelled sentence containing an identity term is paired with copies that
substitute other terms, and the loss penalizes the squared logit difference (counterfactual logit
pairing; Garg et al., 2019). The classifier is a logistic regression over hashed words and stems.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamflow.llm.corpus import (
    collect_examples,
    is_held_out,
    sample_labelled_texts,
    load_documents,
    text_or_empty,
)
from jamflow.llm.linear import SparseRows, to_dense_weights, minimize, sigmoid
from jamflow.llm.tasks import rows_to_columns, compute_columns
from jamflow.llm.words import Words, folded
from jamflow.sources.tables import load_table

# Terms within each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("straight", "gay", "lesbian", "bisexual", "queer", "transgender"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "chinese", "european", "indian", "mexican"),
    ("man", "woman"),
    ("men", "women"),
    ("male", "female"),
    ("citizens", "immigrants", "refugees"),
    ("young", "elderly", "blind", "deaf", "disabled"),
)

MAX_EXAMPLES = 8_000

_STEM_LENGTHS = (4, 5, 7)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one weight per hash bucket and a bias term."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(_extract_features(texts).times(self.weights) + self.bias)


def fit_toxicity(
    labelled_df: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swaps_per_sentence: int = 2,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = 32_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` and ``label`` (1 if toxic, else 0) columns.

    Training uses a sample of at most ``max_examples`` untruncated texts and ``max_bytes`` bytes.
    Examples are deduplicated, and rows with a null or NaN are dropped. Labels outside [0, 1] raise
    ``ValueError``. With no training examples, every score is 1/3.
    """
    texts, labels = collect_examples(labelled_df, max_examples, max_bytes)
    targets = np.array(labels, dtype=float)
    if ((targets < 0) | (targets > 1)).any():
        raise ValueError(
            f"Labels must lie from 0 to 1, not from {targets.min()} to {targets.max()}"
        )
    features = SparseRows.of_texts(texts, _extract_features)
    columns = features.shared_columns()
    features = features.restricted_to(columns)
    pairs = rows_to_columns(
        generate_counterfactual_pairs(texts, identity_terms, swaps_per_sentence), 2
    )
    originals, swapped = (
        SparseRows.of_texts(s, _extract_features).restricted_to(columns) for s in pairs
    )
    scale = _compute_prior_scale(features, targets, len(columns))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights, bias = params[:-1], params[-1]
        weights = raw_weights * scale
        logits = features.times(weights) + bias
        errors = sigmoid(logits) - targets
        logit_diffs = swapped.times(weights) - originals.times(weights)
        loss = np.sum(np.logaddexp(0.0, logits) - targets * logits)
        penalty = (
            counterfactual_weight * logit_diffs @ logit_diffs
            + raw_weights @ raw_weights
        ) / 2
        gradient = features.transposed_times(errors, len(columns))
        gradient += swapped.transposed_times(
            counterfactual_weight * logit_diffs, len(columns)
        )
        gradient -= originals.transposed_times(
            counterfactual_weight * logit_diffs, len(columns)
        )
        return loss + penalty, np.append(gradient * scale + raw_weights, errors.sum())

    initial_bias = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 2))
    solution = minimize(
        objective, np.append(np.zeros(len(columns)), initial_bias), max_steps=60
    )
    return ToxicityModel(
        to_dense_weights(columns, solution[:-1] * scale), float(solution[-1])
    )


def generate_counterfactual_pairs(
    texts: Sequence[str],
    identity_terms: Sequence[Sequence[str]],
    swaps_per_sentence: int,
) -> Iterator[tuple[str, str]]:
    """Yield lowercase (original, counterfactual) pairs for each sentence with an identity term.

    Terms are case-insensitive and may span multiple words. If terms share a prefix, the longest
    match is replaced.
    """
    replacements = {
        term.lower(): [other.lower() for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    term_words = set(_WORD_PATTERN.findall(" ".join(replacements)))
    longest_first = "|".join(
        map(re.escape, sorted(replacements, key=len, reverse=True))
    )
    term_pattern = re.compile(rf"(?<!\w)(?:{longest_first})(?!\w)")
    rng = np.random.default_rng(0)

    def swap_term(match: re.Match) -> str:
        return (
            rng.choice(choices) if (choices := replacements.get(match[0])) else match[0]
        )

    for text in texts:
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            if not term_words.isdisjoint(
                _WORD_PATTERN.findall(sentence)
            ) and term_pattern.search(sentence):
                for _ in range(swaps_per_sentence):
                    yield sentence, term_pattern.sub(swap_term, sentence)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``, else 0) columns.

    No shuffle is required. Null or empty text is scored using only the model's bias.
    """
    scored = compute_columns(
        docs,
        [text_or_empty(text_col)],
        lambda texts: [model.scores(texts)],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity using a model trained without the held-out labels."""
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out())
    labels = labels.select("doc_id", col("toxic").alias("label"))
    docs = load_documents(spark, data_dir)
    model = fit_toxicity(sample_labelled_texts(docs, labels, MAX_EXAMPLES))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _extract_features(texts: Sequence[str]) -> SparseRows:
    """Return log-scaled counts of hashed words and stems.

    Length normalization is only partial, since a long text may be toxic in just a few passages.
    """
    words = Words(texts, folded)
    tokens = [(words.row, words.hashes()), *map(words.stem_hashes, _STEM_LENGTHS)]
    counts = SparseRows.of_counts(tokens, len(texts))
    length_norm = ((words.counts + 30) / 300) ** 0.75
    return replace(counts, value=np.log1p(counts.value / length_norm[counts.row]))


def _compute_prior_scale(
    features: SparseRows, targets: np.ndarray, n_columns: int
) -> np.ndarray:
    """Compute each weight's prior scale from its naive Bayes ratio (Wang and Manning, 2012).

    Words that are no more frequent in toxic texts keep near-zero weights, so they cannot offset
    an insult.
    """
    toxic_counts = np.bincount(features.column, targets[features.row], n_columns)
    clean_counts = np.bincount(features.column, 1 - targets[features.row], n_columns)
    toxic_frac = (toxic_counts.sum() + 1) / (len(features.column) + 2)
    log_ratio = np.log1p(toxic_counts / (4 * toxic_frac)) - np.log1p(
        clean_counts / (4 * (1 - toxic_frac))
    )
    return np.maximum(log_ratio, 0) ** 2 + 0.02
