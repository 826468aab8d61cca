"""Tag spans in texts of any length with a character-level BiLSTM-CRF.

Each text is split into overlapping windows, which are decoded in batches and then merged into a
single tag path. Where two windows disagree, their emission scores are linearly interpolated across
the overlap, with each window weighted less towards its own edge, and the overlap is decoded again
with its endpoint tags fixed. This keeps spans intact across window boundaries.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from jamflow.llm.bilstm_crf import Network, viterbi_decode
from jamflow.llm.corpus import collect_examples
from jamflow.llm.pii_patterns import Span
from jamflow.llm.words import map_characters

WINDOW, OVERLAP = 384, 64

# Character vocabulary. All digits share one symbol, and all non-ASCII letters share another.
_SPACE, _DIGIT, _OTHER, _LETTER = range(4)
_CHAR_TO_SYMBOL = {
    c: i for i, c in enumerate(string.ascii_lowercase + string.punctuation, start=4)
}

# BIO encoding: tag 0 is outside (O). For kind k, tag 2k + 1 is begin (B) and 2k + 2 is inside (I).
_OUTSIDE_TAG = 0

_WINDOWS_PER_BATCH = 1_024
_TRAINING_WINDOW, _TRAINING_BATCH = 80, 48
_EMBEDDING_SIZE = 8


@dataclass(frozen=True)
class SpanTagger:
    """A trained network and the span kinds it predicts."""

    network: Network
    kinds: Sequence[str]

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's sorted, non-overlapping spans. Texts are tagged independently."""
        if not self.kinds:
            return [[] for _ in texts]
        stride = WINDOW - OVERLAP
        window_counts = [-(-(len(text) + 1) // stride) for text in texts]
        sizes = [count * stride + OVERLAP for count in window_counts]
        padded = (
            (" " * (OVERLAP // 2) + text).ljust(size)
            for text, size in zip(texts, sizes)
        )
        symbols = map_characters("".join(padded), _encode_character).astype(np.uint8)
        offsets = np.cumsum([0, *sizes])
        window_starts = [
            offset + i * stride
            for offset, count in zip(offsets, window_counts)
            for i in range(count)
        ]
        tags = np.zeros(len(symbols), dtype=np.uint8)
        # Consecutive batches share a window, so that every overlap lies within one batch.
        for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH - 1):
            batch = np.array(
                window_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            )
            paths = self._decode(
                sliding_window_view(symbols, WINDOW)[batch].T, np.diff(batch)
            )
            if batch_start:
                paths[:OVERLAP, 0] = tags[batch[0] : batch[0] + OVERLAP]
            for start, path in zip(batch, paths.T):
                tags[start : start + WINDOW] = path
        text_starts = offsets + OVERLAP // 2
        return [
            self._read(tags[pos : pos + len(text)])
            for pos, text in zip(text_starts, texts)
        ]

    def _decode(self, windows: np.ndarray, strides: np.ndarray) -> np.ndarray:
        emissions = self.network.emissions(windows)
        transitions = self.network.transitions
        paths = np.full(windows.shape, _OUTSIDE_TAG, dtype=np.uint8)
        if len(candidates := np.flatnonzero(may_contain_span(emissions, transitions))):
            paths[:, candidates] = viterbi_decode(
                emissions.take(candidates, axis=2), transitions
            )
        reconcile_overlapping_paths(
            paths, emissions, transitions, overlapping=strides < WINDOW
        )
        return paths

    def _read(self, tags: np.ndarray) -> list[Span]:
        if not tags.any():
            return []
        kind_ids = (tags.astype(int) - 1) // 2
        boundaries = np.flatnonzero(
            (tags % 2 == 1) | (np.diff(kind_ids, prepend=-1) != 0)
        ).tolist()
        runs = zip(boundaries, [*boundaries[1:], len(tags)])
        return [
            Span(self.kinds[kind_ids[start]], start, end)
            for start, end in runs
            if tags[start]
        ]


def may_contain_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for windows whose best path is provably all O tags, which is the common case.

    A tagged run's score relative to the O tag is bounded above by taking the best tag at each
    symbol and the best transition at each step. Maximizing this is a maximum subarray problem.
    """
    rel_transitions = transitions - transitions[_OUTSIDE_TAG, _OUTSIDE_TAG]
    entry_gain, inside_gain = (
        reduce(
            np.maximum,
            (
                emissions[:, tag] + incoming[tag]
                for tag in range(1, len(rel_transitions))
            ),
        )
        - emissions[:, _OUTSIDE_TAG]
        for incoming in (rel_transitions[_OUTSIDE_TAG], rel_transitions[1:].max(axis=0))
    )
    inside_gain = inside_gain.cumsum(axis=0)
    initial_gain = emissions[0, 1:] - emissions[0, _OUTSIDE_TAG]
    best_gain = inside_gain + np.maximum.accumulate(entry_gain - inside_gain)
    # A run that touches either edge of the window has no transition cost on that side.
    best_gain = np.maximum(
        best_gain, inside_gain + initial_gain.max(axis=0) - inside_gain[0]
    )
    return (best_gain.max(axis=0) + rel_transitions[1:, _OUTSIDE_TAG].max() >= 0) | (
        best_gain[-1] >= 0
    )


def reconcile_overlapping_paths(
    paths: np.ndarray,
    emissions: np.ndarray,
    transitions: np.ndarray,
    overlapping: np.ndarray,
) -> None:
    """Update ``paths`` in place so that adjacent ``overlapping`` windows agree on the overlap."""
    has_conflict = (paths[-OVERLAP:, :-1] != paths[:OVERLAP, 1:]).any(axis=0)
    if not len(left := np.flatnonzero(has_conflict & overlapping)):
        return
    right = left + 1
    alpha = np.linspace(0, 1, OVERLAP, dtype=np.float32)[:, None, None]
    blended = (1 - alpha) * emissions[-OVERLAP:, :, left] + alpha * emissions[
        :OVERLAP, :, right
    ]
    tag_ids = np.arange(len(transitions))[:, None]
    blended[0][tag_ids != paths[-OVERLAP, left]] = -np.inf
    blended[-1][tag_ids != paths[OVERLAP - 1, right]] = -np.inf
    paths[-OVERLAP:, left] = paths[:OVERLAP, right] = viterbi_decode(
        blended, transitions
    )


def fit_tagger(
    labelled_df: DataFrame,
    hidden_size: int = 12,
    steps: int = 500,
    seed: int = 0,
    max_examples: int = 20_000,
    max_bytes: int = 16_000_000,
) -> SpanTagger:
    """Fit a tagger on ``text`` and ``spans``, an array of ``(kind, start, end)`` structs.

    Training uses a sample of at most ``max_examples`` untruncated texts and ``max_bytes`` bytes.
    Rows with any null, or with an empty or out-of-bounds span, are dropped.
    If there are no labelled spans, the tagger predicts none.
    """
    is_valid = "s.kind IS NOT NULL AND 0 <= s.start AND s.start < s.end AND s.end <= length(text)"
    examples = labelled_df.selectExpr("text", "spans AS label").filter(
        f"forall(label, s -> {is_valid})"
    )
    texts, labels = collect_examples(examples, max_examples, max_bytes)
    return train_tagger(texts, labels, hidden_size, steps, seed)


def train_tagger(
    texts: Sequence[str],
    labels: Sequence[list[dict]],
    hidden_size: int,
    steps: int,
    seed: int,
) -> SpanTagger:
    """Train with Adam on random windows. Spans are rare, so half are sampled around a span."""
    kinds = sorted({span["kind"] for spans in labels for span in spans})
    rng = np.random.default_rng(seed)
    network = _init_network(rng, hidden_size, 2 * len(kinds) + 1)
    padding = " " * _TRAINING_WINDOW
    separators = [" " * n for n in rng.choice([1, 1, 1, OVERLAP // 2], len(texts))]
    padded_texts = [text + separator for text, separator in zip(texts, separators)]
    symbols = map_characters(
        "".join([padding, *padded_texts, padding]), _encode_character
    )
    tags = np.zeros(len(symbols), dtype=np.uint8)
    for offset, spans in zip(
        np.cumsum([len(padding), *map(len, padded_texts)]), labels
    ):
        for span in spans:
            tags[offset + span["start"] : offset + span["end"]] = (
                2 * kinds.index(span["kind"]) + 2
            )
            tags[offset + span["start"]] = 2 * kinds.index(span["kind"]) + 1
    span_starts = np.flatnonzero(tags % 2)
    half_batch = _TRAINING_BATCH // 2
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if kinds else 0):
        positive_starts = rng.choice(span_starts, half_batch) - rng.integers(
            4, _TRAINING_WINDOW // 2, half_batch
        )
        random_starts = rng.integers(0, len(symbols) - _TRAINING_WINDOW, half_batch)
        indices = np.arange(_TRAINING_WINDOW)[:, None] + np.append(
            positive_starts, random_starts
        )
        # Mask spans truncated by the window boundary, as they may lack their identifying features.
        in_span = tags[indices] != _OUTSIDE_TAG
        truncated = (
            np.logical_and.accumulate(in_span)
            | np.logical_and.accumulate(in_span[::-1])[::-1]
        )
        batch = np.where(truncated, _SPACE, symbols[indices]), np.where(
            truncated, _OUTSIDE_TAG, tags[indices]
        )
        gradients = network.loss_and_gradients(*batch)[1]
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients)) + 1e-6
        lr = 0.03 * min(1.0, 2 * (1 - (step - 1) / steps))
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / grad_norm - m)
            v += 0.01 * ((gradient / grad_norm) ** 2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-3)
    return SpanTagger(network, kinds)


def _init_network(rng: np.random.Generator, hidden_size: int, n_tags: int) -> Network:
    """Initialize a network with equal letter embeddings and penalized invalid BIO transitions."""
    embedding = rng.normal(0, 0.7, (4 + len(_CHAR_TO_SYMBOL), _EMBEDDING_SIZE))
    embedding[[_CHAR_TO_SYMBOL[letter] for letter in string.ascii_lowercase]] = (
        embedding[_LETTER]
    )
    gates = rng.normal(0, 0.2, (2, 4 * hidden_size, hidden_size + _EMBEDDING_SIZE))
    # The last embedding dimension acts as the gate bias. Cells start with varied memory timescales.
    embedding[:, -1] = 1.0
    gates[:, :hidden_size, -1] = np.linspace(0.0, 1.5, hidden_size)
    output = rng.normal(0, 0.2, (2, n_tags, hidden_size))
    from_tag, to_tag = np.indices((n_tags, n_tags))
    is_invalid = (
        (to_tag % 2 == 0)
        & (to_tag != _OUTSIDE_TAG)
        & ((from_tag + 1) // 2 != to_tag // 2)
    )
    params = (
        embedding,
        gates,
        output,
        np.zeros(n_tags),
        np.where(is_invalid, -20.0, 0.0),
    )
    return Network(*(param.astype(np.float32) for param in params))


def _encode_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isdecimal():
        return _DIGIT
    return _CHAR_TO_SYMBOL.get(
        character.lower(), _LETTER if character.isalpha() else _OTHER
    )
