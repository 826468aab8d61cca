"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import tracemalloc
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jamflow.llm.bilstm_crf import Network, viterbi_decode
from jamflow.llm.pii import document_pii, find_pii, redact_pii, generate_weak_labels
from jamflow.llm.pii_examples import generate_labelled_passages
from jamflow.llm.pii_patterns import PII_KINDS, pattern_spans
from jamflow.llm.span_tagger import (
    OVERLAP,
    WINDOW,
    fit_tagger,
    may_contain_span,
    reconcile_overlapping_paths,
)
from jamflow.sources.tables import load_table, create_small_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@. -+()0é",
    "1.",
    "255",
    "256",
    "b@c.d",
    "1.2.3.4",
    "4111111111111111",
    "+1 555",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            sum(divmod(digit << (n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return (
            kind == "email"
            or (kind == "ip" and max(map(int, match.split("."))) <= 255)
            or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
            or (kind == "phone" and 10 <= len(digits) <= 15)
        )

    matches = (
        (kind, m)
        for kind, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return fit_tagger(generate_weak_labels(load_table(spark, small_dir, "documents")))


@settings(max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_long_near_matches_avoid_excessive_backtracking():
    assert pattern_spans("a" * 500_000 + " " + "9" * 100_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(size=s) for s in [(5, 2), (2, 8, 4), (2, 3, 2), 3, (3, 3)])
    )
    batch = rng.integers(5, size=(6, 2)), rng.integers(3, size=(6, 2))
    loss, gradients = network.loss_and_gradients(*batch)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numeric_gradient = (network.loss_and_gradients(*batch)[0] - loss) / 1e-6
            weights[index] -= 1e-6
            assert numeric_gradient == pytest.approx(gradient[index], abs=1e-3)


@pytest.mark.parametrize("shape", [(1, 1), (7, 3), (WINDOW, 1), (WINDOW, 101)])
def test_inference_emissions_match_training_emissions(tagger, shape):
    network = tagger.network
    symbols = np.random.default_rng(0).integers(len(network.embedding), size=shape)
    training_emissions = network._emit(network._run(symbols, []))
    np.testing.assert_array_equal(
        network.emissions(symbols), training_emissions, strict=True
    )


def test_inference_peak_memory_stays_close_to_output_size(tagger):
    symbols = np.zeros((WINDOW, 500), dtype=np.uint8)
    tracemalloc.start()
    try:
        emissions = tagger.network.emissions(symbols)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * emissions.nbytes


def test_viterbi_finds_best_path_and_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 3, 300))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += 1.5
    paths = np.array(list(product(range(3), repeat=4)))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    best_paths = paths[
        (
            emissions[np.arange(4), paths].sum(axis=1) + transition_scores[:, None]
        ).argmax(axis=0)
    ]
    assert (viterbi_decode(emissions, transitions) == best_paths.T).all()
    skipped = ~may_contain_span(emissions, transitions)
    assert skipped.any() and not best_paths[skipped].any()


def test_overlap_conflicts_resolve_to_window_with_more_context():
    emissions = np.zeros((WINDOW, 2, 2), dtype=np.float32)
    emissions[:, 0] = 1
    emissions[5:9, 1, 1] = emissions[50:55, 1, 1] = 2
    paths = emissions.argmax(axis=1)
    reconcile_overlapping_paths(
        paths, emissions, np.zeros((2, 2), dtype=np.float32), np.array([True])
    )
    assert (paths[-OVERLAP:, 0] == paths[:OVERLAP, 1]).all()
    assert np.flatnonzero(paths[:, 1]).tolist() == [50, 51, 52, 53, 54]


def test_exact_match_accuracy_on_held_out_passages(tagger):
    texts, expected = zip(
        *generate_labelled_passages([generate_text(n) for n in range(50)], 400, seed=1)
    )
    assert (
        np.mean(
            [
                predicted == spans
                for predicted, spans in zip(tagger.spans(texts), expected)
            ]
        )
        > 0.93
    )


def test_detects_spans_across_window_and_batch_boundaries(tagger, monkeypatch):
    monkeypatch.setattr("jamflow.llm.span_tagger._WINDOWS_PER_BATCH", 16)
    starts = range(WINDOW - 2 * OVERLAP, WINDOW, 3)
    texts = [
        f"{generate_text(1)[: start - 1]} (212) 555-0187 {generate_text(2, 20)}"
        for start in starts
    ]
    assert tagger.spans(texts) == [[("phone", start, start + 14)] for start in starts]


def test_tagger_supplements_patterns_and_leaves_edge_cases_unchanged(spark, tagger):
    text = (
        "🦜 a@b.example or jane [at] mail [dot] com and (212) 555-0187 since 2024-05-06"
    )
    docs_df = make_documents_df(spark, [(1, text), *edge_case_rows()])
    pii_by_id = {
        r["doc_id"]: r
        for r in collect_and_check_passthrough(find_pii(docs_df, tagger))
        if r["spans"]
    }
    assert list(pii_by_id) == [1] and pii_by_id[1]["pattern_spans"] == [
        ("email", 2, 13)
    ]
    assert pii_by_id[1]["spans"] == [
        ("email", 2, 13),
        ("email", 17, 41),
        ("phone", 46, 60),
    ]
    redacted = [
        row[:2] for row in collect_and_check_passthrough(redact_pii(docs_df, tagger))
    ]
    expected = [
        (1, "🦜 <EMAIL> or <EMAIL> and <PHONE> since 2024-05-06"),
        *edge_case_rows(),
    ]
    assert sorted(redacted, key=repr) == sorted(expected, key=repr)


def test_preserves_rows_with_null_text_or_duplicate_ids(spark, tagger):
    text = "please call (212) 555-0187 today"
    docs_df = make_documents_df(
        spark, [(1, text), (1, text), (1, None), (None, text), (2, "")]
    )
    rows = find_pii(docs_df, tagger).select("doc_id", "spans").collect()
    actual = [(doc_id, list(map(tuple, spans))) for doc_id, spans in rows]
    phone_spans = [("phone", 12, 26)]
    assert sorted(actual, key=repr) == [
        (1, phone_spans),
        (1, phone_spans),
        (1, []),
        (2, []),
        (None, phone_spans),
    ]


def test_sample_corpus_matches_reference_regexes(spark, small_dir, tagger, monkeypatch):
    monkeypatch.setattr("jamflow.llm.pii.fit_tagger", lambda labelled_df: tagger)
    texts = dict(
        load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    result = document_pii(spark, small_dir).collect()
    assert len(result) == len(texts) and any(row["spans"] for row in result)
    for row in result:
        spans = reference_pii_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))


def test_tagger_fit_on_empty_input_finds_no_spans(spark):
    empty_df = make_documents_df(spark, [])
    untrained_tagger = fit_tagger(generate_weak_labels(empty_df))
    assert untrained_tagger.spans(["(212) 555-0187", ""]) == [[], []]
    assert find_pii(empty_df, untrained_tagger).collect() == []


def test_training_skips_examples_with_invalid_spans(spark):
    invalid_spans = [
        None,
        (None, 0, 2),
        ("ip", None, 2),
        ("ip", -1, 2),
        ("ip", 2, 2),
        ("ip", 900, 901),
    ]
    rows = [("call 555", [("phone", 5, 8)]), ("no list", None), (None, [("ip", 0, 1)])]
    rows += [("some text", [("card", 0, 4), span]) for span in invalid_spans]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    assert fit_tagger(create_small_df(spark, rows, schema), steps=2).kinds == ["phone"]
