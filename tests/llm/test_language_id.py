"""Tests for rank-order language identification against a Python reference and held-out data."""

import re
from collections import Counter

import pytest

from jamflow.llm.language_id import document_languages, fit_profiles, identify_language
from jamflow.sources.tables import load_table, create_small_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

ALPHABETS = {"aa": "abcde", "bb": "cdéfg", "cc": "абвгд"}


def reference_ngram_profile(text: str, size: int) -> list[str]:
    padded = [
        f" {word} " for word in re.findall(r"[^\W\d_]+", text.replace("İ", "i").lower())
    ]
    counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string").repartition(3)


def test_predictions_and_scores_match_python_reference(spark):
    rows = [
        (generate_text(n, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    rows += [(text, "tie") for text, lang in rows if lang == "bb"] + [
        (None, "aa"),
        ("zzz", None),
    ]
    reference_profiles = {
        lang: reference_ngram_profile(
            " ".join(text or "" for text, label in rows if label == lang), 40
        )
        for lang in (*ALPHABETS, "tie")
    }
    docs = [
        *enumerate(
            generate_text(9, 12, alphabet).upper() for alphabet in ALPHABETS.values()
        ),
        *edge_case_rows(),
    ]

    profiles = fit_profiles(make_labelled_df(spark, rows), size=40)
    result = collect_and_check_passthrough(
        identify_language(make_documents_df(spark, docs), profiles)
    )

    assert len(result) == len(docs)
    for row in result:
        profile, expected = reference_ngram_profile(row["text"] or "", 40), ("und", 0)
        if profile:
            distance, lang = min(
                (
                    sum(
                        abs(p.index(g) - n) if g in p else 40
                        for n, g in enumerate(profile)
                    ),
                    lang,
                )
                for lang, p in reference_profiles.items()
            )
            expected = lang, pytest.approx(1 - distance / (40 * len(profile)))
        assert (row["lang_pred"], row["score"]) == expected
    assert {row["doc_id"]: row["lang_pred"] for row in result}.items() >= set(
        enumerate(ALPHABETS)
    )


def test_empty_tables_and_too_many_languages(spark):
    empty_profiles = fit_profiles(make_labelled_df(spark, []))
    assert empty_profiles.nearest("word") == ("und", 0)
    assert (
        identify_language(make_documents_df(spark, []), empty_profiles).collect() == []
    )
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_profiles(
            make_labelled_df(spark, [("a", "aa"), ("b", "bb")]), max_languages=1
        )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = load_table(spark, medium_dir, "documents")
    rows = (
        document_languages(spark, medium_dir)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(rows) > 100 and (rows["lang_pred"] == rows["lang"]).mean() > 0.99
