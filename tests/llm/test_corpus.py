"""Tests for the shared corpus processing helpers."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from jamflow.llm.corpus import collect_examples
from jamflow.llm.linear import minimize
from jamflow.llm.tasks import compute_columns
from jamflow.llm.words import Words, folded
from jamflow.sources.tables import create_small_df
from tests.llm.corpora import make_documents_df, generate_text


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n % 200, 10)) for n in range(600)]
    ).select("text", "label")
    row_limited, _ = collect_examples(docs, max_rows=30, max_bytes=10**6)
    byte_limited, _ = collect_examples(docs.repartition(5), max_rows=30, max_bytes=500)
    assert len(set(row_limited)) == len(row_limited) == 30
    assert 400 < sum(map(len, byte_limited)) <= 500 and set(byte_limited) < set(
        row_limited
    )


def test_words_are_case_folded_and_respect_text_boundaries():
    words = Words(["Él, dijo", "", "él日本"], folded)
    hashes = words.hashes()
    assert (
        words.counts.tolist() == [2, 0, 3]
        and hashes[0] == hashes[2]
        and len(set(hashes)) == 4
    )


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # The bytes are corrupted on purpose.
    invalid_cols = [lit(b"a\xffb").cast("string")]
    result = compute_columns(
        spark.range(1), invalid_cols, lambda texts: [texts], "echo string"
    )
    assert result.first()["echo"] == "a�b"


def test_examples_with_null_or_nan_are_dropped(spark):
    rows = [("rated", 1.0), ("unrated", None), ("not a number", np.nan), (None, 0.0)]
    labelled_df = create_small_df(spark, rows, "text string, label double")
    assert collect_examples(labelled_df, max_rows=10, max_bytes=1_000) == (
        ["rated"],
        [1.0],
    )


def test_minimize_rejects_non_finite_objective():
    with pytest.raises(ValueError, match="finite"):
        minimize(lambda x: (np.nan, x), np.ones(2), max_steps=5)
