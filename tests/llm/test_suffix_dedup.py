"""Tests for repeated substring detection and removal against brute-force references."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jamflow.llm.interval_tree import (
    LEFT_DIVERSE,
    build_enhanced_suffix_array,
    find_maximal_intervals,
)
from jamflow.llm.repeat_groups import find_maximal_repeats
from jamflow.llm.suffix_dedup import documents_without_repeats, remove_repeats
from jamflow.llm.suffix_tiles import Tiling, find_shared_tiles
from jamflow.sources.tables import load_table
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def removed_by_brute_force(
    texts: list[bytes], length: int
) -> dict[bytes, tuple[list, bytes]]:
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    results = {}
    for text in texts:
        spans = []
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and pos <= spans[-1][1] else pos,
                        pos + length,
                    )
                )
        removed_positions = {pos for start, end in spans for pos in range(start, end)}
        results[text] = spans, bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )
    return results


def passages_by_brute_force(texts: list[bytes], length: int) -> dict[bytes, list]:
    def get_word_ngrams(text: bytes) -> list[tuple]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text)
        return [
            tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)
        ]

    ngram_counts = Counter(ngram for text in texts for ngram in get_word_ngrams(text))
    results = {}
    for text in texts:
        results[text] = spans = []
        for pos, ngram in enumerate(get_word_ngrams(text)):
            if ngram_counts[ngram] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and pos <= spans[-1][1] else pos,
                        pos + length,
                    )
                )
    return results


def repeats_by_brute_force(texts: list[bytes], min_length: int) -> set[tuple]:
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].append((doc_id, start))

    def is_diverse(neighbours: set[bytes]) -> bool:
        return len(neighbours) > 1 or b"" in neighbours

    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_diverse({texts[n][:pos][-1:] for n, pos in occurrences})
        and is_diverse({texts[n][pos + len(substring) :][:1] for n, pos in occurrences})
    }


def make_overlapping_texts(count: int, length: int) -> list[str]:
    """Return mutated slices of one string over a two-letter alphabet, so repeats overlap and nest."""
    rng = Random(1)
    source = rng.choices("aé", k=2 * length)
    slices = (source[rng.randrange(length) :][:length] for _ in range(count))
    return [
        "".join(c if rng.random() > 0.03 else "x" for c in chars) for chars in slices
    ]


@settings(max_examples=200)
@given(
    st.lists(st.text("ab", max_size=14), max_size=4),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_full_and_chunked_scans_find_all_maximal_repeats(texts, min_length, chunk_size):
    texts = [text.encode() for text in texts]
    suffix_array = sorted(
        (t[pos:], n, pos) for n, t in enumerate(texts) for pos in range(len(t))
    )
    preceding_bytes = [
        texts[n][pos - 1] if pos else LEFT_DIVERSE for _, n, pos in suffix_array
    ]
    entries = list(
        build_enhanced_suffix_array(
            [suffix for suffix, _, _ in suffix_array], preceding_bytes
        )
    )
    all_intervals = sorted(find_maximal_intervals(entries, min_length))
    actual = {
        (i.length, frozenset(s[1:] for s in suffix_array[i.first : i.last + 1]))
        for i in all_intervals
    }
    assert actual == repeats_by_brute_force(texts, min_length)

    chunk_intervals, boundary_entries = [], []
    for start in range(0, len(entries), chunk_size):
        chunk_intervals += find_maximal_intervals(
            entries[start : start + chunk_size], min_length, boundary_entries
        )
    assert (
        sorted(
            [*chunk_intervals, *find_maximal_intervals(boundary_entries, min_length)]
        )
        == all_intervals
    )


def test_removal_matches_brute_force_on_edge_cases_and_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr("jamflow.llm.suffix_tiles.TILES_PER_KEY", 4)
    at_threshold = "<" + generate_text(1)[:28] + ">"
    below_threshold = "[" + generate_text(2)[:27] + "]"
    halves = generate_text(3)[:20], generate_text(4)[:20]
    texts = [
        f"{n}{passage}{n}"
        for n in range(2)
        for passage in (at_threshold, below_threshold)
    ]
    texts += [*halves, "".join(halves), "abc" * 40, *make_overlapping_texts(40, 120)]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = removed_by_brute_force([(text or "").encode() for _, text in rows], 30)

    result = collect_and_check_passthrough(
        remove_repeats(make_documents_df(spark, rows), min_length=30)
    )

    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[
            (row["text"] or "").encode()
        ]
        assert row["kept_text"] == row["kept_bytes"].decode(errors="replace")


def test_groups_contain_all_occurrences_of_each_maximal_repeat(spark):
    texts = [
        *make_overlapping_texts(7, 45),
        "abc" * 9,
        "",
        generate_text(1, 12),
        generate_text(1, 12),
    ]
    groups = defaultdict(set)
    for row in find_maximal_repeats(
        make_documents_df(spark, [*enumerate(texts), (99, None)]), 12
    ).collect():
        groups[row["group_id"], row["length"]].add((row["doc_id"], row["start"]))
    actual = {
        (length, frozenset(occurrences)) for (_, length), occurrences in groups.items()
    }
    assert actual == repeats_by_brute_force([text.encode() for text in texts], 12)


def test_passage_shared_by_all_documents_creates_no_hot_key(spark, monkeypatch):
    monkeypatch.setattr("jamflow.llm.suffix_tiles.TILES_PER_KEY", 25)
    rows = [
        (
            n,
            f"{generate_text(n, 8)} {generate_text(0, 20)} {generate_text(n + 1000, 8)}",
        )
        for n in range(1, 301)
    ]
    texts_df = make_documents_df(spark, rows).selectExpr(
        "doc_id AS doc", "CAST(text AS binary) AS text"
    )
    variants = set(
        find_shared_tiles(texts_df, Tiling(40)).select("key", "variant").collect()
    )
    assert max(Counter(key for key, _ in variants).values()) <= 25


def test_retiling_only_texts_with_hot_keys_matches_full_retiling(spark, monkeypatch):
    monkeypatch.setattr("jamflow.llm.suffix_tiles.TILES_PER_KEY", 4)
    rows = [
        (n, f"{generate_text(n, 8)} {generate_text(0 if n % 2 else n // 4 + 100, 20)}")
        for n in range(1, 61)
    ]
    texts_df = make_documents_df(spark, rows).selectExpr(
        "doc_id AS doc", "CAST(text AS binary) AS text"
    )
    partially_retiled = find_shared_tiles(texts_df, Tiling(40)).collect()
    monkeypatch.setattr("jamflow.llm.suffix_tiles.TEXT_BUCKETS", 1)
    assert Counter(partially_retiled) == Counter(
        find_shared_tiles(texts_df, Tiling(40)).collect()
    )


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = dict(
        load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = removed_by_brute_force([text.encode() for text in texts.values()], 400)
    passages = passages_by_brute_force([text.encode() for text in texts.values()], 51)
    result = documents_without_repeats(spark, small_dir).collect()
    assert len(result) == len(texts) and any(row["n_removed"] for row in result)
    for doc_id, *stats, n_repeated_words in result:
        spans, kept_bytes = expected[text := texts[doc_id].encode()]
        assert stats == [
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ]
        assert n_repeated_words == sum(end - start for start, end in passages[text])


def test_removal_threshold_uses_byte_length_not_word_count(spark):
    sizes = [330, 399, 400, 401, 900]
    passages = [generate_text(size, 200)[:size] for size in sizes]
    assert all(len(passage.split()) > 50 for passage in passages)
    texts = [
        f"{generate_text(2 * n + copy)}{delimiter}{passage}{delimiter}{generate_text(100 + 2 * n + copy)}"
        for n, passage in enumerate(passages)
        for copy, delimiter in enumerate("<>")
    ]
    result_df = remove_repeats(
        make_documents_df(spark, [*enumerate([*texts, generate_text(99)])])
    )
    removed_byte_counts = [
        sum(end - start for start, end in row["removed_spans"])
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert removed_byte_counts == [0, 0, 0, 0, 400, 400, 401, 401, 900, 900, 0]


def test_reports_repeats_over_fifty_words_even_below_removal_threshold(spark, tmp_path):
    texts = [
        f"{generate_text(2 * n_words + copy)}{delimiter} {generate_text(n_words, n_words)} {delimiter}{generate_text(4 * n_words + copy + 2)}"
        for n_words in (50, 51, 55, 120)
        for copy, delimiter in enumerate("<>")
    ]
    docs_df = make_documents_df(spark, [*enumerate([*texts, generate_text(0)])])
    docs_df.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    result = documents_without_repeats(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row["n_repeated_words"] for row in result] == [
        0,
        0,
        51,
        51,
        55,
        55,
        120,
        120,
        0,
    ]
    assert [row["doc_id"] for row in result if row["n_removed"]] == [6, 7]


def test_repeated_words_match_brute_force_on_edge_cases_and_skewed_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("jamflow.llm.suffix_tiles.TILES_PER_KEY", 4)
    rng = Random(2)
    halves = (generate_text(3, 20), generate_text(4, 20))
    separators = [" ", "  ", "\t", "\r\n", "\v\f"]
    texts = [
        "".join(c + rng.choice(separators) for c in text)
        for text in make_overlapping_texts(40, 120)
    ]
    texts += [*halves, " ".join(halves), "a b c " * 40, "a " * 500]
    texts += [
        generate_text(5, 30),
        generate_text(5, 30) + "s",
        generate_text(5, 30).replace(" ", "\xa0", 1),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    encoded = [(text or "").encode() for _, text in rows]
    passages = passages_by_brute_force(encoded, 30)
    removed = removed_by_brute_force(encoded, 60)

    result = collect_and_check_passthrough(
        remove_repeats(make_documents_df(spark, rows), min_length=60, min_words=30)
    )

    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        assert row["repeated_words"] == passages[text := (row["text"] or "").encode()]
        assert (row["removed_spans"], row["kept_bytes"]) == removed[text]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_empty_input_with_min_words_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, []), min_words=51).collect() == []


def test_tiling_rejects_min_length_too_short_for_anchor():
    with pytest.raises(ValueError, match="min_length"):
        Tiling(2)
