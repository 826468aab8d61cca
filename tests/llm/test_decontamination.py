"""Tests for benchmark decontamination, with a brute-force reference for greedy string tiling."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from jamflow.llm.decontamination import (
    document_contamination,
    drop_contaminated,
    flag_contamination,
)
from jamflow.llm.string_tiling import find_greedy_tiles
from jamflow.sources.tables import load_table, create_small_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

BENCHMARK_WORDS = generate_text(1, 30).split()


def tiles_by_brute_force(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p: int, t: int) -> int:
        pairs = enumerate(zip(pattern[p:], text[t : t + len(pattern)]))
        return next(
            (n for n, (a, b) in pairs if a != b), min(len(pattern) - p, len(text) - t)
        )

    while True:
        starts = [
            (p, t) for p, a in enumerate(pattern) for t, b in enumerate(text) if a == b
        ]
        p, t = max(starts, key=lambda start: match_length(*start), default=(0, 0))
        if (length := match_length(p, t)) < min_match:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length], text[t : t + length] = [-1] * length, [-2] * length


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


@settings(max_examples=200)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_tiles_match_brute_force(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == tiles_by_brute_force(
        pattern, text, min_match
    )


def test_repetitive_sequences_are_tiled_quickly():
    assert find_greedy_tiles([7] * 500, [7] * 100_000, 4) == [(0, 0, 500)]


def test_detects_reordered_reformatted_and_partial_leaks(spark, like_a_cluster):
    template = "Which of the following answers is the right one"
    questions = [(10 + n, f"{template} {generate_text(10 + n, 11)}") for n in range(4)]
    items = [(1, " ".join(BENCHMARK_WORDS))] * 2 + [
        (2, None),
        (3, ""),
        (4, "too short"),
        *questions,
    ]
    item_text = " ".join(BENCHMARK_WORDS)
    rows = [
        (1, f"🦜 {item_text}. {generate_text(2)}"),
        (
            2,
            " filler ".join(
                " ".join(BENCHMARK_WORDS[i : i + 5]) for i in (25, 10, 0, 20, 5, 15)
            ),
        ),
        (3, ",\n".join(BENCHMARK_WORDS).upper()),
        (4, " ".join(BENCHMARK_WORDS[:15])),
        (5, " ".join(BENCHMARK_WORDS[:14])),
        (6, " ".join(BENCHMARK_WORDS[:10] * 3)),
        (7, " ".join(reversed(BENCHMARK_WORDS))),
        (8, f"{template} too short"),
        (9, f"{generate_text(11, 4)} {template}"),
        (None, item_text),
        (None, item_text),
        *edge_case_rows(),
    ]

    result = collect_and_check_passthrough(
        flag_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    )

    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert all(row["contaminated"] == bool(row["leaks"]) for row in result)
    leaks = Counter(
        (row["doc_id"], *leak[:2]) for row in result for leak in row["leaks"]
    )
    full_matches = [(doc_id, 1, 1.0) for doc_id in (1, 2, 3, None, None)]
    assert leaks == Counter([*full_matches, (4, 1, 0.5), (9, 11, 0.65)])
    (first_doc,) = (row for row in result if row["doc_id"] == 1)
    assert first_doc["leaks"][0]["spans"] == [(2, 2 + len(item_text))]


def test_flags_sample_documents_containing_benchmark_items(spark, small_dir):
    def load_normalized(table: str) -> dict[int, str]:
        rows = load_table(spark, small_dir, table).collect()
        return {
            row[0]: " ".join(re.findall(r"\w+", row["text"].lower())) for row in rows
        }

    items = load_normalized("benchmark").values()
    expected = {
        n
        for n, text in load_normalized("documents").items()
        if any(item in text for item in items)
    }
    result = document_contamination(spark, small_dir).collect()
    assert (
        expected
        and {row["doc_id"] for row in result if row["max_coverage"] == 1} == expected
    )
    assert sum(row["contaminated"] for row in result) <= len(expected) + 2


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, " ".join(BENCHMARK_WORDS))])
    items = make_benchmark_df(spark, [(1, " ".join(BENCHMARK_WORDS))])
    assert drop_contaminated(docs, items.limit(0)).collect() == docs.collect()
    assert flag_contamination(docs.limit(0), items).collect() == []
