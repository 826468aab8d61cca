"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from jamflow.llm.simhash import (
    RangeJoin,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from jamflow.session import using_settings
from jamflow.sources.tables import create_small_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def groups_by_brute_force(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize(
    "join", [RangeJoin(), RangeJoin(2, segment_bits=8, bands=4)], ids=str
)
def test_range_join_preserves_connected_components_under_skew(spark, monkeypatch, join):
    monkeypatch.setattr("jamflow.llm.simhash.POINTS_PER_SLICE", 4)
    rng = Random(0)
    fingerprints = [0, -1, 2**63 - 1, *(Random(n).getrandbits(63) for n in range(5))]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = link_fingerprints(fingerprints_df, join).collect()
    assert reference_components(set(fingerprints), edges) == groups_by_brute_force(
        set(fingerprints), join.max_distance
    )


def test_groups_and_deduplicated_rows_match_brute_force(spark):
    rows = [
        (n, f"{generate_text(n % 3, 600)} {n}") for n in range(12)
    ] + edge_case_rows()
    rows += [
        (20, "Two WORDS"),
        (21, "two\twords"),
        (22, "É"),
        (23, "é"),
        (None, "two words"),
    ]
    fingerprints = {text: reference_fingerprint(text or "") for _, text in rows}
    groups = groups_by_brute_force(set(fingerprints.values()), 3)
    ids_by_group = {
        g: [n for n, t in rows if fingerprints[t] in g and n is not None]
        for g in groups.values()
    }
    canonical_ids = {
        text: min(ids_by_group[groups[value]], default=None)
        for text, value in fingerprints.items()
    }
    assert any(len(group) > 1 for group in ids_by_group)

    docs_df = make_documents_df(spark, rows)
    expected = [
        (n, f"{fingerprints[text]:016x}", canonical_ids[text]) for n, text in rows
    ]
    assert Counter(find_near_duplicate_groups(docs_df).collect()) == Counter(expected)
    deduplicated = Counter(
        row[:2] for row in collect_and_check_passthrough(drop_near_duplicates(docs_df))
    )
    assert deduplicated == Counter(
        {(n, text) for n, text in rows if n == canonical_ids[text]}
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_rejects_too_few_bands_for_max_distance():
    with pytest.raises(ValueError, match="bands"):
        RangeJoin(max_distance=6)
