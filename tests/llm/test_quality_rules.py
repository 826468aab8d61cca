"""Tests for the quality rule cascade, with text metrics checked against a Python reference."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import octet_length, raise_error

from jamflow.llm.quality_rules import (
    BASE_MEASURES,
    RULES,
    Rule,
    RuleEstimate,
    apply_rules,
    document_rule_verdicts,
    estimate_rules,
    order_rules,
    run_cascade,
)
from jamflow.llm.text_measures import n_repeat_words, n_words
from jamflow.sources.tables import load_table
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

WORDS = generate_text(1, 60).split()
TEXTS_BY_FAILED_RULE = {
    None: " ".join(WORDS[:50]),
    "too_few_words": " ".join(WORDS[:49]),
    "repeated_words": " ".join(WORDS + WORDS[:21]),
    "short_words": " ".join(word[:2] for word in WORDS),
    "long_words": " ".join(word * 4 for word in WORDS),
    "symbols": "# ".join(WORDS),
    "letterless_words": " ".join([*WORDS, *map(str, range(1_000, 1_016))]),
    "shouting": " ".join(WORDS).upper(),
    "repeated_lines": ("x" * 130 + "\n") * 3 + " ".join(WORDS),
    "bullet_list": "\n".join(f" • {generate_text(n, 10)}" for n in range(6)),
    "teasers": "\n".join(f"{generate_text(n, 10)}... " for n in range(6)),
}


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng, alphabet = Random(0), [*"aab😀#< \u0085", *" \n" * 3, *"\t\v\f\r"]
    rows = [
        (n, "".join(rng.choices(alphabet, k=n))) for n in range(200)
    ] + edge_case_rows()
    rows += [(200 + n, "la " * n) for n in (1, 2, 3, 4, 20_000)]
    result = collect_and_check_passthrough(
        apply_rules(make_documents_df(spark, rows), RULES, report=BASE_MEASURES)
    )
    assert len(result) == len(rows)
    for row in result:
        assert tuple(row[m.__name__] for m in BASE_MEASURES) == reference_metrics(
            row["text"] or ""
        )


def test_each_rule_rejects_its_target_and_filtering_is_order_independent(spark):
    docs_df = make_documents_df(spark, list(enumerate(TEXTS_BY_FAILED_RULE.values())))
    assert (
        dict(apply_rules(docs_df, RULES).select("rejected_by", "text").collect())
        == TEXTS_BY_FAILED_RULE
    )
    assert apply_rules(docs_df, RULES[::-1]).where("kept").select(
        "doc_id"
    ).collect() == [(0,)]


def test_cascade_short_circuits_after_first_failed_rule(spark):
    def raise_if_evaluated(text):
        return raise_error(text).cast("long")

    rules = [
        Rule("short", n_words, at_least=50),
        Rule("never", raise_if_evaluated, at_most=0),
    ]
    assert (
        apply_rules(make_documents_df(spark, [(1, "few")]), rules).first()[
            "rejected_by"
        ]
        == "short"
    )


def test_rules_are_ordered_by_rejections_per_cost():
    rule_stats = {0: (0.5, 1_000), 1: (0.1, 10), 2: (0, 50), 3: (0, 5)}
    estimates = [RuleEstimate(RULES[n], *stats) for n, stats in rule_stats.items()]
    assert order_rules(estimates) == [RULES[n] for n in (1, 0, 3, 2)]


def test_estimates_rule_selectivity_and_cost(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 3_000) * (1 + n % 2)) for n in range(20)]
    )
    rules = [
        Rule("costly", n_repeat_words, at_most=100),
        Rule("cheap", octet_length, at_most=0),
    ]
    costly, cheap = estimate_rules(docs_df, rules)
    assert (costly.rejection_rate, cheap.rejection_rate) == (0.5, 1)
    assert costly.nanoseconds > cheap.nanoseconds > 0


def test_keeps_high_quality_sample_documents_without_python_udfs_or_shuffles(
    spark, medium_dir, capsys
):
    verdicts_df = document_rule_verdicts(spark, medium_dir)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    result_pdf = verdicts_df.join(
        load_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    failed = (result_pdf["n_words"] < 50) | (
        2 * result_pdf["n_repeat_words"] > result_pdf["n_words"]
    )
    assert (result_pdf["base_failed"] == failed).all() and not result_pdf["kept"][
        failed
    ].any()
    keep_rates = result_pdf[~failed].groupby("quality")["kept"].mean()
    assert keep_rates[0] == 0 and keep_rates[1] > 0.99


def test_empty_input_returns_no_rows(spark):
    assert run_cascade(make_documents_df(spark, [])).collect() == []
