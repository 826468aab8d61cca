"""Finding and masking personal data.

Patterns find what has the standard form. A character-level tagger reads every text in full as well
and adds what they miss, such as a disguised address, a local phone number or a mistyped card
number. The tagger has a few thousand weights and travels with the tasks; nothing is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from jamflow.functions.columns import named
from jamflow.llm.corpus import (
    collect_examples,
    sample_labelled_texts,
    load_documents,
    text_or_empty,
    unique_column_name,
)
from jamflow.llm.pii_examples import (
    generate_labelled_passages,
    extract_matched_passages,
)
from jamflow.llm.pii_patterns import PII_KINDS, Span, pattern_spans
from jamflow.llm.span_tagger import SpanTagger, fit_tagger
from jamflow.llm.tasks import rows_to_columns, compute_columns
from jamflow.sources.tables import create_small_df

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def generate_weak_labels(
    docs: DataFrame,
    passages: int = 8_000,
    max_documents: int = 2_000,
    max_bytes: int = 8_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``text`` and ``spans`` to fit a tagger on.

    They are made from at most ``max_documents`` texts and ``max_bytes`` bytes, drawn by id.
    """
    corpus = docs.select(
        named(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    sample = sample_labelled_texts(
        corpus, corpus.withColumn("label", lit(0)), max_documents
    )
    texts, _ = collect_examples(sample, max_documents, max_bytes)
    rows = [
        *extract_matched_passages(texts),
        *generate_labelled_passages(texts, passages),
    ]
    return create_small_df(
        docs.sparkSession, rows, f"text string, spans {_SPANS_SCHEMA}"
    )


def find_pii(docs: DataFrame, tagger: SpanTagger, text_col: str = "text") -> DataFrame:
    """Add ``pattern_spans``, and ``spans``: those and the tagger's, in code points and by start.

    A span of the tagger that touches no match is added as it is; matches always stay. A null or
    empty text has empty lists.
    """
    return compute_columns(
        docs,
        [text_or_empty(text_col)],
        lambda texts: rows_to_columns(
            map(_combine_spans, texts, tagger.spans(texts)), 2
        ),
        f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
    )


def redact_pii(
    docs: DataFrame, tagger: SpanTagger, text_col: str = "text"
) -> DataFrame:
    """Replace each span in the text by its kind, as in ``<EMAIL>``. A null text stays null.

    Spans that overlap become one mask, named after the first.
    """

    def mask(texts: list[str]) -> list[list[str | None]]:
        found = map(_combine_spans, texts, tagger.spans(texts))
        return [
            [
                _mask_spans(text, spans) if spans else None
                for text, (_, spans) in zip(texts, found)
            ]
        ]

    changed = unique_column_name(docs, "masked")
    masked = compute_columns(docs, [text_or_empty(text_col)], mask, f"{changed} string")
    return masked.withColumn(text_col, coalesce(changed, named(text_col))).drop(changed)


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data the patterns find in each document, and where all of it lies."""
    docs = load_documents(spark, data_dir)
    found = find_pii(docs, fit_tagger(generate_weak_labels(docs)))
    kinds = col("pattern_spans.kind")
    counts = {kind: size(kinds) - size(array_remove(kinds, kind)) for kind in PII_KINDS}
    return found.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(_listed("pattern_spans"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def _listed(spans: str) -> Column:
    return concat_ws(
        ",", transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
    )


def _combine_spans(text: str, tagged: Sequence[Span]) -> tuple[list[Span], list[Span]]:
    matches = pattern_spans(text)
    taken = {place for span in matches for place in range(span.start, span.end)}
    added = [span for span in tagged if taken.isdisjoint(range(span.start, span.end))]
    return matches, sorted([*matches, *added], key=lambda span: span.start)


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
