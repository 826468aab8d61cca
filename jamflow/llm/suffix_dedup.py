"""Exact substring deduplication across a corpus (Lee et al., 2022).

A single suffix array would be several times the size of the corpus. Instead, suffixes are
partitioned into tiles (see :mod:`jamflow.llm.suffix_tiles`), and each task builds only the slices
of the array where a maximal repeat can start. A stack-based scan of each slice's interval tree
yields the maximal repeats and all their occurrences (see :mod:`jamflow.llm.interval_tree`).

For removal, matching stops at each tile boundary and restarts in the next tile. This covers the
same bytes while keeping the work linear in corpus size. :mod:`jamflow.llm.repeat_groups` extends
each repeat to its full length instead.

A passage of more than 50 short words can fall below the byte threshold for removal. The same search
detects these passages by treating each word as one symbol.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, repeat
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    size,
    struct,
    when,
)

from jamflow.llm.corpus import (
    join_results,
    select_keyed_texts,
    load_documents,
    text_or_empty,
)
from jamflow.llm.interval_tree import (
    LEFT_DIVERSE,
    Symbols,
    build_enhanced_suffix_array,
    find_maximal_intervals,
)
from jamflow.llm.suffix_tiles import Tiling, WordTiling, find_shared_tiles
from jamflow.llm.tasks import rows_to_columns, compute_columns, map_rows
from jamflow.operators.joins import salted_lookup

MIN_LENGTH = 400
MIN_WORDS = 51

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"

Span = tuple[int, int]


class _Tile(NamedTuple):
    variant: int
    copies: int
    anchor: int
    left: int
    text: Symbols


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Adds ``removed_spans`` (the merged byte ranges removed), ``kept_bytes`` and ``kept_text``, where
    a partially removed character becomes U+FFFD. All occurrences are removed, including overlapping
    ones and those within a single document. Duplicate rows count as copies. Matches never cross
    document boundaries.

    If ``min_words`` is set, also adds ``repeated_words``: the merged word ranges covered by
    repeated passages of at least that many words, ignoring whitespace differences. These spans use
    zero-based word offsets and do not affect what is removed.
    """
    repeats = find_repeats_by_tile(
        docs,
        min_length,
        id_col,
        text_col,
        restart_in_each_tile=True,
        min_words=min_words,
    )
    last_copy_start = col("start") + (col("copies") - 1) * col("windows")
    span = array(col("start") + col("span.start"), last_copy_start + col("span.end"))
    span_cols = (
        ["removed_spans"] if min_words is None else ["removed_spans", "repeated_words"]
    )
    span_aggs = (
        collect_set(when(col("unit") == unit, span)) for unit in range(len(span_cols))
    )
    spans = repeats.groupBy("doc").agg(*span_aggs).toDF("doc", *span_cols)
    deduplicated = compute_columns(
        join_results(docs, spans, id_col, text_col),
        [text_or_empty(text_col).cast("binary"), *map(col, span_cols)],
        lambda *columns: rows_to_columns(map(_remove_spans, *columns), len(columns)),
        ", ".join(
            [*(f"{name} {_SPANS_SCHEMA}" for name in span_cols), "kept_bytes binary"]
        ),
    )
    return deduplicated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def find_repeats_by_tile(
    docs: DataFrame,
    min_length: int,
    id_col: str,
    text_col: str,
    restart_in_each_tile: bool,
    min_words: int | None = None,
) -> DataFrame:
    """Return one row per shared tile and ``span`` in it that starts a maximal repeat.

    Identical tiles are read and scanned only once, so heavy duplication does not create a hot key.
    ``unit`` is 0 for byte tiles and 1 for word tiles, which are included if ``min_words`` is set.
    """
    tilings = [
        Tiling(min_length),
        *([] if min_words is None else [WordTiling(min_words)]),
    ]
    texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "text", col("text").cast("binary")
    )
    tiles = reduce(
        DataFrame.unionByName,
        (
            find_shared_tiles(texts, tiling).withColumn("unit", lit(i))
            for i, tiling in enumerate(tilings)
        ),
    )
    variants = tiles.groupBy("key", "unit", "variant").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("doc", "start", "windows", "anchor")).alias("first"),
    )
    request = array(
        "key",
        "unit",
        "variant",
        "copies",
        "first.start",
        "first.windows",
        "first.anchor",
    )
    requests = variants.groupBy("first.doc").agg(
        collect_list(request).alias("requests")
    )
    sources = join_results(docs, requests, id_col, text_col).filter(
        "requests IS NOT NULL"
    )
    distinct_tiles = map_rows(
        sources.select(
            text_or_empty(text_col).cast("binary").alias("text"), "requests"
        ),
        partial(_read_tiles, tilings=tilings),
        "key long, unit int, variant long, copies long, anchor int, lead int, text binary",
    )
    repeat_spans = map_rows(
        distinct_tiles.repartition("key").sortWithinPartitions("key", "unit"),
        partial(_scan_keys, tilings=tilings, restart=restart_in_each_tile),
        f"key long, variant long, spans {_SPANS_SCHEMA}",
    )
    tiles_with_spans = salted_lookup(tiles, repeat_spans, ["key", "variant"]).filter(
        "spans IS NOT NULL"
    )
    return tiles_with_spans.withColumn("span", explode("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document duplication metrics and a checksum of the remaining bytes.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, removed or not.
    """
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeats(docs, min_words=MIN_WORDS)
    n_removed = _total_span_length("removed_spans")
    return deduplicated.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        _total_span_length("repeated_words").alias("n_repeated_words"),
    )


def _total_span_length(spans_col: str) -> Column:
    return expr(f"aggregate({spans_col}, 0L, (n, span) -> n + span.end - span.start)")


def _read_tiles(sources: Iterator[tuple], tilings: Sequence[Tiling]) -> Iterator[tuple]:
    """Yield each requested tile with its text, prefixed by the preceding byte or word, if any."""
    for text, requests in sources:
        units = [tiling.split(text) for tiling in tilings]
        for key, unit, variant, copies, start, windows, anchor in requests:
            tiling, prefix_len = tilings[unit], min(start, 1)
            tile_text = tiling.join(
                units[unit][
                    start - prefix_len : start + windows + tiling.min_length - 1
                ]
            )
            yield key, unit, variant, copies, anchor, prefix_len, tile_text


def _scan_keys(
    rows: Iterator[tuple], tilings: Sequence[Tiling], restart: bool
) -> Iterator[tuple]:
    for (key, unit), group in groupby(rows, itemgetter(0, 1)):
        tiling, tiles = tilings[unit], []
        for variant, copies, anchor, prefix_len, text in {row[2:] for row in group}:
            symbols = tiling.symbols(text)
            left_symbol = symbols[0] if prefix_len and not restart else LEFT_DIVERSE
            tiles.append(
                _Tile(variant, copies, anchor, left_symbol, symbols[prefix_len:])
            )
        spans_by_variant = defaultdict(list)
        for suffixes in _iter_left_diverse_slices(tiles, tiling.min_length):
            for variant, span in _find_longest_repeats(suffixes, tiling.min_length):
                spans_by_variant[variant].append(span)
        for variant, spans in spans_by_variant.items():
            yield key, variant, _merge_spans(spans) if restart else sorted(set(spans))


def _iter_left_diverse_slices(
    tiles: Iterable[_Tile], min_length: int
) -> Iterator[list[tuple]]:
    """Yield the suffix array slices whose suffixes are not all preceded by the same symbol.

    Suffixes can match only if they start at the same distance before the anchor. Read backwards
    from the anchor, the tiles diverge at only a few offsets, and each branching point gives one
    slice. Entries are ``(suffix, preceding symbol, tile variant, start offset)``. A tile with
    multiple copies is included twice.
    """
    expanded_tiles = (tile for tile in tiles for _ in range(min(tile.copies, 2)))
    reversed_prefixes, tiles = zip(
        *sorted((tile.text[: tile.anchor][::-1], tile) for tile in expanded_tiles)
    )
    for interval in find_maximal_intervals(
        build_enhanced_suffix_array(reversed_prefixes, repeat(LEFT_DIVERSE)),
        min_length=0,
    ):
        yield sorted(
            (text[start:], text[start - 1] if start else left_symbol, variant, start)
            for variant, _, anchor, left_symbol, text in tiles[
                interval.first : interval.last + 1
            ]
            if len(text) - (start := anchor - interval.length) >= min_length
        )


def _find_longest_repeats(
    entries: Sequence[tuple], min_length: int
) -> Iterator[tuple[int, Span]]:
    """Yield the tile variant and span of the longest maximal repeat starting at each suffix."""
    suffixes, left_symbols, variants, starts = rows_to_columns(entries, 4)
    lengths = [0] * len(entries)
    for interval in reversed(
        list(
            find_maximal_intervals(
                build_enhanced_suffix_array(suffixes, left_symbols), min_length
            )
        )
    ):
        lengths[interval.first : interval.last + 1] = [interval.length] * (
            interval.last - interval.first + 1
        )
    for variant, start, length in zip(variants, starts, lengths):
        if length:
            yield variant, (start, start + length)


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, *spans_by_unit: list | None) -> tuple:
    """Return the merged spans for each unit, followed by the text with the byte spans removed."""
    merged = [_merge_spans(spans or []) for spans in spans_by_unit]
    bounds = [0, *(offset for span in merged[0] for offset in span), len(text)]
    return *merged, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
