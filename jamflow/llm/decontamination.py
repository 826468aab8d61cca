"""Detect benchmark contamination in documents, including items whose parts are reordered.

A *seed* is an n-gram of ``min_match`` words. Documents and benchmark items are joined on their
seeds, and pairs that share enough seeds are compared by greedy string tiling. An item has leaked if
the tiles cover enough of its words. Matching ignores case, punctuation and whitespace.

Because tiles consist of shared seeds, each task reduces its documents to the words of the seeds
that pass a Bloom filter of the benchmark, and only these excerpts are shuffled. The filter size is
bounded, so the benchmark itself can be arbitrarily large.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from jamflow.llm.corpus import (
    join_results,
    select_keyed_texts,
    load_documents,
    unique_column_name,
)
from jamflow.llm.string_tiling import GAP, find_greedy_tiles
from jamflow.llm.tasks import rows_to_columns, compute_columns, expand_texts
from jamflow.llm.words import RangeHashes, Words, folded
from jamflow.operators import joins
from jamflow.scratch import materialize
from jamflow.sources.tables import load_table

# Maximum number of 64-bit blocks in the Bloom filter: 32 MB, enough for 30 million seeds.
MAX_FILTER_BLOCKS = 1 << 22

# Each seed sets three bits in one block. These shifts extract their indices from the seed hash.
_BIT_SHIFTS, _BLOCK_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class ContaminationRule:
    """An item has leaked if matches of at least ``min_match`` words cover ``min_coverage`` of it."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of the benchmark items in each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak holds the ``item_id``, the
    ``coverage`` and the ``spans`` of its tiles as code point offsets into the document. Clean
    documents get an empty array. Items with fewer than ``min_match`` words, including null or
    empty ones, never match. Duplicate items count once.
    """
    leak = struct(col("item.id").alias("item_id"), "coverage", "spans")
    leaks = _find_leaks(select_keyed_texts(docs, id_col, text_col), benchmark, rule)
    leaks = leaks.groupBy("doc").agg(sort_array(collect_list(leak)).alias("leaks"))
    return join_results(docs, leaks, id_col, text_col).withColumns(
        {"contaminated": col("leaks").isNotNull(), "leaks": coalesce("leaks", array())}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the rest unchanged."""
    leaked_col = unique_column_name(docs, "leaked")
    leaks = _find_leaks(select_keyed_texts(docs, id_col, text_col), benchmark, rule)
    leaks = leaks.select("doc", lit(True).alias(leaked_col)).distinct()
    return (
        join_results(docs, leaks, id_col, text_col)
        .filter(col(leaked_col).isNull())
        .drop(leaked_col)
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status and leaked items, with coverage and spans."""
    benchmark = load_table(spark, data_dir, "benchmark")
    return flag_contamination(load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_leaked_items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("max_coverage"),
        "leaks",
    )


def _find_leaks(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per ``doc`` and leaked ``item``, with its ``coverage`` and ``spans``."""
    items = compute_columns(
        select_keyed_texts(benchmark, "item_id", "text").distinct(),
        [col("text")],
        partial(_hash_words_and_seeds, min_match=rule.min_match),
        "item_words array<long>, seeds array<long>",
    )
    items = materialize(items.drop("text").withColumnRenamed("doc", "item"), "items")
    excerpts = expand_texts(
        texts,
        partial(
            _extract_excerpts,
            min_match=rule.min_match,
            bloom=_build_bloom_filter(items),
        ),
        "words array<long>, starts array<long>, ends array<long>, seeds array<long>",
    )
    excerpts = materialize(excerpts.dropDuplicates(["doc"]), "excerpts")
    pairs = materialize(_find_candidate_pairs(excerpts, items, rule), "candidates")
    pairs_with_items = joins.salted_lookup(pairs, items.drop("seeds"), ["item"])
    scored_pairs = compute_columns(
        pairs_with_items.join(excerpts, "doc"),
        [col(name) for name in ("words", "starts", "ends", "item_words")],
        lambda *columns: rows_to_columns(
            map(partial(_compute_coverage, min_match=rule.min_match), *columns), 2
        ),
        "coverage double, spans array<struct<start: long, end: long>>",
    )
    leaks = scored_pairs.filter(col("coverage") >= rule.min_coverage)
    # Materialize so the planner sees how small the result is and can avoid shuffling the documents.
    return materialize(leaks.select("doc", "item", "coverage", "spans"), "leaks")


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the pairs that share enough seeds to reach ``min_coverage``, with no false negatives.

    A seed covers at most ``min_match`` words, which gives the minimum number of shared seeds an
    item requires (``needed``). Up to ``needed - 1`` seed occurrences can be pruned if the threshold
    is lowered to match. Each item prunes the seeds it shares with the most other items, so that
    common template text does not pair every item with every document.
    """
    required_words = floor(size("item_words") * rule.min_coverage)
    required_seeds = greatest(ceil(required_words / rule.min_match), lit(1)).alias(
        "needed"
    )
    seeds = items.select("item", required_seeds, explode("seeds").alias("seed"))
    seeds = seeds.groupBy("item", "needed", "seed").agg(count("*").alias("uses"))
    seed_frequencies = joins.key_counts(seeds, ["seed"]).withColumn(
        "popularity", col("n")
    )
    frequency_window = Window.partitionBy("item").orderBy(desc("popularity"), "seed")
    is_pruned = (col("popularity") > 1) & (
        F.sum("uses").over(frequency_window) < col("needed")
    )
    seeds = joins.salted_lookup(seeds, seed_frequencies, ["seed"], seed_frequencies)
    seeds = seeds.withColumn("spared", is_pruned)
    pruned_count = F.sum(col("uses") * col("spared").cast("int")).over(
        Window.partitionBy("item")
    )
    seed_index = seeds.withColumn("needed", col("needed") - pruned_count).filter(
        "NOT spared"
    )

    probes = excerpts.select("doc", explode(array_distinct("seeds")).alias("seed"))
    counts = joins.key_counts(probes, ["seed"])
    probes, seed_index, join_keys = joins.salt_hot_keys(
        probes, seed_index, ["seed"], counts, joins.ROWS_PER_SLICE
    )
    overlaps = (
        probes.join(seed_index, join_keys)
        .groupBy("doc", "item", "needed")
        .agg(F.sum("uses").alias("n"))
    )
    return overlaps.filter("n >= needed").select("doc", "item")


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(explode("seeds").alias("seed"))
    n_blocks = min(1 << (4 * seeds.count()).bit_length(), MAX_FILTER_BLOCKS)
    block_index = (
        shiftrightunsigned("seed", _BLOCK_SHIFT).bitwiseAND(n_blocks - 1).alias("block")
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    blocks = (
        seeds.groupBy(block_index).agg(expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
    )
    bloom = np.zeros(n_blocks, dtype=np.int64)
    bloom[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom


def _compute_seeds(
    words: Words, min_match: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the index of each seed's first word, and the seed hashes."""
    hashes = words.hashes()
    last_word_rows = words.row[min_match - 1 :]
    seed_starts = np.flatnonzero(words.row[: len(last_word_rows)] == last_word_rows)
    seeds = RangeHashes(hashes)(seed_starts, seed_starts + min_match)
    return hashes.view(np.int64), seed_starts, seeds.view(np.int64)


def _hash_words_and_seeds(texts: list[str], min_match: int) -> list[pa.Array]:
    words = Words(texts, folded)
    rows = np.arange(len(texts))
    hashes, seed_starts, seeds = _compute_seeds(words, min_match)
    return [
        _group_by_row(hashes, words.row, rows),
        _group_by_row(seeds, words.row[seed_starts], rows),
    ]


def _extract_excerpts(texts: list[str], min_match: int, bloom: np.ndarray) -> list:
    """Return the matching seeds, their words and word offsets for each text with a Bloom hit."""
    words = Words(texts, folded)
    hashes, seed_starts, seeds = _compute_seeds(words, min_match)
    blocks = bloom[seeds >> _BLOCK_SHIFT & len(bloom) - 1]
    is_hit = np.all(
        [blocks >> (seeds >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
    )
    seed_starts, seeds = seed_starts[is_hit], seeds[is_hit]
    covered_indices = np.unique(seed_starts[:, None] + np.arange(min_match))
    gap_positions = np.flatnonzero(np.diff(covered_indices) > 1) + 1
    # Repeat the index of the word before each gap as a placeholder for the GAP marker.
    word_indices = np.insert(
        covered_indices, gap_positions, covered_indices[gap_positions - 1]
    )
    word_rows = words.row[word_indices]
    rows = np.unique(word_rows)
    offsets = words.offsets[word_rows]
    return [
        rows,
        _group_by_row(
            np.insert(hashes[covered_indices], gap_positions, GAP), word_rows, rows
        ),
        _group_by_row(words.starts[word_indices] - offsets, word_rows, rows),
        _group_by_row(words.ends[word_indices] - offsets, word_rows, rows),
        _group_by_row(seeds, words.row[seed_starts], rows),
    ]


def _group_by_row(
    values: np.ndarray, value_rows: np.ndarray, rows: np.ndarray
) -> pa.Array:
    """Group ``values`` into one list per entry of ``rows``. ``value_rows`` must be ascending."""
    offsets = np.append(np.searchsorted(value_rows, rows), len(values))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _compute_coverage(
    words: list, starts: list, ends: list, item_words: list, min_match: int
) -> tuple:
    tiles = find_greedy_tiles(item_words, words, min_match)
    spans = sorted(
        (starts[tile.in_text], ends[tile.in_text + tile.length - 1]) for tile in tiles
    )
    return sum(tile.length for tile in tiles) / len(item_words), spans
