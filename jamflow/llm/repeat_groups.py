"""Find the full-length maximal repeats in a corpus, along with all their occurrences.

The per-tile scan identifies the suffixes that start a maximal repeat. Spark sorts only those
suffixes into a global enhanced suffix array. Each task scans one range partition of the array, and
a second pass closes the intervals that cross partition boundaries, so even a passage that occurs in
a third of all documents is distributed across tasks.

``n`` near-duplicates that each differ at a different position produce about ``n * n`` maximal
repeats. Cost scales with that output; :func:`jamflow.llm.suffix_dedup.remove_repeats` avoids this.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    sequence,
    substring,
    xxhash64,
)

from jamflow.functions.columns import named
from jamflow.llm.corpus import join_results
from jamflow.llm.interval_tree import (
    LEFT_DIVERSE,
    common_prefix,
    find_maximal_intervals,
)
from jamflow.llm.suffix_dedup import MIN_LENGTH, remove_repeats, find_repeats_by_tile
from jamflow.llm.tasks import compute_columns, map_rows
from jamflow.operators import joins
from jamflow.operators.ordering import with_row_index
from jamflow.scratch import materialize

_ENTRY_COLUMNS = ("family", "first", "last", "left", "length")
_SCAN_SCHEMA = (
    "family long, first long, last long, left int, length long, closed boolean"
)


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_length`` bytes.

    The columns are the repeat's ``group_id`` and ``length``, the document id, and the ``start``
    offset in UTF-8 bytes. Duplicate rows count as repeats, and each lists its own occurrences.
    """
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    suffixes = _find_leading_suffixes(texts, min_length)
    suffix_array = materialize(
        with_row_index(suffixes, ["suffix"], "rank"), "suffix-array"
    )
    intervals = _scan(_build_scan_entries(suffix_array, min_length), min_length)
    slice_size = lit(joins.ROWS_PER_SLICE)
    slices = intervals.withColumn(
        "from", explode(sequence("first", "last", slice_size))
    )
    ranks = sequence("from", least("last", col("from") + slice_size - 1))
    members = slices.repartition("from", "length").withColumn("rank", explode(ranks))
    group_id = concat_ws("+", "first", "length").alias("group_id")
    occurrences = members.join(suffix_array, "rank")
    return occurrences.select(group_id, "length", col("id").alias(id_col), "start")


def _find_leading_suffixes(texts: DataFrame, min_length: int) -> DataFrame:
    """Return suffixes that start a maximal repeat, truncated at the end of their repeated span."""
    tiles = find_repeats_by_tile(
        texts, min_length, "id", "text", restart_in_each_tile=False
    )
    copies = tiles.withColumn("copy", expr("explode(sequence(0, copies - 1))"))
    starts = expr("collect_set(start + copy * windows + span.start) AS starts")
    repeated_spans = remove_repeats(texts, min_length, "id", "text")
    repeat_starts = join_results(
        repeated_spans, copies.groupBy("doc").agg(starts), "id", "text"
    ).selectExpr(
        "id",
        "CAST(text AS binary) AS bytes",
        "removed_spans",
        "explode(starts) AS start",
    )
    end_expr = "filter(removed_spans, run -> run.end > start)[0].end"
    prev_byte_expr = "CAST(conv(hex(substring(bytes, start, 1)), 16, 10) AS int)"
    suffixes = repeat_starts.selectExpr(
        "id",
        "start",
        f"IF(start = 0, {LEFT_DIVERSE}, {prev_byte_expr}) AS left",
        f"substring(bytes, start + 1, {end_expr} - start) AS suffix",
    )
    return materialize(suffixes, "suffixes")


def _build_scan_entries(suffix_array: DataFrame, min_length: int) -> DataFrame:
    """Build longest common prefix (LCP) entries; a ``family`` shares a ``min_length`` prefix."""
    next_suffix_df = suffix_array.selectExpr("rank - 1 AS rank", "suffix AS following")
    lcp_df = compute_columns(
        suffix_array.join(next_suffix_df, "rank", "left"),
        [col("suffix"), coalesce("following", lit(b""))],
        lambda suffixes, next_suffixes: [
            list(map(common_prefix, suffixes, next_suffixes))
        ],
        "length long",
    )
    prefix_hash = xxhash64(substring("suffix", 1, min_length))
    entries = lcp_df.select(prefix_hash, "rank", "rank", "left", "length").toDF(
        *_ENTRY_COLUMNS
    )
    return materialize(entries, "common-prefixes")


def _scan(entries: DataFrame, min_length: int) -> DataFrame:
    """Find maximal intervals. A partition leaves at most two open entries per prefix length."""
    range_partitioned = entries.repartitionByRange("first").sortWithinPartitions(
        "first"
    )
    scan = partial(_scan_prefix_groups, min_length=min_length)
    first_pass = materialize(
        map_rows(range_partitioned, partial(scan, whole=False), _SCAN_SCHEMA),
        "intervals",
    )
    open_intervals = first_pass.filter("NOT closed").select(*_ENTRY_COLUMNS)
    prefix_groups = open_intervals.repartition("family").sortWithinPartitions(
        "family", "first"
    )
    return first_pass.filter("closed").union(
        map_rows(prefix_groups, partial(scan, whole=True), _SCAN_SCHEMA)
    )


def _scan_prefix_groups(
    entries: Iterator[tuple], min_length: int, whole: bool
) -> Iterator[tuple]:
    for prefix_hash, rows in groupby(entries, itemgetter(0)):
        open_intervals = None if whole else []
        for interval in find_maximal_intervals(
            (row[1:] for row in rows), min_length, open_intervals
        ):
            yield prefix_hash, *interval, True
        for interval in open_intervals or []:
            yield prefix_hash, *interval, False
