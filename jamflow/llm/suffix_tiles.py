"""Partition the suffixes of a corpus so that those with a common prefix go to the same task.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* is the position of its
minimizer, the smallest rolling hash (Roberts et al., 2004), so identical windows have the same
anchor. Consecutive windows that share an anchor form a *tile*, whose *key* is a hash of the bytes
they all contain. Identical windows therefore fall in tiles with the same key, and there is only
about one tile per ``min_length / 3`` bytes. Tiles with a unique key have no repeats and are dropped.

A passage shared by many documents causes skew by giving many distinct tiles the same key. These are
split into narrower tiles, whose windows overlap more and so have more specific keys, down to single
windows if needed.
"""

from array import array
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from jamflow.llm.interval_tree import Symbols
from jamflow.llm.tasks import BLOCK_SIZE, expand_texts
from jamflow.operators.joins import key_counts, salted_lookup
from jamflow.scratch import materialize

# A key with more distinct tiles than this is considered skewed.
TILES_PER_KEY = 1_000

# Caps the broadcast size. Any key beyond this limit holds less than a millionth of the tiles.
MAX_SKEWED_KEYS = 1_000_000

# Texts to re-tile are selected by hash bucket, which also bounds the size of that broadcast.
TEXT_BUCKETS = 1 << 22

_TILE_SCHEMA = (
    "key long, variant long, start long, windows long, anchor long, copies long"
)

# Stored as arrays to avoid a NumPy conversion on every call.
_FIRST_FACTOR = np.array(0x9E3779B1, np.uint32)
_SECOND_FACTOR = np.array(0x85EBCA6B, np.uint32)
_SHIFT = np.array(15, np.uint32)


@dataclass(frozen=True)
class Tiling:
    """Strategy for splitting texts into tiles to find repeats of at least ``min_length`` bytes."""

    min_length: int

    def __post_init__(self) -> None:
        if self.min_length < 3:
            raise ValueError("min_length must be 3 or more")

    @property
    def reach(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.min_length - self.min_length // 3 + 1

    @property
    def widths(self) -> tuple[int, ...]:
        """The maximum number of windows per tile at each tiling level."""
        return self.reach, round(self.reach**0.5), 1

    def split(self, text: bytes) -> Sequence:
        """Split text into the units in which lengths and offsets are measured."""
        return text

    def join(self, units: Sequence) -> bytes:
        """Join units back into text."""
        return units

    def symbols(self, text: bytes) -> Symbols:
        """Encode each unit of the text as an integer."""
        return text

    def anchored_runs(self, text: Symbols) -> Iterator[tuple[int, int, int]]:
        """Yield the start, exclusive stop and anchor of each run of windows sharing an anchor."""
        for offset in range(0, len(text) - self.min_length + 1, BLOCK_SIZE):
            block = np.asarray(
                memoryview(text)[offset : offset + BLOCK_SIZE + self.min_length - 1]
            )
            hashes = _reduce_sliding_window(
                block.astype(np.uint32), self.min_length // 3, _combine_hashes
            )
            indexed_hashes = hashes.astype(np.uint64) << 32 | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _reduce_sliding_window(indexed_hashes, self.reach, np.minimum)
            run_starts = np.flatnonzero(
                np.append(True, minimizers[1:] != minimizers[:-1])
            )
            bounds = [*(run_starts + offset).tolist(), offset + len(minimizers)]
            yield from zip(
                bounds,
                bounds[1:],
                ((minimizers[run_starts] & 0xFFFFFFFF) + offset).tolist(),
            )

    def cut(self, text: bytes, crowded: Sequence[Set[int]]) -> list[tuple[int, ...]]:
        """Return the key, hash, start, window count and anchor of each tile at one level.

        ``crowded`` holds the skewed keys of each previous level, whose tiles are split further.
        """
        text = self.symbols(text)
        runs = self.anchored_runs(text)
        for skewed_keys, width, next_width in zip(
            crowded, self.widths, self.widths[1:]
        ):
            skewed_runs = [
                run
                for run in runs
                if self._key(text, run[0], run[2], width) in skewed_keys
            ]
            runs = [
                part for run in skewed_runs for part in _split_run(*run, next_width)
            ]
        width, overlap = self.widths[len(crowded)], self.min_length - 1
        return [
            (
                self._key(text, start, anchor, width),
                xxh3_64_intdigest(
                    text[start : stop + overlap], text[start - 1] if start else 256
                ),
                start,
                stop - start,
                anchor - start,
            )
            for start, stop, anchor in runs
        ]

    def _key(self, text: Symbols, start: int, anchor: int, width: int) -> int:
        min_distance = (anchor - start) // width * width
        max_distance = min(min_distance + width, self.reach) - 1
        common_symbols = text[
            anchor - min_distance : anchor - max_distance + self.min_length
        ]
        return xxh3_64_intdigest(common_symbols, min_distance * self.reach + width)


class WordTiling(Tiling):
    """Tiling over words instead of bytes. Words are delimited by runs of ASCII whitespace."""

    def split(self, text: bytes) -> Sequence:
        return text.split()

    def join(self, units: Sequence) -> bytes:
        return b" ".join(units)

    def symbols(self, text: bytes) -> Symbols:
        return array("Q", b"".join(map(xxh3_64_digest, text.split())))


def find_shared_tiles(texts: DataFrame, tiling: Tiling) -> DataFrame:
    """Tile each ``doc``'s binary ``text`` and return the tiles whose ``key`` occurs more than once.

    Each tile has a ``start`` offset in the text, a ``windows`` count and an ``anchor`` relative to
    its start. ``variant`` is a hash of its bytes and the preceding byte. Consecutive identical
    tiles are collapsed into one row and counted in ``copies``. The text itself is never shuffled.
    """
    skewed_keys_by_level, tiles_by_level = [], []
    for width in tiling.widths:
        split_block = partial(
            _split_block_into_tiles, tiling=tiling, crowded=tuple(skewed_keys_by_level)
        )
        tiles = materialize(expand_texts(texts, split_block, _TILE_SCHEMA), "tiles")
        counts = tiles.groupBy("key").agg(F.sum("copies").alias("n")).filter("n > 1")
        counts = materialize(counts.withColumn("shared", lit(True)), "tile-counts")
        tiles = (
            salted_lookup(tiles, counts, ["key"], counts)
            .filter("shared")
            .drop("shared")
        )
        tiles = materialize(tiles, "shared-tiles")
        if width > 1:
            skewed_keys = _find_skewed_keys(tiles)
            if keys := skewed_keys.toArrow()["key"].to_numpy().view(np.uint64).tolist():
                skewed_keys_by_level.append(frozenset(keys))
                tiles_by_level.append(
                    tiles.join(broadcast(skewed_keys), "key", "left_anti")
                )
                texts = _filter_texts_by_tiles(
                    texts, tiles.join(broadcast(skewed_keys), "key", "left_semi")
                )
                continue
        tiles_by_level.append(tiles)
        break
    return reduce(DataFrame.unionByName, tiles_by_level)


def _find_skewed_keys(tiles: DataFrame) -> DataFrame:
    variant_counts = key_counts(tiles.select("key", "variant").distinct(), ["key"])
    skewed_keys = (
        variant_counts.filter(col("n") > TILES_PER_KEY)
        .orderBy(desc("n"))
        .limit(MAX_SKEWED_KEYS)
    )
    return materialize(skewed_keys.select("key"), "crowded-keys")


def _filter_texts_by_tiles(texts: DataFrame, tiles: DataFrame) -> DataFrame:
    """Keep texts that contain any of ``tiles``, plus false positives in the same hash buckets."""
    bucket = pmod(xxhash64("doc"), lit(TEXT_BUCKETS))
    tile_buckets = tiles.select(bucket.alias("bucket")).distinct()
    return texts.join(broadcast(tile_buckets), bucket == col("bucket"), "left_semi")


def _split_block_into_tiles(
    texts: list[bytes], tiling: Tiling, crowded: Sequence[Set[int]]
) -> list[np.ndarray]:
    tiles = [
        (i, *tile) for i, text in enumerate(texts) for tile in tiling.cut(text, crowded)
    ]
    table = np.array(tiles, dtype=np.uint64).reshape(-1, 6).view(np.int64)
    row_indices, _, variants, starts, windows, _ = table.T
    is_run_start = np.ones(len(table), dtype=bool)
    is_run_start[1:] = (
        (np.diff(row_indices) != 0)
        | (np.diff(variants) != 0)
        | (np.diff(starts) != windows[:-1])
    )
    return [
        *table[is_run_start].T,
        np.diff(np.flatnonzero(is_run_start), append=len(table)),
    ]


def _split_run(
    start: int, stop: int, anchor: int, width: int
) -> list[tuple[int, int, int]]:
    """Split a run wherever the distance to the anchor drops below a multiple of ``width``."""
    bounds = [start, *range(start + (anchor - start) % width + 1, stop, width), stop]
    return [
        (part_start, part_stop, anchor) for part_start, part_stop in pairwise(bounds)
    ]


def _reduce_sliding_window(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    mixed = earlier * _FIRST_FACTOR
    mixed ^= later
    mixed *= _SECOND_FACTOR
    mixed += earlier >> _SHIFT
    return mixed
