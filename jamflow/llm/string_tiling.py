"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993).

Repeatedly finds the longest common run of unmarked words in two sequences and marks it in both.
Matches can occur in any order, so reordered passages are still detected.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from jamflow.llm.words import RangeHashes

# Sentinel for words omitted from a sequence. It never matches.
GAP = 0


class Tile(NamedTuple):
    """A match of ``length`` words, with its start offsets in the pattern and the text."""

    in_pattern: int
    in_text: int
    length: int


class _MarkedSequence:
    """A sequence of word hashes with a mask of the positions already used."""

    def __init__(self, words: list[int]) -> None:
        self.words = words
        values = np.array(words, dtype=np.int64)
        self.marked = values == GAP
        self._hashes = RangeHashes(values)

    def free_runs(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and hashes of all runs of ``length`` unmarked words."""
        marked_cumsum = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts.tolist(), self._hashes(starts, starts + length).tolist()

    def still_free(self, start: int, length: int) -> bool:
        """Return whether a run is still unmarked.

        Checking the endpoints is enough: earlier tiles are at least as long as this run, so any
        overlapping tile must cover one of its ends.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(
    pattern_words: list[int], text_words: list[int], min_match: int
) -> list[Tile]:
    """Return tiles of at least ``min_match`` words, ordered longest first, then left to right.

    The next match length is found by binary search, so repetitive input adds no extra cost.
    """
    pattern = _MarkedSequence(pattern_words)
    text = _MarkedSequence(text_words)

    def has_common_run(length: int) -> bool:
        return not set(pattern.free_runs(length)[1]).isdisjoint(
            text.free_runs(length)[1]
        )

    tiles = []
    lengths = range(min(len(pattern_words), len(text_words)), min_match - 1, -1)
    while lengths and has_common_run(min_match):
        longest_idx = bisect_left(lengths, True, key=has_common_run)
        tiles += _mark_matches(pattern, text, lengths[longest_idx])
        lengths = lengths[longest_idx + 1 :]
    return tiles


def _mark_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[Tile]:
    """Mark and return all non-overlapping matches of ``length`` words.

    Candidates are compared word by word to rule out hash collisions.
    """
    starts_by_hash = defaultdict(deque)
    for start, digest in zip(*text.free_runs(length)):
        starts_by_hash[digest].append(start)
    tiles = []
    for start, digest in zip(*pattern.free_runs(length)):
        while starts_by_hash[digest] and pattern.still_free(start, length):
            text_start = starts_by_hash[digest].popleft()
            pattern_slice = slice(start, start + length)
            text_slice = slice(text_start, text_start + length)
            if (
                text.still_free(text_start, length)
                and pattern.words[pattern_slice] == text.words[text_slice]
            ):
                pattern.marked[pattern_slice] = text.marked[text_slice] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
