"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form a longest common prefix (LCP) interval, and these intervals
nest to form a tree. Each interval is a right-maximal repeat whose suffixes are all its occurrences.
It is also left-maximal if the occurrences follow different bytes, or one starts its text.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for a preceding byte that is missing or differs between occurrences.
LEFT_DIVERSE = -1

# A sequence of bytes, or of wider integers that represent words.
Symbols = bytes | array


class Interval(NamedTuple):
    """The suffixes ranked ``first`` to ``last``, with their preceding byte in ``left``.

    For a repeat, ``length`` is the LCP length of these suffixes. For a scan input, it is their LCP
    length with the next suffix.
    """

    first: int
    last: int
    left: int
    length: int


def common_prefix(a: Symbols, b: Symbols) -> int:
    """Return the length of the longest common prefix of two symbol sequences."""
    size = min(len(a), len(b))
    bits_per_symbol = 8 * getattr(a, "itemsize", 1)
    diff_bits = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (diff_bits.bit_length() + bits_per_symbol - 1) // bits_per_symbol


def build_enhanced_suffix_array(
    suffixes: Sequence[Symbols], left_symbols: Iterable[int]
) -> Iterator[Interval]:
    """Convert sorted suffixes to scan inputs, each with its LCP length with the next suffix."""
    lcp_lengths = [*(common_prefix(a, b) for a, b in pairwise(suffixes)), -1]
    return map(
        Interval, range(len(suffixes)), range(len(suffixes)), left_symbols, lcp_lengths
    )


def find_maximal_intervals(
    entries: Iterable[Interval],
    min_length: int,
    boundary_intervals: list[Interval] | None = None,
) -> Iterator[Interval]:
    """Yield maximal repeats of at least ``min_length``, innermost first, in one stack-based scan.

    To scan only a slice of the array, pass a list as ``boundary_intervals``. It collects the
    partial intervals that touch either end of the slice. Scanning the partial intervals of all
    slices then finds the repeats that cross slice boundaries.
    """
    stack: list[Interval] = []
    for first, last, left, length in entries:
        while stack and stack[-1].length >= length:
            top = stack.pop()
            is_closed = top.length > length
            if is_closed and not stack and boundary_intervals is not None:
                boundary_intervals.append(top)
                break
            first = top.first
            left = left if left == top.left else LEFT_DIVERSE
            if is_closed and left == LEFT_DIVERSE and top.length >= min_length:
                yield Interval(first, last, left, top.length)
        stack.append(Interval(first, last, left, length))
    if boundary_intervals is not None:
        boundary_intervals.extend(stack)
