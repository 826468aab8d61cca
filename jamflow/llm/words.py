"""Vectorized word tokenization and hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

# Kana and Han characters. These scripts do not use spaces, so each character counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)

_HASH_BASE = 0x9E3779B97F4A7C15


class RangeHashes:
    """Computes the Karp-Rabin hash of any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, dtype=np.uint64))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values.astype(np.uint64) * self._powers[:-1], out=self._sums[1:])
        self._rescale = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        range_sums = self._sums[ends] - self._sums[starts]
        return mix64(range_sums * self._powers[::-1][starts] * self._rescale)


class Words:
    """Word tokens for a batch of texts, in order of appearance.

    ``encode_char`` maps a character to an integer code, or 0 for a word delimiter. Word ``i``
    belongs to text ``row[i]``. ``starts[i]`` and ``ends[i]`` index into the concatenated batch,
    where that text begins at ``offsets[row[i]]``.
    """

    def __init__(self, texts: Sequence[str], encode_char: Callable[[str], int]) -> None:
        self.symbols = map_characters("\n".join(["", *texts, ""]), encode_char)
        in_word = self.symbols != 0
        can_merge = in_word & (
            (self.symbols < _CJK_CODE_POINTS.start)
            | (self.symbols >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(can_merge[:-1] & can_merge[1:])
        self.starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self._hashes = RangeHashes(self.symbols)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hashes(self.starts, self.ends)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and ``length``-character prefix hashes of words exceeding ``length``."""
        word_indices = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[word_indices]
        return self.row[word_indices], ~self._hashes(starts, starts + length)


def folded(character: str) -> int:
    """Return the lowercase code point of a letter, mark or digit, or 0 (delimiter) otherwise."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def map_characters(text: str, encode_char: Callable[[str], int]) -> np.ndarray:
    """Encode every character in ``text``, calling ``encode_char`` once per distinct character."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.intp)
    counts = np.bincount(codes)
    lookup = np.zeros(len(counts), dtype=np.uint32)
    distinct_codes = np.flatnonzero(counts)
    lookup[distinct_codes] = [encode_char(chr(code)) for code in distinct_codes]
    return lookup[codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that any subset of the output bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
