"""Text statistics as Spark column expressions. The input text must not be null.

A word is a sequence of characters other than ASCII whitespace. Lines are delimited by line feeds.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    ltrim,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from jamflow.functions.columns import evaluate_once

_WHITE_SPACE = " \t\n\v\f\r"

# A hash and a position are packed into one long. The position occupies this many low bits.
_POSITION_BITS = 32


def n_words(text: Column) -> Column:
    """Count words."""
    return size(_split_words(text))


def word_chars(text: Column) -> Column:
    """Count code points, excluding ASCII whitespace."""
    return length(replace(_normalize_whitespace(text), lit(" ")))


def n_symbols(text: Column) -> Column:
    """Count symbols typical of markup, tables and spam."""
    return _count_matches(text, r"[#*$%&|<>]")


def n_letterless_words(text: Column) -> Column:
    """Count words that contain no letters."""
    return _count_matches(concat(lit(" "), text), r"\s[^a-z\s\p{L}]++(?!\S)")


def n_capitals(text: Column) -> Column:
    """Count uppercase letters."""
    return _count_matches(text, r"\p{Lu}")


def n_lines(text: Column) -> Column:
    """Count non-blank lines."""
    return size(_split_lines(text))


def n_dup_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return evaluate_once(
        _split_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def dup_line_chars(text: Column) -> Column:
    """Count code points, excluding ASCII whitespace, in lines that duplicate an earlier line."""

    def count_duplicate_chars(lines: Column) -> Column:
        distinct = array_distinct(lines)
        dup_chars = word_chars(array_join(lines, "")) - word_chars(
            array_join(distinct, "")
        )
        return when(size(distinct) < size(lines), dup_chars).otherwise(0)

    return evaluate_once(_split_lines(text), count_duplicate_chars)


def n_bullet_lines(text: Column) -> Column:
    """Count lines that start with a bullet."""
    return _count_matches(concat(lit("\n"), text), r"\n[ \t]*+[-*•‣◦][ \t]")


def n_ellipsis_lines(text: Column) -> Column:
    """Count lines that end with an ellipsis."""
    return _count_matches(replace(text, lit("..."), lit("…")), r"(?md)…[ \t\r]*+$")


def n_repeat_words(text: Column) -> Column:
    """Count words covered by a repeated trigram, including its first occurrence.

    Duplicates are found by sorting, so the cost is ``O(n log n)`` in the text length. Sorting the
    trigram hashes yields a small set of candidates, and only those are compared exactly.
    """

    def hash_trigrams(words: Column) -> Column:
        def pack_hash_and_position(start: Column) -> Column:
            return (
                shiftleft(xxhash64(*_trigram_at(words, start)), _POSITION_BITS) + start
            )

        hashed = transform(sequence(lit(0), size(words) - 3), pack_hash_and_position)
        return when(size(words) > 3, hashed)

    def count_covered_words(candidates: Column, words: Column) -> Column:
        def lookup_trigram(packed: Column) -> Column:
            start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
            trigram = concat_ws(" ", *_trigram_at(words, start))
            return struct(trigram.alias("run"), start.alias("at"))

        starts = _filter_duplicates(
            transform(candidates, lookup_trigram), lambda x: x["run"]
        )["at"]
        covered = flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
        return size(array_distinct(covered))

    def count_exact_repeats(candidates: Column) -> Column:
        count = evaluate_once(
            _split_words(text), lambda words: count_covered_words(candidates, words)
        )
        return when(size(candidates) > 0, count).otherwise(0)

    hashed = evaluate_once(_split_words(text), hash_trigrams)
    return evaluate_once(
        _filter_duplicates(hashed, lambda packed: shiftright(packed, _POSITION_BITS)),
        count_exact_repeats,
    )


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items whose key occurs more than once. The key must be their primary sort key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            return key(get(sorted_items, i)) == key(get(sorted_items, i - 1))

        repeat_indices = F.filter(sequence(lit(1), size(sorted_items)), equals_previous)
        indices = array_union(
            repeat_indices, transform(repeat_indices, lambda i: i - 1)
        )
        return transform(indices, lambda i: sorted_items[i])

    return evaluate_once(sort_array(items), find_adjacent_duplicates)


def _trigram_at(words: Column, start: Column) -> list[Column]:
    return [words[start], words[start + 1], words[start + 2]]


def _split_words(text: Column) -> Column:
    return array_remove(split(_normalize_whitespace(text), " "), "")


def _split_lines(text: Column) -> Column:
    return F.filter(
        split(text, "\n"), lambda line: ltrim(line, lit(_WHITE_SPACE)) != ""
    )


def _normalize_whitespace(text: Column) -> Column:
    """Convert ASCII whitespace to spaces. Byte-wise replacement is several times faster than regex."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), _WHITE_SPACE[1:], text
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))
