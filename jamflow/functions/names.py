"""Parsing and matching of snapshot file paths: ``YEAR/MONTH/<collector><time token>.json``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_count, substring, substring_index

from jamflow.functions.columns import ColumnOrName, as_column

COLLECTOR_TAG_LENGTH = 5
_SUFFIX = ".json"
_WILDCARD = re.compile(r"(\*+|\?|\[!?[^\]/]+\])")


def file_name(path: ColumnOrName) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def extract_collector_tag(name: ColumnOrName) -> Column:
    """Return the tag of the collector that wrote the file."""
    return substring(name, 1, COLLECTOR_TAG_LENGTH)


def file_name_token(
    name: ColumnOrName, head: int = COLLECTOR_TAG_LENGTH, tail: int = len(_SUFFIX)
) -> Column:
    """Extract the time token by stripping the collector tag and suffix. The result may be empty."""
    return substring(name, head + 1, length(name) - (head + tail))


def in_tree(path: ColumnOrName) -> Column:
    """Check whether a path starting at the year directory has the layout ``YEAR/MONTH/*.json``."""
    path = as_column(path)
    return (regexp_count(path, lit("/")) == 2) & path.endswith(_SUFFIX)


def has_wildcard(pattern: str) -> bool:
    """Check whether a glob pattern contains a wildcard."""
    return _WILDCARD.search(pattern) is not None


def matches_globs(path: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Check whether the full path matches any glob. Case-sensitive; wildcards never match ``/``."""
    path = as_column(path)
    is_match = path.isin([pattern for pattern in patterns if not has_wildcard(pattern)])
    regexes = [_glob_to_regex(pattern) for pattern in patterns if has_wildcard(pattern)]
    if regexes:
        is_match |= path.rlike(rf"\A(?:{'|'.join(regexes)})\z")
    return is_match


def _glob_to_regex(pattern: str) -> str:
    parts = _WILDCARD.split(pattern)
    parts[0::2] = map(re.escape, parts[0::2])
    parts[1::2] = map(_wildcard_to_regex, parts[1::2])
    return "".join(parts)


def _wildcard_to_regex(wildcard: str) -> str:
    if wildcard.startswith("["):
        char_class = re.sub(r"([\\\[&^])", r"\\\1", wildcard[1:-1])
        return (
            f"[^/{char_class[1:]}]" if char_class.startswith("!") else f"[{char_class}]"
        )
    return "[^/]" if wildcard == "?" else "[^/]*"
