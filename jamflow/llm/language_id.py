"""Language identification with rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters in descending frequency. The
out-of-place distance sums, over the n-grams in a document's profile, the difference between their
ranks there and in a language's profile. The language with the smallest distance is predicted.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from jamflow.functions.columns import named
from jamflow.llm.corpus import is_held_out, load_documents, text_or_empty
from jamflow.llm.tasks import rows_to_columns, block_slices, compute_columns, to_list
from jamflow.llm.words import map_characters

UNDETERMINED = "und"

# An n-gram's code points are packed into one integer, which preserves lexicographic order.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The entries of all profiles, sorted by n-gram, each with its language index and rank."""

    languages: Sequence[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        starts, stops = (
            np.searchsorted(self.grams, profile, side) for side in ("left", "right")
        )
        doc_ranks = np.repeat(np.arange(len(profile)), stops - starts)
        entry_indices = (
            np.arange(len(doc_ranks)) + (stops - np.cumsum(stops - starts))[doc_ranks]
        )
        # An n-gram missing from a language gets the maximum penalty, ``size``; a match reduces it.
        reductions = self.size - np.abs(self.ranks[entry_indices] - doc_ranks)
        total_reductions = np.bincount(
            self.owners[entry_indices], reductions, len(self.languages)
        )
        distances = len(profile) * self.size - total_reductions
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (len(profile) * self.size)


def fit_profiles(
    docs: DataFrame,
    size: int = 600,
    max_languages: int = 2_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each language, using all labelled rows.

    Counts are pre-aggregated within each task, so a dominant language does not become a hot key.
    Ties are broken alphabetically. To bound the data collected to the driver, a ``ValueError`` is
    raised if there are more than ``max_languages`` languages.
    """
    labelled_docs = docs.select(
        named(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).dropna()
    counts = labelled_docs.mapInArrow(
        _count_by_language, "lang string, gram long, n long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    frequency_rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("n"), "gram")
    )
    top_ngrams = totals.withColumn("place", frequency_rank).filter(col("place") <= size)
    profiles = top_ngrams.groupBy("lang").agg(
        sort_array(collect_list(struct("place", "gram"))).gram
    )
    profiles_by_lang = dict(sorted(profiles.limit(max_languages + 1).collect()))
    if len(profiles_by_lang) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")
    ranked = (enumerate(profile) for profile in profiles_by_lang.values())
    entries = sorted(
        (ngram, lang_index, rank)
        for lang_index, profile in enumerate(ranked)
        for rank, ngram in profile
    )
    return LanguageProfiles(
        list(profiles_by_lang), *map(np.array, rows_to_columns(entries, 3)), size
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, without a shuffle.

    Ties go to the language that sorts first. Texts with no letters get ``und`` with score 0, as do
    all texts if ``profiles`` has no languages.
    """
    return compute_columns(
        docs,
        [text_or_empty(text_col)],
        lambda texts: rows_to_columns(map(profiles.nearest, texts), 2),
        "lang_pred string, score double",
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character n-grams of a text's space-padded words, and their counts."""
    code_points = map_characters(f" {text} ", _normalize_character).astype(np.int64)
    is_letter = code_points != _SPACE
    unigrams = code_points << 2 * _CODE_POINT_BITS
    bigrams = unigrams[:-1] | code_points[1:] << _CODE_POINT_BITS
    trigrams = bigrams[:-1] | code_points[2:]
    ngrams = [
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using profiles fitted on all but the held-out ones."""
    docs = load_documents(spark, data_dir)
    profiles = fit_profiles(docs.filter(~is_held_out()))
    return identify_language(docs, profiles).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(to_list(batch["lang"]), to_list(batch["text"])):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            blocks = block_slices([len(text) for text in texts])
            ngrams, counts = zip(
                *(count_ngrams(" ".join(texts[block])) for block in blocks)
            )
            ngrams, inverse_indices = np.unique(
                np.concatenate(ngrams), return_inverse=True
            )
            counts = np.bincount(inverse_indices, np.concatenate(counts)).astype(
                np.int64
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )
