"""Encode texts to SentencePiece ids and decode them, using ``tokenizers`` as the backend.

The model file is read once on the submitting machine and serialized with the tasks. Tasks encode
and decode whole batches on multiple threads, without a shuffle. Most words in a batch are
duplicates, so each distinct word is encoded only once if the model allows it.

Parity with SentencePiece is checked twice: on edge-case texts when the model is loaded, and on
everything that is encoded.
"""

import operator
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from jamflow.functions.columns import named
from jamflow.llm.corpus import load_documents, text_or_empty
from jamflow.llm.piece_models import (
    SPACE_MARKER,
    control_ids,
    supports_per_word_encoding,
    rebuild_tokenizer,
)
from jamflow.llm.tasks import block_slices, compute_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

# Edge cases where tokenizers tend to differ: whitespace, the space marker, literal control and
# byte tokens, and non-ASCII scripts.
PARITY_TEST_TEXTS = (
    "",
    " ",
    "  two  blanks,   three and" + " " * 37 + "many ",
    "tab\tand\r\nline\n\nbreaks",
    "a ▁marker▁ in the text",
    "<s> </s> <unk> <0x41>",
    "Ｆｕｌｌ ﬁ café 12,345.67",
    "日本語 русский ελληνικά 🦜",
)

# Large enough that most words in a block are duplicates.
_BLOCK_BYTES = 4_000_000
_WORDS_PER_LINE = 128

_WORD_SEPARATOR_PATTERN = re.compile(r" (?<=[\w!-~] )(?=[\w!-~])")


@dataclass(frozen=True)
class PieceCodec:
    """A serializable SentencePiece model that each task loads lazily on first use."""

    model: bytes
    tokenizer_json: str
    control_ids: frozenset[int]
    opens_word: np.ndarray
    word_by_word: bool
    threads: int
    _loaded: list = field(default_factory=list, init=False, compare=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_loaded": []}

    def encode(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether they match SentencePiece for every word."""
        blocks = block_slices([len(text) for text in texts]) or [slice(0)]
        word_lists = pa.concat_arrays([self._split(texts[block]) for block in blocks])
        words = word_lists.values.dictionary_encode()
        words_per_line = _WORDS_PER_LINE if self.word_by_word else 1
        ids, mismatches = self._encode_words(
            words.dictionary.to_pylist(), words_per_line
        )
        cumulative_mismatches = np.append(
            0, np.cumsum(mismatches[words.indices.to_numpy()])
        )
        ids_by_word = ids.take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_lists.offsets), ids_by_word.values
        )
        return (
            ids_by_text,
            np.diff(cumulative_mismatches[word_lists.offsets.to_numpy()]) == 0,
        )

    def decode(self, sequences: Sequence[Sequence[int]]) -> list[str]:
        """Decode each sequence of token ids to text, skipping control tokens."""
        skip_ids = self.control_ids
        filtered = [
            ids if skip_ids.isdisjoint(ids) else [i for i in ids if i not in skip_ids]
            for ids in sequences
        ]
        return self._backends()[0].decode_batch(filtered, skip_special_tokens=False)

    def round_trips(self, texts: Sequence[str], ids: pa.Array) -> list[bool]:
        """Return whether each text's token ids decode back to the original text.

        Decoding runs in blocks because ids use ten times more memory as Python ints than in Arrow.
        """
        matches = []
        for block in block_slices([len(text) for text in texts]):
            sequences = [
                row.tolist() for row in ids[block].to_numpy(zero_copy_only=False)
            ]
            matches += map(operator.eq, texts[block], self.decode(sequences))
        return matches

    def verify_parity(self, texts: Sequence[str]) -> None:
        """Raise ``ValueError`` if encoding or decoding a whole text differs from SentencePiece."""
        reference = self._backends()[1]
        encoded = self.encode(texts)[0].to_pylist()
        for text, ids, decoded in zip(texts, encoded, self.decode(encoded)):
            if ids != reference.encode(text) or decoded != reference.decode(ids):
                raise ValueError(
                    f"The rebuilt tokenizer differs from SentencePiece on {text!r}"
                )

    def _split(self, texts: Sequence[str]) -> pa.Array:
        word_lists = [
            _WORD_SEPARATOR_PATTERN.split(t) if self.word_by_word else [t]
            for t in texts
        ]
        return pa.array(word_lists, pa.list_(pa.string()))

    def _encode_words(
        self, words: Sequence[str], words_per_line: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each word's token ids and whether they differ from SentencePiece.

        Per-word call overhead exceeds the encoding cost, so words are joined into lines and the ids
        are split before each space marker. A line that does not split back into its words, or fails
        the parity check, falls back to encoding one word at a time.
        """
        groups = list(batched(words, words_per_line))
        lines = [" ".join(group) for group in groups]
        ids_by_line, matches = self._encode_lines(lines)
        if words_per_line == 1 or not lines:
            return pa.array(ids_by_line, pa.list_(pa.int32())), np.logical_not(matches)
        results = []
        for group, line, ids, is_match in zip(groups, lines, ids_by_line, matches):
            offsets = np.append(np.flatnonzero(self.opens_word[ids]), len(ids))
            if is_match and len(offsets) - 1 == len(group) == len(
                _WORD_SEPARATOR_PATTERN.split(line)
            ):
                results.append(
                    (pa.ListArray.from_arrays(offsets, ids), np.zeros(len(group), bool))
                )
            else:
                results.append(self._encode_words(group, 1))
        ids, mismatches = zip(*results)
        return pa.concat_arrays(ids), np.concatenate(mismatches)

    def _encode_lines(
        self, lines: Sequence[str]
    ) -> tuple[list[np.ndarray], list[bool]]:
        """Return each line's token ids and whether they match SentencePiece."""
        (tokenizer, reference), ids, matches = self._backends(), [], []
        for block in block_slices([len(line) for line in lines]):
            encoded = tokenizer.encode_batch_fast(
                lines[block], add_special_tokens=False
            )
            ids_by_line = [encoding.ids for encoding in encoded]
            matches += map(
                operator.eq,
                ids_by_line,
                reference.encode(lines[block], num_threads=self.threads),
            )
            ids += (np.array(line_ids, dtype=np.int32) for line_ids in ids_by_line)
        return ids, matches

    def _backends(self) -> list:
        if not self._loaded:
            # Without this limit, ``tokenizers`` starts one thread per core in every task.
            os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
            self._loaded.append(Tokenizer.from_str(self.tokenizer_json))
            self._loaded.append(SentencePieceProcessor(model_proto=self.model))
        return self._loaded


def load_codec(model_path: str | None = None, threads: int = 2) -> PieceCodec:
    """Load a codec from a local file, by default the 32,000-piece model in ``TOKENIZER_DIR``."""
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(serialized := path.read_bytes())
    tokenizer_json = rebuild_tokenizer(model).to_str()
    per_word = supports_per_word_encoding(model)
    is_word_start = np.array(
        [piece.piece.startswith(SPACE_MARKER) for piece in model.pieces]
    )
    codec = PieceCodec(
        serialized, tokenizer_json, control_ids(model), is_word_start, per_word, threads
    )
    codec.verify_parity(PARITY_TEST_TEXTS)
    return codec


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``parity`` with SentencePiece, and ``round_trip``.

    ``round_trip`` is true if decoding reproduces the text exactly. It is false if the model's
    normalizer changes the text or the text contains the space marker. Null or empty texts get no
    token ids.
    """

    def encode_batch(texts: list[str]) -> list:
        ids, parity = codec.encode(texts)
        return [ids, ids.value_lengths(), parity, codec.round_trips(texts, ids)]

    schema = "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    return compute_columns(
        docs, [text_or_empty(text_col)], encode_batch, schema, _BLOCK_BYTES
    )


def decode_pieces(
    encoded_docs: DataFrame, codec: PieceCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` text. Null arrays decode to an empty string; invalid ids are skipped."""
    ids = F.filter(
        named(ids_col), lambda token_id: token_id.between(0, 2**31 - 1)
    ).cast("array<int>")
    inputs = [coalesce(ids, array())]
    return compute_columns(
        encoded_docs,
        inputs,
        lambda sequences: [codec.decode(sequences)],
        "decoded string",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document, with SentencePiece parity and round-trip checks."""
    encoded_docs = encode_pieces(load_documents(spark, data_dir), load_codec())
    return encoded_docs.select(
        "doc_id", "token_ids", "n_tokens", "parity", "round_trip"
    )
