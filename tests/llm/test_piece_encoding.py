"""SentencePiece parity and round-trip tests for the rebuilt tokenizer."""

from dataclasses import replace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from jamflow.llm.piece_encoding import (
    decode_pieces,
    document_tokens,
    encode_pieces,
    load_codec,
)
from jamflow.sources.tables import load_table, create_small_df
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_documents_df,
    edge_case_rows,
)

FRAGMENTS = ["the", "ing", "  ", "<s>", "<0x41>", *"aé \n\t▁-1🦜ﬁ"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def codec():
    return load_codec()


def make_unigram_model(byte_fallback: bool) -> ModelProto:
    """Build a small unigram model with Unicode normalization and no tied segmentation scores."""
    model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    spec = model.normalizer_spec
    types = ModelProto.SentencePiece
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        True
    )
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = byte_fallback
    for name, kind in [
        ("<unk>", types.UNKNOWN),
        ("<s>", types.CONTROL),
        ("</s>", types.CONTROL),
    ]:
        model.pieces.add(piece=name, type=kind)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=types.BYTE)
    for rank, piece in enumerate(
        ["▁", "▁the", "ing", "th", "▁a", "he", "in", *"thefaings"]
    ):
        model.pieces.add(piece=piece, score=-2 - (rank + 2) ** 0.5)
    return model


def saved(model: ModelProto, folder) -> str:
    (path := folder / "pieces.model").write_bytes(model.SerializeToString())
    return str(path)


@pytest.fixture(scope="module", params=[True, False])
def unigram_codec(request, tmp_path_factory):
    return load_codec(
        saved(make_unigram_model(request.param), tmp_path_factory.mktemp("unigram"))
    )


@settings(max_examples=150)
@given(st.lists(TEXTS | st.text(), max_size=4))
@example(["a ", " ", "b"])
def test_bpe_token_ids_match_sentencepiece(codec, texts):
    codec.verify_parity(texts)


@settings(max_examples=100)
@given(st.lists(TEXTS, max_size=4))
def test_unigram_token_ids_with_normalization_match_sentencepiece(unigram_codec, texts):
    unigram_codec.verify_parity(texts)
    replace(unigram_codec, word_by_word=False).verify_parity(texts)


def test_parity_check_detects_tokenizer_mismatch(codec):
    mismatched_codec = replace(
        codec, model=make_unigram_model(True).SerializeToString()
    )
    assert mismatched_codec.encode(["", "the thing"])[1].tolist() == [True, False]
    with pytest.raises(ValueError, match="differs from SentencePiece"):
        mismatched_codec.verify_parity(["the thing"])


def test_rejects_model_with_user_defined_pieces(tmp_path):
    model = make_unigram_model(True)
    model.pieces.add(piece="<sep>", type=ModelProto.SentencePiece.USER_DEFINED)
    with pytest.raises(ValueError, match="User-defined"):
        load_codec(saved(model, tmp_path))


def test_edge_case_texts_round_trip_except_whitespace_marker(spark, codec):
    rows = [*edge_case_rows(), (1, "a▁b")]
    result = collect_and_check_passthrough(
        decode_pieces(encode_pieces(make_documents_df(spark, rows), codec), codec)
    )
    reference = SentencePieceProcessor(model_proto=codec.model)
    assert len(result) == len(rows)
    for row in result:
        text = row["text"] or ""
        assert row["token_ids"] == reference.encode(text) and row["parity"]
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == text.replace("▁", " ") and row["round_trip"] == (
            "▁" not in text
        )


def test_decoding_skips_control_and_unknown_ids(spark, codec):
    rows = [(None,), ([1, 272, None, -5, 99_999, 2],)]
    decoded = decode_pieces(
        create_small_df(spark, rows, "token_ids array<long>"), codec
    )
    assert [row["decoded"] for row in decoded.collect()] == ["", "the"]


def test_sample_corpus_token_ids_match_sentencepiece(spark, small_dir, codec):
    texts = dict(
        load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    reference = SentencePieceProcessor(model_proto=codec.model)
    result = document_tokens(spark, small_dir).collect()
    assert len(result) == len(texts) and all(row["round_trip"] for row in result)
    assert all(
        row["token_ids"] == reference.encode(texts[row["doc_id"]]) for row in result
    )


def test_encoding_empty_table_returns_no_rows(spark, codec):
    assert encode_pieces(make_documents_df(spark, []), codec).collect() == []
