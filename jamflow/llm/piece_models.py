"""Convert a SentencePiece model to a tokenizer for the ``tokenizers`` library."""

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The metaspace marker, which represents a space within pieces.
SPACE_MARKER = "▁"

_PIECE_TYPE = ModelProto.SentencePiece


def rebuild_tokenizer(model: ModelProto) -> Tokenizer:
    """Build a tokenizer with the model's normalizer, space marker, scores, byte fallback and ids.

    Supports unigram and BPE models. Raises ``ValueError`` for other model types, and for models
    that have user-defined pieces or treat whitespace as a suffix.
    """
    spec = model.trainer_spec
    if spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models can be rebuilt")
    if spec.treat_whitespace_as_suffix or any(
        p.type == _PIECE_TYPE.USER_DEFINED for p in model.pieces
    ):
        raise ValueError(
            "User-defined pieces and a marker after words cannot be rebuilt"
        )
    is_unigram = spec.model_type == TrainerSpec.UNIGRAM
    tokenizer = Tokenizer(
        _build_unigram_model(model) if is_unigram else _build_bpe_model(model)
    )
    if is_unigram and spec.byte_fallback:
        # Literal text such as ``<0x41>`` must not be encoded as the corresponding byte token.
        byte_token_pattern = Regex("<(?=0x[0-9A-F]{2}>)")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            byte_token_pattern, "merged_with_previous"
        )
    tokenizer.normalizer = _build_normalizer(model)
    tokenizer.decoder = _build_decoder(model)
    return tokenizer


def control_ids(model: ModelProto) -> frozenset[int]:
    """Return the ids of control tokens such as ``</s>``, which decode to no text."""
    return frozenset(
        i for i, piece in enumerate(model.pieces) if piece.type == _PIECE_TYPE.CONTROL
    )


def supports_per_word_encoding(model: ModelProto) -> bool:
    """Return whether words get the same ids alone as in context, with no piece spanning words."""
    spans_words = any(
        SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER) for piece in model.pieces
    )
    has_marker = any(piece.piece == SPACE_MARKER for piece in model.pieces)
    return model.normalizer_spec.add_dummy_prefix and has_marker and not spans_words


def _build_normalizer(model: ModelProto) -> normalizers.Normalizer:
    spec, steps = model.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])


def _build_decoder(model: ModelProto) -> decoders.Decoder:
    unk_token = _get_vocab_tokens(model)[_get_unknown_id(model)]
    steps = [decoders.ByteFallback(), decoders.Fuse()]
    if model.normalizer_spec.add_dummy_prefix:
        steps.append(decoders.Strip(SPACE_MARKER, left=1))
    steps.append(decoders.Replace(unk_token, model.trainer_spec.unk_surface))
    return decoders.Sequence([*steps, decoders.Replace(SPACE_MARKER, " ")])


def _build_unigram_model(model: ModelProto) -> models.Model:
    """Build a unigram model, giving unscored pieces the minimum score of the normal pieces.

    Unknown characters are scored below the lowest-scoring piece, so that minimum must not change.
    """
    min_score = min(
        piece.score for piece in model.pieces if piece.type == _PIECE_TYPE.NORMAL
    )
    scores = [
        piece.score if piece.type == _PIECE_TYPE.NORMAL else min_score
        for piece in model.pieces
    ]
    vocabulary = list(zip(_get_vocab_tokens(model), scores))
    return models.Unigram(
        vocabulary, _get_unknown_id(model), model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model: ModelProto) -> models.Model:
    """Build a BPE model with a merge for every pair of pieces that concatenate to another piece.

    Merges are ranked by the merged piece's score. SentencePiece breaks ties from the left, which
    amounts to preferring the longer left piece.
    """
    scores = {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == _PIECE_TYPE.NORMAL
    }
    splits = ((piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    tokens = _get_vocab_tokens(model)
    return models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)},
        merges,
        unk_token=tokens[_get_unknown_id(model)],
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
    )


def _get_vocab_tokens(model: ModelProto) -> list[str]:
    """Return the vocabulary tokens in id order.

    Pieces that must never match are prefixed with a space, which normalized text never contains.
    """
    matchable_types = (_PIECE_TYPE.NORMAL, _PIECE_TYPE.BYTE)
    return [
        piece.piece if piece.type in matchable_types else f" {piece.piece}"
        for piece in model.pieces
    ]


def _get_unknown_id(model: ModelProto) -> int:
    return [piece.type for piece in model.pieces].index(_PIECE_TYPE.UNKNOWN)
