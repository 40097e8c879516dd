"""Encoding by pieces against the SentencePiece library itself, for several kinds of normalisation."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from regiscope.llm import piece_encoding
from regiscope.llm.piece_encoding import decoded_texts, encoded_texts, piece_model

ODD = [
    None, "", " ", "   ", "a", " a", "a ", "  a  b  ", "\t\n", "a\0b", "▁", "a▁ b", "<s> x </s>", "é é ﬁ Å", "漢字 ｱｲｳ", "🙂🙂",
    "　x　　y", "\x01", " \x01 ", "ab­cd", "½ ㎏ ①", "x" * 3000, "word " * 3000, "é" * 2000, " " * 500 + "z",
]


def model_with(rule: str | None, collapse: bool, lead: bool) -> bytes:
    """The public vocabulary with another of the library's own character maps."""
    proto = ModelProto()
    proto.ParseFromString(piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    if rule:
        other = ModelProto()
        other.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = collapse
    proto.normalizer_spec.add_dummy_prefix = lead
    return proto.SerializeToString()


def invented_texts():
    rng = random.Random(4)
    parts = ["The", "cat", " ", "  ", "é", "é", "ﬀ", "漢", "　", "🙂", "12", ".", "\n", "​", "Ⅷ", "ｶﾞ"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 80))) for _ in range(200)]


@pytest.mark.parametrize(
    ("rule", "collapse", "lead"), [(None, False, True), ("nmt_nfkc", True, True), ("nfkc_cf", False, False), ("nmt_nfkc", False, True)]
)
def test_matches_the_library(spark, rule, collapse, lead):
    model, texts = model_with(rule, collapse, lead), invented_texts()
    library = SentencePieceProcessor(model_proto=model)
    df = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    for r in encoded_texts(df, model).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True), repr(texts[r.doc_id])
    for r in decoded_texts(encoded_texts(df, model), model).collect():
        assert r.text == library.decode(r.ids)


def test_windows_do_not_change_the_result(monkeypatch):
    for rule, collapse in [(None, False), ("nmt_nfkc", True)]:
        model = model_with(rule, collapse, True)
        pieces = piece_encoding.PieceEncoder(model)
        library = SentencePieceProcessor(model_proto=model)
        monkeypatch.setattr(piece_encoding, "WINDOW", 64)
        for text in invented_texts():
            data = piece_encoding.text_buffer(piece_encoding.pa.array([text]))[0]
            assert pieces.encode(data)[0].tolist() == library.encode(text or "", add_bos=True, add_eos=True), repr(text)


def test_pieces_cover_the_original_bytes(spark):
    model = model_with(None, False, True)
    library = SentencePieceProcessor(model_proto=model)
    texts = invented_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encoded_texts(df, model).collect():
        data = (texts[r.doc_id] or "").encode()
        assert [*r.starts[1:], len(data)] == r.ends  # no gap and no overlap
        for piece, start, end in zip(r.ids[1:-1], r.starts[1:-1], r.ends[1:-1], strict=True):
            spelt = library.id_to_piece(piece)
            plain = bytes([int(spelt[3:5], 16)]) if library.is_byte(piece) else spelt.replace("▁", " ").encode()
            assert data[start:end].replace("▁".encode(), b" ") in (plain, plain[1:] if start == 0 else plain)


def test_mapped_characters_keep_their_place():
    pieces = piece_encoding.PieceEncoder(model_with("nmt_nfkc", True, True))
    text = "x  ﬁ ½"
    ids, starts, ends = pieces.encode(piece_encoding.text_buffer(piece_encoding.pa.array([text]))[0])
    spans = {text.encode()[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)}
    assert any("ﬁ" in s for s in spans) and max(ends) == len(text.encode())


def test_empty_table_and_unfit_model(spark):
    model = model_with(None, False, True)
    assert encoded_texts(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
    proto = ModelProto()
    proto.ParseFromString(model)
    proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        piece_encoding.PieceEncoder(proto.SerializeToString())
