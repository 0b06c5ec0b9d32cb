"""Ids against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from hubsat.llm import sentencepiece_codec
from hubsat.llm.sentencepiece_codec import Codec, decode_ids, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")
PARTS = ["a", "the", " ", "  ", " " * 17, "\n", "é", "世", "😀", "▁", "x1", "\t", "'s", "<s>", "ing", " t"]


@pytest.mark.parametrize("part", [1 << 20, 9])
def test_ids_equal_those_of_the_library(monkeypatch, part):
    monkeypatch.setattr(sentencepiece_codec, "PART", part)
    draw, own = random.Random(9), Codec(MODEL)
    texts = [""] + ["".join(draw.choices(PARTS, k=draw.randint(1, 40))) for _ in range(400)]
    ids, exact = own.encode_exact(texts)
    assert [i.tolist() for i in ids] == SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert own.decode(ids) == [t.replace("▁", " ") for t in texts]
    assert exact == ["▁" not in t for t in texts]


def test_round_trip_of_a_table(make_docs):
    texts = ["Hello  world\n", None, "", "word " * 30_000, "Hello  world\n"]
    encoded = encode_texts(make_docs(texts), MODEL, keep=["doc_id"])
    rows = sorted(decode_ids(encoded, MODEL).collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows] == [t or "" for t in texts] and all(r.exact and r.n_tokens == len(r.ids) for r in rows)


def test_unigram_model(tmp_path):
    """A small unigram vocabulary, written by hand for the test."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = pb.TrainerSpec.UNIGRAM, True
    proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces = True, False
    kind = pb.ModelProto.SentencePiece
    special = [("<unk>", 0.0, kind.UNKNOWN), ("<s>", 0.0, kind.CONTROL), ("</s>", 0.0, kind.CONTROL)]
    letters = [(piece, -5.0 - n / 10, kind.NORMAL) for n, piece in enumerate(["▁", *"abcdehlorw"])]
    words = [("▁he", -3.1, kind.NORMAL), ("llo", -3.7, kind.NORMAL), ("▁world", -4.3, kind.NORMAL), ("hel", -3.3, kind.NORMAL), ("lo", -2.9, kind.NORMAL)]
    for piece, score, type_ in [*special, *((f"<0x{b:02X}>", 0.0, kind.BYTE) for b in range(256)), *letters, *words]:
        proto.pieces.add(piece=piece, score=score, type=type_)
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    own, draw = Codec(str(path)), random.Random(3)
    texts = ["hello world", " hello", ""] + ["".join(draw.choices(["he", "llo", " ", "world", "é", "a", "lo"], k=12)) for _ in range(200)]
    assert [i.tolist() for i in own.encode(texts)] == SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert own.decode(own.encode(texts)) == texts
