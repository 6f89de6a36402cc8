from __future__ import annotations

import random
from importlib.resources import files

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import to_multiset, table
from vaultwright.llm.pieces import PIECE_BPE, PieceCodec, decode_pieces, encode_pieces
from vaultwright.llm.tokenizer import read_vocabulary


def build_model_variant(
    rules: str | None = None, squeezes: bool = False, byte_fallback: bool = True
) -> bytes:
    """Serialize the public SentencePiece model with the given normalisation and byte fallback settings."""
    model = ModelProto.FromString(read_vocabulary(None, PIECE_BPE))
    model.normalizer_spec.remove_extra_whitespaces = squeezes
    if rules:
        model.normalizer_spec.precompiled_charsmap = (
            files("sentencepiece") / f"package_data/{rules}.bin"
        ).read_bytes()
        model.pieces.add(piece="Ａ①", type=ModelProto.SentencePiece.USER_DEFINED)
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"squeezes": True},
        {"byte_fallback": False},
        {"rules": "nfkc_cf"},
        {"rules": "nmt_nfkc", "squeezes": True},
    ],
)
def test_ids_and_byte_offsets_match_sentencepiece(settings):
    model = build_model_variant(**settings)
    rng = random.Random(0)
    parts = [
        *"aeT .\n\t1",
        " ",
        " ",
        "the",
        "\u0301",
        "\u0323",
        *"ﬁＡ①㍿ｶﾞ¨é日𝔘🜁▁",
        "\u3000",
        "\u1100",
        "\u1161",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 10))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    processor = SentencePieceProcessor(model_proto=model)
    encoded = [
        column.to_pylist() for column in PieceCodec(model).encode(pa.array(texts))
    ]
    for text, *actual in zip(texts, *encoded):
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in processor.encode_as_proto(text).pieces
        ]
        assert list(zip(*actual)) == expected, repr(text)


def test_offsets_refer_to_source_text_before_normalisation(tmp_path):
    path = tmp_path / "folding.model"
    path.write_bytes(build_model_variant("nmt_nfkc", squeezes=True))
    source = "  ｔｈｅ   ﬁrst "
    row = encode_pieces(documents([(1, source)]), str(path), with_decoded=True).first()
    assert [
        source.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ] == ["ｔｈｅ", "   ﬁrst"]
    assert row.decoded == "the first"


def test_edge_case_rows_round_trip():
    processor = SentencePieceProcessor(model_proto=build_model_variant())
    rows = make_edge_case_rows()
    result_df = decode_pieces(
        encode_pieces(
            add_conflicting_columns(documents(rows), "ids", "ends", "decoded")
        )
    )
    expected = [
        (doc_id, ids := processor.encode(text or ""), processor.decode(ids))
        for doc_id, text in rows
    ]
    assert to_multiset(result_df.select("doc_id", "ids", "decoded")) == to_multiset(
        expected
    )


def test_handles_null_ids_and_empty_input():
    decoded_df = decode_pieces(
        table("ids array<bigint>", [(None,), ([],), ([None, 264],)])
    )
    assert sorted(row.decoded for row in decoded_df.collect()) == ["", "", "a"]
    assert encode_pieces(documents([])).collect() == []
