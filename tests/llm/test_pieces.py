"""Test that token ids match the SentencePiece library and that round trips are lossless."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, with_conflicting_columns
from threadmill.llm import pieces, queries
from threadmill.llm.viterbi import PieceCodec
from threadmill.llm.vocabulary import (
    BYTE,
    DEFAULT_MODEL,
    NORMAL,
    UNKNOWN,
    read_vocabulary,
)
from threadmill.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def random_texts(fragments, count=3000):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def write_model(
    path: Path, scores: dict[str, float], model_type: int, lossless: bool = True
) -> str:
    """Write a SentencePiece model file with the given pieces, the unknown piece and all byte-fallback pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    entries = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    entries += [(text, score, NORMAL) for text, score in scores.items()]
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, 1])
    normalizer_spec = bytes([0x18, 1, 0x20, not lossless])
    path.write_bytes(
        b"".join(encode_piece(*entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )
    return str(path)


def test_token_ids_match_sentencepiece(spark, odd_corpus, library):
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in odd_corpus.documents
    ]
    assert_same_rows(
        queries.piece_ids(spark, odd_corpus.folder),
        [(i, ids, len(ids), True) for i, ids in encoded],
    )


def test_matches_sentencepiece_on_repeated_spaces_and_rare_characters(codec, library):
    texts = random_texts([*"ae .-=*0\n\té梦😀о\x00", "  ", " " * 17, "th", "ла", "<s>"])
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_matches_sentencepiece_with_tied_and_unsorted_scores(tmp_path, model_type):
    rng = random.Random(1)
    piece_texts = [
        *"abc▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(90)),
    ]
    path = write_model(
        tmp_path / "own.model",
        {text: -rng.randint(1, 12) for text in piece_texts},
        model_type,
    )
    samples = random_texts("aabbc é")
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(samples)
    assert (
        PieceCodec(read_vocabulary(path)).encode(pa.array(samples)).to_pylist()
        == expected
    )


def test_rejects_lossy_model(tmp_path):
    with pytest.raises(ValueError, match="loses text"):
        read_vocabulary(
            write_model(tmp_path / "own.model", {"a": -1}, 1, lossless=False)
        )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁a"), max_size=6))
def test_round_trip_is_lossless(codec, texts):
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == [
        text.encode() for text in texts
    ]


def test_decodes_dataframe_and_handles_invalid_ids(spark, codec):
    rows = [(1, " two  spaces▁😀"), (None, ""), (2, None)]
    encoded_df = pieces.encode(
        with_conflicting_columns(documents(spark, rows)), codec
    ).drop("text")
    decoded_df = pieces.decode(encoded_df, codec).select("doc_id", "text", "x")
    assert_same_rows(
        decoded_df, [(doc_id, text or "", "mine") for doc_id, text in rows]
    )

    first_byte_id = 3
    edge_case_rows = [
        (None,),
        ([1, 2],),
        ([None, -1, codec.size],),
        ([first_byte_id + 0xC3],),
    ]
    decoded_df = pieces.decode(
        create_small_dataframe(spark, edge_case_rows, "ids array<int>"), codec
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "⁇  ⁇  ⁇ ", "�"]
