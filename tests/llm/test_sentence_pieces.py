"""Tests for SentencePiece encoding and decoding. The random texts and toy models are synthetic."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from wagewright.llm import queries
from wagewright.llm.piece_model import PieceType, PieceModel
from wagewright.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
)
from wagewright.sources.tables import read_table


@pytest.fixture(scope="module")
def model_path():
    return queries.vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def original(model_path):
    return SentencePieceProcessor(model_file=model_path)


def generate_random_texts(count):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 13,
        "▁",
        "\n",
        "\r\n",
        "a",
        "ab",
        "the",
        "c",
        "Á",
        "翻",
        "🌳",
        "12",
        "<s>",
        "<0x41>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def build_toy_model(algorithm, collapse_spaces, symbols=()):
    """Return a small serialized SentencePiece model with byte fallback and arbitrary scores."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    pieces += [(text, 0, PieceType.USER_DEFINED) for text in symbols] + [
        (f"<0x{n:02X}>", 0, PieceType.BYTE) for n in range(256)
    ]
    normal_scores = {
        "▁": -2.3,
        "a": -3.1,
        "b": -3.7,
        "c": -4.3,
        "ab": -3.9,
        "▁a": -2.9,
        "bc": -2.2,
        "▁ab": -7.7,
    }
    pieces += [(text, score, PieceType.NORMAL) for text, score in normal_scores.items()]
    encoded_pieces = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = bytes([0x18, algorithm, 0x98, 0x02, 1])
    normalizer_spec = bytes([0x20, collapse_spaces])
    return (
        b"".join(encode_field(1, piece) for piece in encoded_pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def test_converted_tokenizer_matches_sentencepiece(model_path, original):
    tokenizer = PieceModel.parse(Path(model_path).read_bytes()).to_tokenizer()
    texts = generate_random_texts(3000)
    ids = original.encode(texts)
    assert [encoding.ids for encoding in tokenizer.encode_batch(texts)] == ids
    assert tokenizer.decode_batch(
        [[1, *sequence, 2] for sequence in ids]
    ) == original.decode(ids)


@pytest.mark.parametrize("collapse_spaces", [False, True])
@pytest.mark.parametrize("algorithm", [1, 2], ids=["unigram", "bpe"])
def test_unigram_and_bpe_models_convert_with_parity(algorithm, collapse_spaces):
    serialized = build_toy_model(algorithm, collapse_spaces)
    texts = generate_random_texts(1000)
    codec = PieceCodec(serialized)
    original = SentencePieceProcessor(model_proto=serialized)
    ids, parity = codec.encode(pa.array(texts))
    assert parity.all() and ids.to_pylist() == original.encode(texts)
    if not collapse_spaces:
        assert codec.decode(ids).to_pylist() == original.decode(ids.to_pylist())


def test_parity_mismatch_is_flagged_and_falls_back_to_sentencepiece_ids():
    serialized = build_toy_model(2, False, symbols=["<sep>"])
    texts = ["ab c", "ab <sep> c", ""]
    ids, parity = PieceCodec(serialized).encode(pa.array(texts))
    assert parity.tolist() == [True, False, True]
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        texts
    )


@pytest.mark.parametrize("content", [b"", b"{}", b"\x0a\xff"])
def test_parse_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="Not a"):
        PieceModel.parse(content)


def test_edge_case_documents_round_trip_with_parity(spark, model_path, original):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *generate_random_texts(2000), generate_text(100_000, 1)]
        ),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = encode_documents(documents(spark, rows), model_path)
    expected = [
        (doc_id, text or "", original.encode(text or "")) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df,
        [
            (doc_id, ids, len(ids), True, "▁" not in text)
            for doc_id, text, ids in expected
        ],
    )
    assert_same_rows(
        decode_documents(encoded_df, model_path),
        [(doc_id, text.replace("▁", " ")) for doc_id, text, _ in expected],
    )


def test_decode_handles_null_and_invalid_token_ids(spark, model_path, original):
    word_id = original.piece_to_id("▁the")
    invalid_byte_id = original.piece_to_id("<0xFF>")
    sequences = [
        None,
        [],
        [1, word_id, None, word_id, 2],
        [word_id, 10**9, -1],
        [word_id, invalid_byte_id],
    ]
    decoded_df = decode_documents(
        documents(spark, enumerate(sequences), "doc_id int, token_ids array<int>"),
        model_path,
    )
    assert_same_rows(decoded_df, enumerate(["", "", "the the", "the ⁇  ⁇ ", "the�"]))
    assert encode_documents(documents(spark, []), model_path).collect() == []


def test_query_matches_sentencepiece_ids(spark, small_data, original):
    expected = [
        (row.doc_id, original.encode(row.text))
        for row in read_table(spark, small_data, "documents").collect()
    ]
    actual_df = queries.sentence_piece_ids(spark, small_data).filter(
        "parity AND round_trip"
    )
    assert_same_rows(actual_df.select("doc_id", "token_ids"), expected)
