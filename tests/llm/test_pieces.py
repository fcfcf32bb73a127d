"""Test the transducer-based tokenizer against the SentencePiece library using the same model files."""

import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import lit

from tests.llm.corpora import documents
from tests.tables import read_rows, rows_of
from vacancylake.llm.piece_model import PieceModel
from vacancylake.llm.pieces import DEFAULT_MODEL, decode, encode
from vacancylake.llm.queries import tokenize_documents
from vacancylake.sources.tables import create_small_table

FRAGMENTS = [
    *(
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "\x00",
        " ",
        "▁",
        "<s>",
        "<unk>",
        "<0x41>",
        "=" * 9,
        "...",
        "1",
    ),
    *(
        "a",
        "aa",
        "b",
        "ab",
        "the",
        "ing",
        "The",
        "é",
        "é",
        "ﬁ",
        "Ａ",
        "ß",
        "привет",
        "日本語",
        "😀",
        "𝔘",
        "�",
    ),
]


def make_edge_case_texts(count):
    rng = random.Random(count)
    return [
        "",
        *FRAGMENTS,
        *(
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 12)))
            for _ in range(count)
        ),
    ]


def field(number, content):
    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(content, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", content)
    if isinstance(content, int):
        return encode_varint(number << 3) + encode_varint(content)
    return encode_varint(number << 3 | 2) + encode_varint(len(content)) + content


def unigram_model():
    """Build a serialized unigram model whose log probabilities sum exactly in floating point."""
    scores = {
        "▁": -3,
        "a": -2,
        "b": -2.5,
        "aa": -3.75,
        "ab": -4.75,
        "▁a": -4.25,
        "aab": -5.125,
        "▁the": -2,
        "éé": -1,
    }
    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, score, 1) for text, score in scores.items()]
    serialized = (
        field(1, text.encode()) + field(2, float(score)) + field(3, kind)
        for text, score, kind in pieces
    )
    return b"".join(field(1, piece) for piece in serialized) + field(2, field(35, 1))


@pytest.fixture(scope="module")
def bpe_model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(
    params=["bpe", "bpe without prefix", "bpe with NFKC and squeezed spaces", "unigram"]
)
def model_file(request, bpe_model):
    if request.param == "unigram":
        return unigram_model()
    if "NFKC" in request.param:
        rules = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        return bpe_model + rules + field(3, field(3, 1) + field(4, 1) + field(5, 1))
    return bpe_model + field(3, field(3, int("without" not in request.param)))


def test_token_ids_match_sentencepiece(spark, model_file):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    df = documents(spark, make_edge_case_texts(5000)).withColumn("encoded", lit("mine"))
    for row in rows_of(encode(df, PieceModel.parse(model_file))):
        assert row["token_ids"] == reference.encode(row["text"]), row["text"]
        assert row["is_lossless"] == (
            reference.decode(row["token_ids"]) == row["text"]
        ), row["text"]
        assert row["encoded"] == "mine"


def test_documents_round_trip_without_truncation(spark, corpus_dir, bpe_model):
    reference = sentencepiece.SentencePieceProcessor(model_proto=bpe_model)
    rows = rows_of(
        decode(tokenize_documents(spark, corpus_dir), PieceModel.parse(bpe_model))
    )
    input_rows = read_rows(corpus_dir, "documents")
    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        repr((row["doc_id"], row["text"])) for row in input_rows
    )
    for row in rows:
        ids = None if row["text"] is None else reference.encode(row["text"])
        expected = (None, None, None) if ids is None else (ids, len(ids), True)
        assert (row["token_ids"], row["n_tokens"], row["is_lossless"]) == expected


def test_decoding_random_ids_matches_sentencepiece(spark, bpe_model):
    reference = sentencepiece.SentencePieceProcessor(model_proto=bpe_model)
    rng = random.Random(1)
    sequences = [
        [rng.randrange(rng.choice([3, 262, 32_000])) for _ in range(n % 7)]
        for n in range(2000)
    ]
    df = create_small_table(spark, zip(sequences), "token_ids array<int>")
    for ids, text in decode(df, PieceModel.parse(bpe_model)).collect():
        assert text == reference.decode(ids), ids


def test_decode_overwrites_text_column_and_handles_empty_input(spark, bpe_model):
    model = PieceModel.parse(bpe_model)
    encoded_df = encode(documents(spark, ["Hello"] * 2), model).withColumn(
        "text", lit(7)
    )
    assert [row.text for row in decode(encoded_df, model).collect()] == ["Hello"] * 2
    assert decode(encoded_df.filter("doc_id < 0"), model).collect() == []


def test_invalid_ids_decode_as_unknown_token(spark, bpe_model):
    df = create_small_table(
        spark, zip([[None], [-1], [2**40], None]), "token_ids array<bigint>"
    )
    assert [row.text for row in decode(df, PieceModel.parse(bpe_model)).collect()] == [
        " ⁇ "
    ] * 3 + [None]


def test_rejects_model_without_byte_fallback(bpe_model):
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.parse(bpe_model + field(2, field(35, 0)))
