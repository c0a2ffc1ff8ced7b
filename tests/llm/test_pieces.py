import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from ablens.llm import queries
from ablens.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from tests.helpers import create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
)

MODEL_FILE = queries.tokenizer_file(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)


def make_unigram_model(scores):
    """Serialize a synthetic unigram model as a protocol buffer containing <unk> and the given scored pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    return b"".join(
        encode_field(1, piece)
        for piece in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


MODELS = {
    "bpe": Path(MODEL_FILE).read_bytes(),
    "unigram": make_unigram_model(
        {
            "▁": -3,
            "t": -4,
            "h": -4,
            "e": -3.5,
            "n": -4,
            "th": -5,
            "he": -4.5,
            "▁t": -6,
            "▁the": -9,
            "hen": -7,
            "et": -9,
        }
    ),
}


@pytest.fixture(scope="module", params=MODELS)
def codecs(request):
    model = MODELS[request.param]
    return (
        PieceEncoder(model),
        PieceDecoder(model),
        SentencePieceProcessor(model_proto=model),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text("then  ing.\n▁é1=-") | st.text(), max_size=12))
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    encoder, decoder, reference = codecs
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [reference.encode(text) for text in texts]
    assert decoder.decode(ids).tolist() == [
        reference.decode(sequence) if sequence else "" for sequence in ids.tolist()
    ]


def test_query_round_trips_every_document(spark, data_dirs):
    records = sorted(
        read_table_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, ids := REFERENCE_TOKENIZER.encode(text), len(ids), True)
        for doc_id, text in records
    ]
    assert sorted(rows(queries.document_pieces(spark, data_dirs["sf0.01"]))) == expected


def test_edge_case_rows_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " " * 77 + "indented",
        generate_text(50_000, 0),
    ]
    encoded_df = create_documents_df(spark, texts).withColumn(
        "ids", encode_pieces(col("text"), MODEL_FILE)
    )
    actual = rows(encoded_df, "ids", decode_pieces(col("ids"), MODEL_FILE))
    assert actual == [
        (None if text is None else REFERENCE_TOKENIZER.encode(text), text)
        for text in texts
    ]
    assert (
        rows(create_documents_df(spark, []), encode_pieces(col("text"), MODEL_FILE))
        == []
    )


def test_decodes_control_and_invalid_token_ids(spark):
    ids_df = create_df(
        spark,
        [
            ([1, *REFERENCE_TOKENIZER.encode("hi"), 2],),
            ([None, -1, 10**6],),
            ([258],),
            ([],),
        ],
        "ids array<long>",
    )
    assert rows(ids_df, decode_pieces(col("ids"), MODEL_FILE)) == [
        ("hi",),
        (" ⁇ " * 3,),
        ("�",),
        ("",),
    ]


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="across words"):
        PieceEncoder(make_unigram_model({"a": -1, "a▁b": -2}))
