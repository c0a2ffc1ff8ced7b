import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ablens.llm import queries
from ablens.llm.arrays import to_list_array
from ablens.llm.token_store import Encoder, read_token_store, write_token_store
from tests.helpers import create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
)

WORD_TOKENIZER = queries.tokenizer_file(queries.WORD_TOKENIZER)
BYTE_TOKENIZER = queries.tokenizer_file("byte_bpe_50k.json")


def reference_encode(records, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    expected = []
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, offset, ids))
        offset += len(ids)
    return expected


@pytest.fixture(scope="module")
def word_encoder():
    return Encoder(Path(WORD_TOKENIZER).read_text(encoding="utf-8"), by_word=True)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text("aJIsST'., \n\x1c\x85<|1Σ\u0301\u0307\u030c\u0338") | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    expected = [
        encoding.ids
        for encoding in word_encoder.tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        to_list_array(*word_encoder.encode(pa.array(texts, pa.string()))).tolist()
        == expected
    )


def test_query_matches_reference_tokenizer(spark, data_dirs):
    expected = reference_encode(
        sorted(read_table_rows(data_dirs["sf0.001"], "documents", "doc_id", "text")),
        WORD_TOKENIZER,
        1,
    )
    digests = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in expected
    ]
    assert (
        sorted(rows(queries.stored_token_ids(spark, data_dirs["sf0.001"]))) == digests
    )


@pytest.mark.parametrize(
    "tokenizer, by_word, end_id",
    [(WORD_TOKENIZER, True, 1), (BYTE_TOKENIZER, False, 70_000)],
)
def test_edge_case_rows_round_trip(spark, tmp_path, tokenizer, by_word, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        "It 's e \u0301 ΟΔΟΣ\u2003İ's 12",
        "J\u030c a.'s b,. <|Endoftext|>",
        ",x",
        generate_text(30_000, 0),
    ]
    records = [(None, "no id"), *enumerate(texts), *[(99, "again")] * 4]
    path = str(tmp_path / "a store")
    write_token_store(
        create_documents_df(spark, records[::-1]),
        path,
        tokenizer,
        end_id,
        by_word=by_word,
    )
    actual = rows(read_token_store(spark, path))
    assert sorted(actual, key=lambda row: row[1]) == reference_encode(
        records, tokenizer, end_id
    )


def test_random_access_uses_index_and_compression_dictionary(spark, tmp_path):
    records = [(doc_id, generate_text(40, doc_id)) for doc_id in range(1500)]
    path = tmp_path / "store"
    write_token_store(
        create_documents_df(spark, records), str(path), WORD_TOKENIZER, 1, by_word=True
    )
    expected = reference_encode(records, WORD_TOKENIZER, 1)
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for _, _, ids in expected
    )
    assert (
        sum(file.stat().st_size for file in path.glob("tokens/*"))
        < 0.9 * size_without_dictionary
    )

    # Simulate a partial file left behind by a lost executor.
    (path / "tokens" / "part-000000-lost.zst").write_bytes(b"half a file")
    requested_ids_df = create_df(
        spark, [(3,), (4,), (9,), (1400,), (5000,)], "doc_id long"
    )
    assert sorted(rows(read_token_store(spark, str(path), requested_ids_df))) == [
        expected[doc_id] for doc_id in (3, 4, 9, 1400)
    ]

    (path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(path))


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "store")
    write_token_store(
        create_documents_df(spark, []), path, WORD_TOKENIZER, 1, by_word=True
    )
    assert rows(read_token_store(spark, path)) == []
    with pytest.raises(FileExistsError):
        write_token_store(create_documents_df(spark, ["new"]), path, WORD_TOKENIZER, 1)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_store(
            create_documents_df(spark, ["a b"]),
            str(tmp_path / "store"),
            BYTE_TOKENIZER,
            1,
            by_word=True,
        )
