import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ablens.llm.arrays import to_list_array, iter_text_chunks
from ablens.llm.jaccard import shingle_sets
from ablens.llm.words import split_words
from tests.llm.corpus import shingles

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "É", "\x00", "abcdefg", "abcdefgh", " ", " ", "\n\x0b", " ", "\x1c"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=8
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_split_words_matches_builtin_split_without_hash_collisions(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts
    ]
    assert to_list_array(words.strings(), words.bounds).tolist() == expected

    pairs = set(zip(words.strings().tolist(), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashed = [
        set(hashes)
        for hashes in to_list_array(
            *shingle_sets(pa.array(texts, pa.string()), shingle_size)
        ).tolist()
    ]
    unhashed = [shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 60))
def test_chunking_preserves_whole_texts_and_order(texts, max_bytes):
    chunks = [
        chunk.tolist()
        for chunk in iter_text_chunks([pa.array(texts, pa.string())], max_bytes)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(filter(None, chunk)).encode()) <= max_bytes
        for chunk in chunks
    )
