import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ablens.llm import queries
from ablens.llm.arrays import lengths_to_bounds
from ablens.llm.jaccard import drop_near_duplicates, similarity_classes
from ablens.llm.set_trie import OrderedSets, SetTrie
from tests.helpers import assert_matches_sql, assert_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    create_documents_df,
    words,
)


def apply_random_edits(original, num_edits, seed):
    rng, edited = random.Random(seed), list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 2)] = words(
            rng.randint(0, 1), rng.random()
        )
    return edited


def make_skewed_corpus():
    """Build a corpus with a third of its rows in one near-duplicate cluster.

    It also contains a chain of overlapping documents, templated pages and pairs at the similarity threshold.
    """
    base, chain, template, borderline, long_doc = (
        words(count, count) for count in (120, 400, 90, 104, 30_000)
    )
    texts = [apply_random_edits(base, seed % 5, seed) for seed in range(60)]
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    texts += [template + words(seed % 20, seed) for seed in range(40)]
    texts += [
        borderline,
        borderline[:84],
        borderline[21:],
        long_doc,
        apply_random_edits(long_doc, 200, 0),
        ["Two", "WORDS"],
        ["two", "words"],
        ["É"],
        ["é"],
    ]
    texts += [["la"] * 5, ["la"] * 50, ["la"] * 4]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


def test_query_matches_sql_definition(spark, data_dirs):
    query = queries.near_duplicate_classes
    data_dir = data_dirs["sf0.01"]
    assert_matches_sql(query(spark, data_dir), data_dir, queries.sql_definition(query))


def test_splits_skewed_cells_without_dropping_or_duplicating_links(
    spark, without_broadcasts
):
    records = make_skewed_corpus()
    assert_rows(
        similarity_classes(create_documents_df(spark, records), block=12),
        brute_force_components(records),
    )


def test_skipping_connected_documents_preserves_components(spark):
    records = make_skewed_corpus()
    result_df = similarity_classes(
        create_documents_df(spark, records), 3, 88, count_links=False, block=3
    )
    assert_rows(result_df, [row[:3] for row in brute_force_components(records, 3, 88)])


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(words(60, 0))
    expected = [(1, text), (3, None), (4, None), (5, "b"), (6, "again")]
    docs_df = create_documents_df(
        spark, [*expected, (2, f"{text} more"), (5, "a"), (6, "again"), (None, "no id")]
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(rows(result_df, "doc_id", "text"), expected)


def test_empty_table_has_no_classes_and_zero_threshold_is_rejected(spark):
    assert rows(similarity_classes(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="0%"):
        similarity_classes(create_documents_df(spark, []), min_percent=0)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.integers(1, 100),
)
def test_trie_join_finds_exactly_the_similar_pairs_with_eligible_first_shared_token(
    samples, min_percent
):
    weights = np.array([1, 3, 1, 2, 1, 1, 5, 1])
    is_eligible = np.arange(8) % 3 != 1
    sets = [sorted(tokens) for tokens, _ in samples]
    sizes = np.array(
        [weights[list(tokens)].sum() + num_unshared for tokens, num_unshared in samples]
    )
    ordered_sets = OrderedSets(
        np.concatenate(sets),
        lengths_to_bounds(list(map(len, sets))),
        sizes,
        np.arange(len(sets)),
    )

    def is_linked(left, right):
        shared = np.intersect1d(sets[left], sets[right])
        overlap = weights[shared].sum()
        return (
            100 * overlap >= min_percent * (sizes[left] + sizes[right] - overlap)
            and is_eligible[shared[0]]
        )

    actual = SetTrie(ordered_sets, weights).join(ordered_sets, is_eligible, min_percent)
    expected = [
        (left, right)
        for left in range(len(sets))
        for right in range(left)
        if is_linked(left, right)
    ]
    assert (
        sorted((left, right) for left, matches in actual for right in matches)
        == expected
    )
