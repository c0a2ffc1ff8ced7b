import random
import re

import pytest

from ablens.llm import queries
from ablens.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_matches_sql, assert_rows, create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def create_benchmark_df(spark, items):
    return with_clashing_columns(
        create_df(spark, items, "item_id long, text string").coalesce(2)
    )


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def window_matches(window, candidate, min_percent):
    ngram_size = min(len(window), 3)
    matches = [
        window[i : i + ngram_size] == candidate[i : i + ngram_size]
        for i in range(len(window) - ngram_size + 1)
    ]
    return 100 * sum(matches) >= min_percent * len(matches)


def brute_force_contamination(texts, items, window_size, min_percent):
    windows = [
        (item_id, words[offset : offset + window_size])
        for item_id, text in items
        if (words := words_of(text))
        for offset in range(max(len(words) - window_size + 1, 1))
    ]
    for doc_id, words in enumerate(map(words_of, texts)):
        hits = [
            (item_id, offset, offset + len(window))
            for item_id, window in windows
            for offset in range(len(words) - len(window) + 1)
            if window_matches(window, words[offset : offset + len(window)], min_percent)
        ]
        covered_positions = {
            position for _, start, end in hits for position in range(start, end)
        }
        matched_ids = {str(item_id) for item_id, _, _ in hits if item_id is not None}
        yield doc_id, len(words), len(covered_positions), sorted(
            {hit[1:] for hit in hits}
        ), sorted(matched_ids)


def test_query_matches_sql_definition(spark, data_dirs):
    query = queries.benchmark_overlap
    data_dir = data_dirs["sf0.01"]
    assert_matches_sql(query(spark, data_dir), data_dir, queries.sql_definition(query))


@pytest.mark.parametrize("size, min_percent", [(6, 100), (10, 60)])
def test_matches_brute_force_on_small_vocabulary(
    spark, without_broadcasts, size, min_percent
):
    rng = random.Random(size)

    def make_random_text(max_words):
        return " ".join(rng.choices(["a", "B,", "é"], k=rng.randint(4, max_words)))

    items = [
        *((i, make_random_text(14)) for i in range(12)),
        (20, "ONE"),
        (20, "one"),
        (21, "çödé 漢字"),
    ]
    items += [(22, None), (23, "?!"), (None, "endoftext")]
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(30) for _ in range(60))]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        size,
        min_percent,
    )
    assert sorted(rows(result_df)) == list(
        brute_force_contamination(texts, items, size, min_percent)
    )


def test_drops_only_contaminated_rows(spark):
    item = generate_text(20, "item")
    nine_words = " ".join(item.split()[:9])
    clean = [(1, nine_words), (1, nine_words), (2, generate_text(50, 2)), (None, None)]
    contaminated = [
        (2, item.upper()),
        (None, item),
        (3, f"{generate_text(400_000, 3)} {item}"),
        (4, item),
        (4, item),
    ]
    docs_df = create_documents_df(spark, clean + contaminated)
    result_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(0, item)]))
    assert result_df.columns == docs_df.columns
    assert_rows(rows(result_df, "doc_id", "text"), clean)


def test_empty_tables(spark):
    assert rows(
        find_contamination(
            create_documents_df(spark, ["a b"]), create_benchmark_df(spark, [])
        )
    ) == [(0, 2, 0, [], [])]
    assert (
        rows(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, [(0, "a b")])
            )
        )
        == []
    )
