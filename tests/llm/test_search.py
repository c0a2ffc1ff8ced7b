from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ablens.llm import queries
from ablens.llm.search import (
    PivotTable,
    _search_tile,
    block_counts,
    quantize,
    top_k_search,
)
from tests.helpers import assert_matches_sql, assert_rows, create_df, rows
from tests.llm.corpus import with_clashing_columns


def vectors(spark, records):
    return with_clashing_columns(
        create_df(spark, records, "vec_id long, vector array<long>")
    )


def brute_force_knn(query_records, records, k):
    neighbours = []
    for query_id, query in query_records:
        scores = [
            (-sum(map(int.__mul__, query, candidate)), vec_id)
            for vec_id, candidate in records
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def make_tile(query_records, records, pivots):
    ids, points = zip(*query_records, *records, strict=True)
    distances = np.linalg.norm(np.array(points)[:, None] - pivots, axis=2)
    return pa.table(
        {
            "vec_id": ids,
            "vector": points,
            "distances": pa.array(distances.tolist(), pa.list_(pa.float32())),
            "is_left": np.arange(len(ids)) < len(query_records),
        }
    )


def tile_rows(result):
    return [tuple(row.values()) for row in result.to_pylist()]


def make_clustered_vectors(num_clusters, cluster_size):
    rng = np.random.default_rng(2)
    return np.repeat(
        rng.integers(-500, 500, (num_clusters, 16)), cluster_size, axis=0
    ) + rng.integers(-9, 9, (num_clusters * cluster_size, 16))


def test_query_matches_sql_definition(spark, data_dirs):
    query = queries.nearest_embeddings
    data_dir = data_dirs["sf0.1"]
    assert_matches_sql(query(spark, data_dir), data_dir, queries.sql_definition(query))


def test_blocked_search_matches_brute_force_with_ties_and_large_values(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (240, 3))
    points[::3] = [2, 2, 2]
    points[1::40] = rng.integers(-(10**9), 10**9, (6, 3))
    records = list(enumerate(points.tolist(), -100))
    result_df = top_k_search(
        vectors(spark, records[::4]), vectors(spark, records), 7, block_bytes=4_000
    )
    assert_rows(result_df, brute_force_knn(records[::4], records, 7))


def test_block_counts_are_minimal_for_memory_limit_and_parallelism():
    assert block_counts(
        1_000_000, 20_000_000, k=20, block_rows=25_000, tasks=1_000
    ) == (40, 800)
    assert block_counts(10_000, 10_000, k=5, block_rows=25_000, tasks=100) == (10, 10)
    assert block_counts(10, 80_000, k=20, block_rows=25_000, tasks=12) == (1, 12)
    assert block_counts(3, 5, k=20, block_rows=0.5, tasks=2) == (3, 5)


def test_small_table_is_not_over_partitioned_on_large_cluster():
    assert block_counts(500, 10_000, k=20, block_rows=25_000, tasks=20_000) == (1, 5)
    assert block_counts(0, 0, k=20, block_rows=25_000, tasks=4) == (1, 1)


def test_prunes_most_clustered_vectors_before_scoring():
    rng = np.random.default_rng(1)
    points = (
        np.repeat(rng.integers(-500, 500, (40, 16)), 100, axis=0)
        + rng.integers(-9, 9, (4000, 16))
    ) * 1.0
    distances = np.linalg.norm(points[::100, None] - points, axis=2).astype(np.float32)
    pivot_table = PivotTable(
        np.arange(4000), points, (points**2).sum(axis=1), distances
    )
    for row in range(7, 4000, 400):
        ids, _, num_scored = pivot_table.search(points[row], distances[:, row], 10)
        assert (
            ids.tolist()
            == np.argsort(-(points @ points[row]), kind="stable")[:10].tolist()
        )
        assert num_scored <= 400


def test_batches_queries_by_nearest_pivot():
    points = make_clustered_vectors(5, 80)
    records = list(enumerate(points.tolist()))
    with mock.patch.object(
        PivotTable, "search", autospec=True, side_effect=PivotTable.search
    ) as search_spy:
        actual = _search_tile(
            make_tile(records[::2], records, points[::80]), 7, skip_own_id=True
        )
    assert search_spy.call_count == 5
    expected = brute_force_knn(records[::2], records, 7)
    assert_rows(
        tile_rows(actual),
        [(query_id, vec_id, score) for query_id, _, vec_id, score in expected],
    )


@pytest.mark.parametrize(
    "asked, most_scored", [(range(300, 400), 400), (range(7, 4000, 400), 4000)]
)
def test_batch_pruning_preserves_top_k_of_every_query(asked, most_scored):
    points = make_clustered_vectors(40, 100) * 1.0
    distances = np.linalg.norm(points[::100, None] - points, axis=2).astype(np.float32)
    pivot_table = PivotTable(
        np.arange(4000), points, (points**2).sum(axis=1), distances
    )
    ids, _, num_scored = pivot_table.search(points[asked], distances.T[asked], 10)
    assert (
        ids.tolist()
        == np.argsort(-(points[asked] @ points.T), kind="stable")[:, :10].tolist()
    )
    assert num_scored <= most_scored


@pytest.mark.parametrize("pivots", [0, 1])
def test_breaks_ties_by_smallest_id_with_and_without_self_matches(pivots):
    records = [(vec_id, [1, 2]) for vec_id in range(50, 0, -1)]
    tile = make_tile([records[0], records[-1]], records, np.zeros((pivots, 2)))
    assert_rows(
        tile_rows(_search_tile(tile, 2, skip_own_id=True)),
        [(50, 1, 5), (50, 2, 5), (1, 2, 5), (1, 3, 5)],
    )
    assert_rows(
        tile_rows(_search_tile(tile, 2, skip_own_id=False)),
        [(50, 1, 5), (50, 2, 5), (1, 1, 5), (1, 2, 5)],
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [(1, [1.0, -0.01]), (2, [0.5]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [-float("inf")]),
        (8, [1e12]),
        (None, [1.0]),
    ]
    df = create_df(
        spark, valid_rows * 2 + invalid_rows, "vec_id long, embedding array<float>"
    )
    df = df.withColumn("vector", quantize(col("embedding"), 64))
    expected = [(1, [64, -1]), (2, [32]), (3, [])]
    assert_rows(top_k_search(df, df, 20), brute_force_knn(expected, expected, 20))


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1, 2])])
    empty_df = vectors(spark, [])
    assert (
        rows(top_k_search(non_empty_df, empty_df, 3))
        == rows(top_k_search(empty_df, non_empty_df, 3))
        == []
    )
