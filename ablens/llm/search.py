"""Exact top-k maximum inner product search with pivot-based pruning.

Distances from each vector to a few dozen pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' pivot distances is a lower bound on the distance between them. Combined
with their norms, this gives an upper bound on their inner product. Queries with the same nearest pivot
are batched and scan the candidates in descending order of upper bound. A candidate is scored only if it
could enter the top k of a query in the batch. This prunes most candidates in clustered data, but is
ineffective on unstructured, high-dimensional data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    size,
    transform,
    when,
    zeroifnull,
)

from ablens.llm.arrays import flatten_lists, to_list_array
from ablens.llm.frames import deterministic_uniform, apply_per_tile, materialize
from ablens.plans.sizes import get_parallelism

# Limit on the squared norm that guarantees every inner product fits in an int64.
_MAX_SQUARED_LENGTH = 9e18

# Even a small block emits k rows per query, so blocks are not split below this multiple of k just for parallelism.
_CANDIDATES_PER_RESULT = 100

# Large enough for efficient matrix multiplication, small enough to keep a batch's scores and bounds in CPU cache.
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 1 << 15

_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, non-finite and out-of-range values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    pivots: int = 32,
    pivot_sample: int = 2048,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array column ``vector``. Ties are broken by ascending id.

    Each (query block, candidate block) pair is processed in one task. Blocks are limited to roughly
    ``block_bytes`` regardless of vector dimension, so neither input has to fit in memory. Pivots are
    selected from a sample of about ``pivot_sample`` candidates. Block and pivot settings affect only
    performance, never the result.

    Rows are dropped if the id, the vector or any component is null, or if their scores could overflow.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    candidates = materialize(_clean_vectors(candidates), "vectors")
    n_candidates, candidate_dim = _shape(candidates)
    sample = (
        candidates.filter(deterministic_uniform("vec_id") * n_candidates < pivot_sample)
        .toArrow()
        .sort_by("vec_id")
    )
    pivot_vectors = _select_pivots(_to_matrix(sample["vector"]), pivots)
    queries = _with_distances(_clean_vectors(queries), pivot_vectors)
    candidates = _with_distances(candidates, pivot_vectors)
    n_queries, query_dim = _shape(queries)
    block_rows = block_bytes / (
        8 * (1 + max(candidate_dim, query_dim)) + 4 * len(pivot_vectors)
    )
    n_blocks = tuple(
        map(
            lit,
            block_counts(
                n_queries,
                n_candidates,
                k,
                block_rows,
                get_parallelism(queries.sparkSession),
            ),
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, skip_own_id)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        apply_per_tile(
            queries,
            candidates,
            "vec_id",
            n_blocks,
            search_tile,
            "query_id long, vec_id long, score long",
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def block_counts(
    n_queries: int, n_candidates: int, k: int, block_rows: float, tasks: int
) -> tuple[int, int]:
    """Return the smallest query and candidate block counts that satisfy ``block_rows`` and the target parallelism.

    Each side is shuffled once per block of the other side, so equal-sized blocks minimise shuffle volume.
    """
    target_rows = max(
        math.sqrt(n_queries * n_candidates / tasks), _CANDIDATES_PER_RESULT * k
    )
    query_blocks = max(
        math.ceil(n_queries / max(block_rows, 1)), round(n_queries / target_rows), 1
    )
    target_candidate_blocks = min(
        math.ceil(tasks / query_blocks), n_candidates // (_CANDIDATES_PER_RESULT * k)
    )
    return query_blocks, max(
        math.ceil(n_candidates / max(block_rows, 1)), target_candidate_blocks, 1
    )


@dataclass(frozen=True)
class PivotTable:
    """A search index over a block of candidates, with one row of ``distances`` per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_lengths: np.ndarray
    distances: np.ndarray

    def score_caps(
        self,
        queries: np.ndarray,
        query_distances: np.ndarray,
        candidate_indices: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return an upper bound on each query-candidate score, with a margin for float32 rounding error."""
        squared_norms = self.squared_lengths[candidate_indices]
        max_diffs = np.zeros((len(queries), len(squared_norms)), dtype=np.float32)
        for pivot_to_queries, pivot_to_candidates in zip(
            query_distances.T, self.distances, strict=True
        ):
            diff = pivot_to_queries[:, None] - pivot_to_candidates[candidate_indices]
            np.maximum(max_diffs, np.abs(diff, out=diff), out=max_diffs)
        max_pivot_distance = query_distances.max(
            axis=1, initial=0, keepdims=True
        ).astype(np.float64)
        distance_lower_bound = np.maximum(
            max_diffs.astype(np.float64) * (1 - 1e-6) - 1e-6 * max_pivot_distance, 0
        )
        return (
            (squared_norms + _squared_lengths(queries)[:, None]) * (1 + 1e-12)
            - distance_lower_bound**2
        ) / 2

    def search(
        self, queries: np.ndarray, query_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` candidates, and the number of candidates scored.

        Accepts a single query, or a matrix of queries with one result row each. Candidates are scanned in
        order of the first query's upper bounds, so pruning is more effective when the queries are close together.
        """
        shape = (*queries.shape[:-1], min(k, len(self.ids)))
        queries, query_distances = np.atleast_2d(queries, query_distances)
        (first_upper_bounds,) = self.score_caps(queries[:1], query_distances[:1])
        order = np.argsort(-first_upper_bounds)

        ids, scores = (
            np.empty((len(queries), 0), dtype)
            for dtype in (np.int64, self.vectors.dtype)
        )
        n_scanned = n_scored = 0
        while n_scanned < len(order):
            batch = order[
                n_scanned : n_scanned
                + max(4 * k, min(3 * n_scanned, _PAIR_BATCH_SIZE // len(queries)))
            ]
            n_scanned += len(batch)
            if n_scored >= k:
                is_pruned = first_upper_bounds[batch] < scores[0, -1]
                # Candidates the first query cannot prune are scored anyway, so skip their bounds for other queries.
                if len(queries) > 1 and is_pruned.any():
                    upper_bounds = self.score_caps(
                        queries[1:], query_distances[1:], batch[is_pruned]
                    )
                    is_pruned[is_pruned] = (upper_bounds < scores[1:, -1:]).all(axis=0)
                batch = batch[~is_pruned]
            if len(batch):
                n_scored += len(batch)
                batch_scores = queries @ self.vectors.take(batch, axis=0).T
                batch_ids = np.broadcast_to(self.ids[batch], batch_scores.shape)
                ids, scores = _select_top_k(
                    np.hstack([ids, batch_ids]),
                    np.hstack([scores, batch_scores]),
                    min(k, n_scored),
                )
        return ids.reshape(shape), scores.astype(np.int64).reshape(shape), n_scored


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores per row, ordered by descending score and then ascending id."""
    n_rows, n_columns = scores.shape
    rows, columns = np.divmod(
        np.flatnonzero(scores >= np.partition(scores, -k)[:, [-k]]), n_columns
    )
    ids = ids[rows, columns]
    scores = scores[rows, columns]
    row_starts = np.searchsorted(rows, np.arange(n_rows))
    top_indices = np.lexsort((ids, -scores, rows))[row_starts[:, None] + np.arange(k)]
    return ids[top_indices], scores[top_indices]


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<long>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(isnotnull("vec_id") & (squared_norm <= _MAX_SQUARED_LENGTH))
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension."""
    return tuple(df.agg(count("*"), zeroifnull(F.max(size("vector")))).first())


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select well-separated pivots from the sample by farthest-first traversal."""
    points = sample.astype(np.float64)
    min_squared_distances = np.full(len(points), np.inf)
    pivot_indices = []
    for _ in range(min(n_pivots, len(points))):
        pivot_indices.append(int(min_squared_distances.argmax()))
        min_squared_distances = np.minimum(
            min_squared_distances, _squared_lengths(points - points[pivot_indices[-1]])
        )
    return points[pivot_indices]


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @arrow_udf("array<float>")
    def compute_pivot_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            points = _to_matrix(batch, pivots.shape[1]).astype(np.float64)
            distances = np.empty((len(points), len(pivots)), dtype=np.float32)
            for i, pivot in enumerate(pivots):
                distances[:, i] = np.sqrt(
                    _squared_lengths(
                        points - np.pad(pivot, (0, points.shape[1] - len(pivot)))
                    )
                )
            yield to_list_array(
                distances.ravel(), np.arange(len(points) + 1) * len(pivots)
            )

    return materialize(
        df.withColumn("distances", compute_pivot_distances("vector")), "pivot-table"
    )


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    vectors = _to_matrix(tile["vector"])
    distances = pc.list_flatten(tile["distances"]).to_numpy().reshape(len(ids), -1)
    squared_norms = _squared_lengths(vectors)
    # Floating-point multiplication is fastest, and is exact as long as every partial sum fits in the mantissa.
    vectors = vectors.astype(
        np.float32
        if squared_norms.max() < 2**24
        else np.float64 if squared_norms.max() < 2**52 else np.int64
    )

    is_query = tile["is_left"].to_numpy()
    is_candidate = ~is_query
    index = PivotTable(
        ids[is_candidate],
        vectors[is_candidate],
        squared_norms[is_candidate],
        np.ascontiguousarray(distances[is_candidate].T),
    )
    ids = ids[is_query]
    vectors = vectors[is_query]
    distances = distances[is_query]
    results = [np.empty((3, 0), dtype=np.int64)]
    for rows in _group_by_nearest_pivot(distances):
        # Fetch k + 1 results in case one is a self-match.
        top_ids, scores, _ = index.search(vectors[rows], distances[rows], k + 1)
        query_ids = np.broadcast_to(ids[rows, None], top_ids.shape)
        is_eligible = (top_ids != query_ids) | (not skip_own_id)
        results.append(
            np.stack([query_ids, top_ids, scores])[
                :, is_eligible & (is_eligible.cumsum(axis=1) <= k)
            ]
        )
    return pa.table(list(np.concatenate(results, axis=1)), schema=_RESULT_SCHEMA)


def _group_by_nearest_pivot(distances: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of row indices, grouped by nearest pivot and sorted by distance to that pivot."""
    nearest_pivot = (
        distances.argmin(axis=1) if distances.size else np.zeros(len(distances))
    )
    order = np.lexsort((distances.min(axis=1, initial=np.inf), nearest_pivot))
    for group in np.split(order, np.flatnonzero(np.diff(nearest_pivot[order])) + 1):
        for start in range(0, len(group), _QUERY_BATCH_SIZE):
            yield group[start : start + _QUERY_BATCH_SIZE]


def _to_matrix(vectors: pa.Array, min_dim: int = 0) -> np.ndarray:
    values, bounds = flatten_lists(vectors)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors, dtype=np.float64)
