"""Top-k inner product search over one shard of vectors (Teflioudi, Gemulla and Mykytiuk, 2015).

Each query has a *score threshold*: a lower bound that ``k`` vectors are known to reach. The shard
is scanned in buckets by descending norm. For each bucket, the score threshold implies a minimum
cosine similarity with the query, the local threshold. If it exceeds 1, the bucket is skipped. If it
is high, it restricts each coordinate to a narrow range, which is looked up in sorted lists. If it
is low, vectors are pruned by norm only. Remaining candidates are verified in exact integer
arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import lengths_to_segment_ids, concat_ranges, run_offsets

_BUCKET_ROWS = 1024
_QUERIES_PER_BATCH = 256
_PRODUCTS_PER_BATCH = 1 << 18

# At or above this local threshold, coordinate pruning is faster than a matrix multiplication.
_COORDINATE_THRESHOLD = 0.9
_FOCUS_COORDINATES = 4

# Widen every bound by this cosine margin so that rounding errors never drop a result.
_TOLERANCE = 1e-9

_SCORE_LIMITS = np.iinfo(np.int64)


def max_vector_dimension(table: pa.Table) -> int:
    """Return the largest dimension in the ``vector`` column, with a minimum of 1."""
    return pc.max(pc.list_value_length(table["vector"])).as_py() or 1


@dataclass(frozen=True)
class Vectors:
    """Integer vectors stored as matrix rows, with their ids."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimension: int) -> Vectors:
        """Build from the ``id`` and ``vector`` columns, truncated or zero-padded to ``dimension``."""
        vectors = table["vector"]
        if max_vector_dimension(table) > dimension:
            vectors = pc.list_slice(vectors, 0, dimension)
        sizes = pc.list_value_length(vectors).to_numpy()
        values = np.zeros((len(table), dimension), np.int64)
        values[np.arange(dimension) < sizes[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return cls(table["id"].to_numpy(), values)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, indices: np.ndarray) -> Vectors:
        return Vectors(self.ids[indices], self.values[indices])

    @cached_property
    def lengths(self) -> np.ndarray:
        """The Euclidean norms, clamped to a small epsilon so zero vectors need no special case."""
        return np.maximum(
            np.linalg.norm(self.values.astype(np.float64), axis=1), _TOLERANCE
        )

    @cached_property
    def directions(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return self.values / self.lengths[:, None]

    @cached_property
    def sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Each coordinate's sorted values, offset by 4 times its index, and their row indices."""
        row_idx = np.argsort(self.directions.T, axis=1)
        values = np.take_along_axis(self.directions.T, row_idx, axis=1)
        return (values + 4 * np.arange(len(row_idx))[:, None]).ravel(), row_idx.ravel()


def search_top_k(
    queries: Vectors, thresholds: np.ndarray, shard: Vectors, k: int, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` results that meet its threshold, and the updated thresholds.

    Each column of the result array holds a query row index, a vector id and a score.
    """
    thresholds = thresholds.copy()
    by_norm_desc = np.argsort(-shard.lengths)
    query_batches = np.split(
        np.arange(len(queries)), range(0, len(queries), _QUERIES_PER_BATCH)[1:]
    )
    top_k = [np.empty((3, 0), np.int64) for _ in query_batches]
    for start in range(0, len(shard), _BUCKET_ROWS):
        bucket = shard[by_norm_desc[start : start + _BUCKET_ROWS]]
        for batch_idx, query_batch in enumerate(query_batches):
            results = [top_k[batch_idx]]
            for query_idx, vector_idx in generate_candidates(
                queries, query_batch, thresholds, bucket
            ):
                scores = _exact_products(queries, query_idx, bucket, vector_idx)
                is_excluded = (
                    queries.ids[query_idx] == bucket.ids[vector_idx]
                ) & exclude_self
                keep_mask = (scores >= thresholds[query_idx]) & ~is_excluded
                results.append(
                    np.stack([query_idx, bucket.ids[vector_idx], scores])[:, keep_mask]
                )
            top_k[batch_idx] = _keep_top_k(np.hstack(results), k, thresholds)
    return np.hstack(top_k), thresholds


def generate_candidates(
    queries: Vectors, query_idx: np.ndarray, thresholds: np.ndarray, bucket: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield paired query and bucket row indices, a superset of those that meet the thresholds."""
    min_projections = (
        thresholds[query_idx] / queries.lengths[query_idx]
        - _TOLERANCE * bucket.lengths[0]
    )
    min_cosines = min_projections / bucket.lengths[0]
    low = min_cosines < _COORDINATE_THRESHOLD
    high = (min_cosines >= _COORDINATE_THRESHOLD) & (min_cosines <= 1)
    if low.any():
        local_idx, vector_idx = _prune_by_norm(
            queries.directions[query_idx[low]], min_projections[low], bucket
        )
        yield query_idx[low][local_idx], vector_idx
    if high.any():
        local_idx, vector_idx = _prune_by_coordinates(
            queries.directions[query_idx[high]], min_cosines[high], bucket
        )
        yield query_idx[high][local_idx], vector_idx


def _prune_by_norm(
    directions: np.ndarray, min_projections: np.ndarray, bucket: Vectors
) -> tuple:
    n_eligible = np.count_nonzero(bucket.lengths >= min_projections.min())
    projections = (
        directions @ bucket.directions[:n_eligible].T * bucket.lengths[:n_eligible]
    )
    return np.nonzero(projections >= min_projections[:, None])


def _prune_by_coordinates(
    directions: np.ndarray, min_cosines: np.ndarray, bucket: Vectors
) -> tuple:
    """Prune candidates using per-coordinate bounds from the triangle inequality.

    A vector's angle to an axis differs from the query's by at most the angle between the two.
    """
    focus_dims = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(directions, focus_dims, axis=1).clip(-1, 1))
    max_angle = np.arccos(min_cosines)[:, None] + _TOLERANCE**0.5
    lower = np.cos(np.minimum(angles + max_angle, np.pi)) - _TOLERANCE
    upper = np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE

    sorted_values, sorted_rows = bucket.sorted_lists
    starts = sorted_values.searchsorted(lower[:, 0] + 4 * focus_dims[:, 0])
    counts = sorted_values.searchsorted(upper[:, 0] + 4 * focus_dims[:, 0]) - starts
    query_idx = lengths_to_segment_ids(counts)
    vector_idx = sorted_rows[concat_ranges(starts, counts)]
    for i in range(1, focus_dims.shape[1]):
        coordinates = bucket.directions[vector_idx, focus_dims[query_idx, i]]
        in_bounds = (coordinates >= lower[query_idx, i]) & (
            coordinates <= upper[query_idx, i]
        )
        query_idx = query_idx[in_bounds]
        vector_idx = vector_idx[in_bounds]
    return query_idx, vector_idx


def _exact_products(
    queries: Vectors, query_idx: np.ndarray, bucket: Vectors, vector_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query_idx), np.int64)
    batch_size = max(_PRODUCTS_PER_BATCH // bucket.values.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.values[query_idx[batch]]
        right = bucket.values[vector_idx[batch]]
        if (
            queries.lengths[query_idx[batch]].max() * bucket.lengths[0]
            > _SCORE_LIMITS.max / 2
        ):
            left = left.astype(object)
        scores[batch] = (
            (left * right).sum(axis=1).clip(_SCORE_LIMITS.min, _SCORE_LIMITS.max)
        )
    return scores


def _keep_top_k(results: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Return each query's top ``k`` results and raise its threshold in place to the k-th score."""
    query_idx, ids, scores = results
    results = results[:, np.lexsort((ids, ~scores, query_idx))]
    ranks = concat_ranges(1, np.diff(run_offsets(results[0])))
    query_idx, _, scores = results[:, (ranks == k) & (results[2] > _SCORE_LIMITS.min)]
    thresholds[query_idx] = scores
    return results[:, ranks <= k]
