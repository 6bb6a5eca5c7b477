"""Tests for norm-bucketed top-k inner product search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from starcast.llm import queries, queries_sql
from starcast.llm.inner_products import quantize, top_inner_products
from starcast.llm.norm_buckets import Vectors, generate_candidates, search_top_k
from tests.support import (
    assert_same_rows,
    make_df,
    count_shuffled_rows,
    run_sql,
    collect_tuples,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(query_rows, rows, k):
    results = []
    for query_id, query in query_rows:
        products = (
            (sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        )
        top_k = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), i) for score, i in products
        )[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return sorted(results)


def make_clustered_vectors(seed, n, spread):
    """Generate tight clusters, which raise pruning thresholds, with norms varying by ``spread``."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(20, 8))[rng.integers(20, size=n)] + rng.normal(
        0, 0.03, (n, 8)
    )
    return (directions * rng.lognormal(4, spread, (n, 1))).astype(np.int64)


@pytest.mark.parametrize("spread", [0, 0.05, 1.5])
def test_shard_search_returns_exact_top_k(spread):
    shard = Vectors(np.arange(4000), make_clustered_vectors(1, 4000, spread))
    query_vectors = shard[np.arange(0, 4000, 13)]
    (rows, ids, scores), _ = search_top_k(
        query_vectors, np.full(len(query_vectors), -np.inf), shard, 5, False
    )
    products = query_vectors.values @ shard.values.T
    assert (
        ids.tolist()
        == np.argsort(-products, axis=1, kind="stable")[:, :5].ravel().tolist()
    )
    assert scores.tolist() == products[rows, ids].tolist()


@pytest.mark.parametrize(("cosine", "most"), [(0.5, 0.2), (0.97, 0.1), (1.01, 0)])
def test_each_pruning_strategy_is_selective_without_false_negatives(cosine, most):
    values = make_clustered_vectors(2, 1000, 0)
    values = (values / np.linalg.norm(values, axis=1, keepdims=True) * 1e4).astype(
        np.int64
    )
    bucket = Vectors(
        np.arange(1000), values[np.argsort(-np.linalg.norm(values, axis=1))]
    )
    thresholds = cosine * bucket.lengths * bucket.lengths[0]
    rows = np.arange(50)
    candidates = {
        pair
        for batch in generate_candidates(bucket, rows, thresholds, bucket)
        for pair in zip(*batch)
    }
    meets_threshold = bucket.values[rows] @ bucket.values.T >= thresholds[rows, None]
    assert candidates >= set(zip(*np.nonzero(meets_threshold)))
    assert len(candidates) <= most * 50 * 1000


def test_multi_tile_search_handles_ties_and_edge_case_vectors(spark):
    rows = list(enumerate(make_clustered_vectors(3, 400, 1.0).tolist()))
    rows += [(400 + i, rows[7][1]) for i in range(200)]
    rows += [
        (600, []),
        (601, [0] * 8),
        (602, [5, -3]),
        (603, [1] * 300),
        (604, [2**62] * 8),
    ]
    rows += [(605, [-(2**62)] * 8), rows[3]]
    invalid_rows = [(700, None), (701, [1, None]), (None, [10**6] * 8)]
    query_rows = rows[:420:7] + rows[600:606]
    vectors = make_df(spark, rows + invalid_rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 id", "2 band", "3 score"
    )
    result = top_inner_products(
        make_df(spark, query_rows + invalid_rows, VECTORS_SCHEMA),
        vectors,
        4,
        True,
        9000,
    )
    assert collect_tuples(result) == brute_force(query_rows, rows, 4)


def test_oversized_vectors_do_not_affect_tiling_of_other_vectors(spark):
    rows = list(enumerate(make_clustered_vectors(4, 600, 0).tolist()))
    oversized = [(600, [3] * 50_000), (601, [0] * 40_000 + [9] * 5000)]
    shuffled_counts = []
    for query_rows, table in (
        (rows[::10], rows),
        (rows[::10] + oversized, rows + oversized),
    ):
        tables = make_df(spark, query_rows, VECTORS_SCHEMA), make_df(
            spark, table, VECTORS_SCHEMA
        )
        result = top_inner_products(*tables, k=3, tile_cells=4096)
        shuffled_counts.append(count_shuffled_rows(result))
        assert collect_tuples(result) == brute_force(query_rows, table, 3)
    # Each of the two oversized queries gets its own block, which shuffles one more copy of the table.
    assert shuffled_counts[1] < shuffled_counts[0] + 3 * len(rows)


def test_low_norm_vectors_are_shuffled_only_to_blocks_that_need_them(spark):
    rng = np.random.default_rng(5)
    high_norm = list(enumerate(rng.integers(900, 1000, (200, 4)).tolist()))
    low_norm = list(enumerate(rng.integers(1, 9, (2000, 4)).tolist(), 200))
    query_rows = [*high_norm, (9000, [-1] * 4)]
    tables = make_df(spark, query_rows, VECTORS_SCHEMA), make_df(
        spark, high_norm + low_norm, VECTORS_SCHEMA
    )
    result = top_inner_products(*tables, k=2, tile_cells=128)
    # The 201 queries fill seven blocks, and only the one with the negative query needs every shard.
    assert count_shuffled_rows(result) < 4 * len(low_norm)
    assert collect_tuples(result) == brute_force(query_rows, high_norm + low_norm, 2)


def test_handles_few_candidates_negative_scores_and_empty_tables(spark):
    rows = [(0, [9, 9]), (1, [-100, -100]), (2, [-1, 0])]
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    empty = make_df(spark, [], VECTORS_SCHEMA)
    assert collect_tuples(top_inner_products(vectors, vectors)) == brute_force(
        rows, rows, 10
    )
    assert collect_tuples(top_inner_products(vectors, empty)) == collect_tuples(
        top_inner_products(empty, empty)
    )
    assert collect_tuples(top_inner_products(empty, vectors)) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([np.nan],),
        ([-np.inf],),
        ([None, 1.0],),
        (None,),
        ([],),
    ]
    quantized = make_df(spark, rows, "x array<float>").select(quantize("x"))
    assert [row[0] for row in quantized.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_nearest_embeddings_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, medium_dir)
    assert_same_rows(queries.nearest_embeddings(spark, medium_dir), expected)
