"""Test connected components, k-cores and shared audiences against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starcast.operators import cores, graph
from starcast.operators.audiences import shared_audiences
from starcast.plans import ratings as rating_jobs
from starcast.plans import similarity, similarity_sql
from starcast.sources.tables import read_table
from tests.support import add_file, make_df, run_sql, collect_tuples, written_plans


def brute_force_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members)) for node, members in component.items()
    )


def brute_force_core(ratings, k):
    def count_degrees(edges):
        return Counter(node for edge in edges for node in edge)

    core = all_edges = {
        (("user", u), ("business", b)) for u, b, s in ratings if s is not None
    }
    while low_degree_nodes := {
        node for node, n in count_degrees(core).items() if n < k
    }:
        core = {edge for edge in core if low_degree_nodes.isdisjoint(edge)}
    total_degrees = count_degrees(all_edges)
    return sorted(
        (*node, n, total_degrees[node]) for node, n in count_degrees(core).items()
    )


def test_connected_components_of_chain_star_and_isolated_nodes(any_spark):
    nodes = [f"n{i}" for i in range(400)]
    random.Random(0).shuffle(nodes)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:390]),
    ]
    components_df = graph.connected_components(
        make_df(any_spark, [(node,) for node in nodes], "business_id string"),
        make_df(any_spark, edges, "business_a string, business_b string"),
    )
    assert collect_tuples(components_df) == brute_force_components(nodes, edges)


def test_similarity_graph_components_match_brute_force(spark, awkward_dir):
    edge_filter = "co_raters >= 3 AND round(similarity, 9) > 0.2"
    edges = run_sql(
        f"FROM ({similarity_sql.ITEM_SIMILARITY}) WHERE {edge_filter}", awkward_dir
    )
    nodes = {
        b
        for _, b, stars in collect_tuples(
            read_table(spark, awkward_dir, "train_ratings")
        )
        if stars
    }
    expected = brute_force_components(
        nodes, zip(edges[0].to_pylist(), edges[1].to_pylist())
    )
    assert (
        collect_tuples(similarity.neighbour_components(spark, awkward_dir)) == expected
    )


def test_k_core_prunes_long_chain_in_few_iterations(spark):
    ring = [(f"u{i}", f"b{(i + step) % 40}", 3.0) for i in range(40) for step in (0, 1)]
    chain = [(f"u{i}", f"b{i + step}", 3.0) for i in range(40, 340) for step in (-1, 0)]
    with written_plans() as plans:
        core_df = cores.find_k_core(make_df(spark, ring + chain), 2)
    assert collect_tuples(core_df) == brute_force_core(ring + chain, 2)
    # Removing one node per iteration would write 600 tables.
    assert len(plans) < 120


def test_k_core_matches_brute_force_on_sample_data(spark, small_dir):
    expected = brute_force_core(
        collect_tuples(read_table(spark, small_dir, "train_ratings")), 5
    )
    assert expected
    assert collect_tuples(rating_jobs.dense_rating_core(spark, small_dir)) == expected


def test_k_core_excludes_dangling_chain(any_spark):
    block = [(u, b, 3.0) for u in ("u0", "x") for b in ("y", "z")] * 6
    chain = [(f"u{i + step}", f"b{i}", 3.0) for i in range(6) for step in (0, 1)]
    ratings = [*block, *chain, ("u6", "y", None)]
    core = collect_tuples(cores.find_k_core(make_df(any_spark, ratings), k=2))
    assert core == brute_force_core(ratings, 2)
    assert len(core) == 4


def test_graph_jobs_handle_graphs_without_edges(spark, tmp_path):
    add_file(
        tmp_path, "train_ratings", [("u", "a", 1.0), ("u", "b", 2.0), ("u", "c", None)]
    )
    data_dir = str(tmp_path)
    assert collect_tuples(similarity.neighbour_components(spark, data_dir)) == [
        ("a", "a", 1),
        ("b", "b", 1),
    ]
    assert collect_tuples(similarity.business_walk_rank(spark, data_dir)) == []
    assert collect_tuples(rating_jobs.dense_rating_core(spark, data_dir)) == []


@pytest.mark.parametrize("min_overlap", [0.3, 0.5])
def test_shared_audiences_finds_all_pairs_meeting_jaccard_threshold(
    any_spark, min_overlap
):
    rng = random.Random(1)
    ratings = [
        (f"u{user}", f"b{business}", rng.choice([None, *[4.0] * 9]))
        for business in range(60)
        for user in rng.choices(range(18), weights=range(1, 19), k=rng.randint(3, 25))
    ]
    ratings += [
        (f"fan{user}", business, 5.0)
        for user in range(5)
        for business in ("twin1", "twin2")
    ]
    audiences = defaultdict(set)
    for user, business, stars in ratings:
        if stars:
            audiences[business].add(user)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(audiences.items()), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) / len(x | y) >= min_overlap
    ]
    assert min_overlap in {overlap for *_, overlap in expected}
    assert (
        collect_tuples(shared_audiences(make_df(any_spark, ratings), min_overlap))
        == expected
    )
