"""Tests for BagMinHash and near-duplicate clustering against exact pairwise weighted Jaccard."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import near_dedup, queries
from starcast.llm.bag_minhash import ShingleBags, compute_signatures, weighted_jaccard
from starcast.llm.components import find_connected_components
from starcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from starcast.llm.near_links import NearDedupSettings
from starcast.llm.prefix_filter import group_by_prefix
from starcast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import make_df, collect_tuples


def ngram_counts(text, n=5):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)))


def jaccard_similarity(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def brute_force(rows):
    bags = [
        (doc_id, ngram_counts(text)) for doc_id, text, *_ in rows if doc_id is not None
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in bags}
    for (a, left), (b, right) in combinations(bags, 2):
        if clusters[a] is not clusters[b] and jaccard_similarity(left, right) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted((i, min(ids), len(ids), i == min(ids)) for i, ids in clusters.items())


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("a " * 3, "a " * 4),
        ("a " * 1000 + "b " * 5, "a " * 700 + "b " * 77),
        ("a b c d e f", "a b c x y z z z"),
        (random_text(1, 300) * 3, random_text(1, 200) * 5),
        ("a b", "c d"),
    ],
    ids=range(5),
)
def test_signature_agreement_estimates_weighted_jaccard(left, right):
    bags = ShingleBags.of(pa.array([left, right]), 1)
    expected = jaccard_similarity(ngram_counts(left, 1), ngram_counts(right, 1))
    assert (
        weighted_jaccard(*np.split(bags.occurrences(), bags.offsets[1:-1])) == expected
    )
    agreement = np.mean(
        [np.equal(*compute_signatures(bags, 1024, seed)) for seed in range(16)]
    )
    assert agreement == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = ["", "one", random_text(1, 500), "the " * 900]
    batched = compute_signatures(ShingleBags.of(pa.array(texts), 5), 160)
    unbatched = [
        compute_signatures(ShingleBags.of(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_finds_connected_components_of_path_and_star_graphs(skewed_spark):
    path_nodes = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    roots = find_connected_components(
        make_df(skewed_spark, edges, "a bigint, b bigint")
    )
    assert collect_tuples(roots) == [(i, 0) for i in range(1, 20)] + [
        (i, 100) for i in range(101, 200)
    ]


def test_splitting_buckets_into_tiles_preserves_all_matches(skewed_spark):
    rng = random.Random(1)
    texts = [
        apply_random_edits(random_text(1, 150), rng.choice([1, 2, 2, 3, 4]), rng)
        for _ in range(70)
    ]
    texts += [random_text(2, 200)] * 20
    for _ in range(8):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    # The first two are exactly at the threshold. The last two are equal as sets but not as multisets.
    texts += [
        random_text(3, 44),
        random_text(3, 54),
        random_text(4, 43),
        random_text(4, 54),
        "a b " * 20,
        "a b " * 90,
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(
        make_documents(skewed_spark, texts), NearDedupSettings(tile_documents=6)
    )
    assert collect_tuples(result) == brute_force(enumerate(texts))


def test_prefix_filter_has_no_false_negatives(skewed_spark):
    rng = random.Random(2)
    templates = [
        rng.choices(random_text(0, 70).split(), k=rng.randint(4, 30)) for _ in range(40)
    ]
    texts = [
        " ".join(w for w in rng.choice(templates) if rng.random() < 0.9)
        for _ in range(200)
    ]
    bags = [ngram_counts(text, 1) for text in texts]
    rows = [(i, 0, bags[i].total(), i, text) for i, text in enumerate(texts)]
    schema = "doc_id long, variant long, size long, class_id long, text string"
    docs = make_df(skewed_spark, rows, schema)
    groups, unresolved = group_by_prefix(
        docs, NearDedupSettings(shingle_words=1, tile_documents=16)
    )
    unresolved, buckets = {row.doc_id for row in unresolved.collect()}, [
        set() for _ in texts
    ]
    for row in groups.collect():
        buckets[row.doc_id].add(row.bucket)
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if jaccard_similarity(bags[a], bags[b]) >= 0.8
    ]
    assert len(similar_pairs) > 100 and 0 < len(unresolved) < 150
    assert all(
        buckets[a] & buckets[b] or {a, b} <= unresolved for a, b in similar_pairs
    )


def test_shared_boilerplate_scales_linearly_without_missing_matches(spark, monkeypatch):
    verify = near_dedup._verified_links
    n_rows = Counter()

    def count_and_verify(tiles, *args):
        n_rows[n] += tiles.count()
        return verify(tiles, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", count_and_verify)
    for n in (200, 400):
        rng, bodies = random.Random(n), [random_text(10 + i, 30) for i in range(n)]
        bodies += [
            apply_random_edits(text, rng.randint(2, 4), rng) for text in bodies[::5]
        ]
        texts = [f"{random_text(1, 124)} {text}" for text in bodies]
        result = find_near_duplicates(
            make_documents(spark, texts), NearDedupSettings(tile_documents=8)
        )
        assert collect_tuples(result) == brute_force(enumerate(texts))
    assert n_rows[400] < 2.2 * n_rows[200] and n_rows[400] < 32 * 400


def test_for_edits_settings_find_edited_copies_without_false_positives(spark):
    rng = random.Random(3)
    originals = [random_text(seed, rng.randint(50, 400)) for seed in range(200)]
    copies = [
        apply_random_edits(text, len(text.split()) // 10, rng)
        for text in originals[:100]
    ]
    result = find_near_duplicates(
        make_documents(spark, originals + copies), NearDedupSettings.for_edits(0.1)
    )
    assert [class_id for _, class_id, *_ in collect_tuples(result)] == [
        *range(200),
        *range(100),
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert collect_tuples(find_near_duplicates(docs)) == brute_force(EDGE_CASE_ROWS)
    deduplicated = collect_tuples(drop_near_duplicates(docs))
    assert set(deduplicated) <= set(collect_tuples(docs))
    assert [row[0] for row in deduplicated] == [None, None, -8, 1, 5, 7, 7, 9]


def test_handles_empty_table(spark):
    assert find_near_duplicates(make_edge_case_documents(spark, [])).collect() == []


def test_near_copies_matches_brute_force(spark, small_dir):
    expected = brute_force(collect_tuples(read_corpus_table(spark, small_dir)))
    assert collect_tuples(queries.near_copies(spark, small_dir)) == expected
