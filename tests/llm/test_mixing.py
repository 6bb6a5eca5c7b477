"""Tests for source mixing: water-filling targets, sample sizes and inclusion odds."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, cycle

import pytest

from starcast.llm import queries
from starcast.llm.mixing import MixSettings, mix, plan_mix
from starcast.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import to_pandas, collect_tuples


def expected_targets(sizes):
    weights = Counter(
        dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([1, 2, 3])))
    )
    targets, remaining = {}, sum(sizes.values())
    while capped := [
        s for s, w in weights.items() if remaining * w / weights.total() > 3 * sizes[s]
    ]:
        for source in capped:
            targets[source], remaining = (
                3 * sizes[source],
                remaining - 3 * sizes[source],
            )
            del weights[source]
    return targets | {
        source: remaining * w / weights.total() for source, w in weights.items()
    }


def assert_valid_mixing_plan(rows):
    by_source = {
        row.source: [r for r in rows if r.source == row.source] for row in rows
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows, rate = by_source[source], target / sizes[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(
            rate - 1 < row.copies < rate + 1 and row.copies <= 3 for row in source_rows
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2


def test_sampled_size_is_within_half_a_document_of_each_target(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    assert len(rows) == 1000 and all(row.taken == row.copies * row.size for row in rows)
    assert_valid_mixing_plan(rows)


def test_selected_documents_match_full_sort_by_pareto_rank(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir)
    hashes = docs.selectExpr("doc_id", "xxhash64(0, doc_id, text) AS lot")
    rows = queries.source_mix(spark, medium_dir).join(hashes, "doc_id").collect()

    def pareto_rank(row):
        u = ((row.lot % 2**64 >> 12) + 0.5) / 2**52
        return u / (1 - u) / math.log1p(row.size)

    for source in {row.source for row in rows}:
        source_rows = sorted(
            (row for row in rows if row.source == source), key=pareto_rank
        )
        base_copies, remainder = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        errors = [
            abs(n - remainder)
            for n in accumulate((row.size for row in source_rows), initial=0)
        ]
        n_selected = errors.index(min(errors))
        assert [row.copies - base_copies for row in source_rows] == [
            i < n_selected for i in range(len(source_rows))
        ]


def test_duplicate_rows_are_sampled_individually(any_spark):
    docs = make_edge_case_documents(
        any_spark, [(1, "x y", str(i % 2), "a", 3) for i in range(200)]
    )
    mixed = mix(docs.repartition(3), {"a": 1.0}, MixSettings(share=0.3))
    assert mixed.count() == 60


def test_handles_edge_case_rows_and_capped_sources(skewed_spark):
    docs = make_edge_case_documents(
        skewed_spark, EDGE_CASE_ROWS + [(i, "x y", "", "a", 3) for i in range(20, 50)]
    )
    plan = plan_mix(docs, (1, 2, 3)).collect()
    sizes = [len((row.text or "").split()) for row in docs.collect()]
    assert sorted(row.size for row in plan) == sorted(sizes)
    assert any(row.copies == 3 for row in plan)
    assert_valid_mixing_plan(plan)
    mixed = collect_tuples(mix(docs.repartition(3), (1, 2, 3)))
    assert set(mixed) <= set(collect_tuples(docs))
    planned_ids = [row.doc_id for row in plan for _ in range(row.copies)]
    assert sorted(map(str, planned_ids)) == sorted(str(row[0]) for row in mixed)


def test_sampling_respects_configured_inclusion_odds(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'w' AS text",
        "if(id < 16000, 'big', 'other') AS source",
        "id % 2 AS good",
    )
    settings = MixSettings(share=1.2, inclusion_odds="1 + 3 * row.good")
    plan = to_pandas(plan_mix(docs, {"big": 1.0}, settings))
    assert plan.groupby("source").copies.sum().to_dict() == {"big": 24_000, "other": 0}
    base_rate, good_rate = (
        plan[plan.source == "big"].groupby(plan.doc_id % 2).copies.mean() - 1
    ).values
    assert good_rate / (1 - good_rate) / (base_rate / (1 - base_rate)) == pytest.approx(
        4, rel=0.1
    )


def test_handles_empty_table(spark):
    assert plan_mix(make_edge_case_documents(spark, []), (1, 2, 3)).collect() == []
