"""Test exact deduplication against a brute-force reference, including under hash collisions."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from starcast.llm import queries, queries_sql
from starcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    collect_tuples,
    written_plans,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a \t\r\n\v\fb",
    "a\nb",
    " a b",
    "a b ",
    "A b",
    "a b",
    "ab",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (20 + i, text, "", "", 0)
        for i, text in enumerate(WHITESPACE_VARIANTS + ["hot"] * 40)
    ),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    sorted_groups = (
        sorted(ids, key=lambda i: (i is None, i)) for ids in groups.values()
    )
    return [
        (i, ids[0], len(ids), rank == 0)
        for ids in sorted_groups
        for rank, i in enumerate(ids)
    ]


def weak_digest(content):
    return (length(content) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_deduplicates_edge_case_rows_and_hot_key(skewed_spark, digest):
    docs = make_edge_case_documents(skewed_spark, ROWS).repartition(5)
    expected = make_df(
        skewed_spark, brute_force(ROWS), "a bigint, b bigint, c bigint, kept boolean"
    )
    assert collect_tuples(
        find_exact_duplicates(docs, digest).drop("digest")
    ) == collect_tuples(expected)
    deduped = drop_exact_duplicates(docs, digest)
    assert deduped.dtypes == docs.dtypes
    rows = collect_tuples(deduped)
    assert set(rows) <= set(collect_tuples(docs))
    assert [row[0] for row in rows] == [
        row[0] for row in collect_tuples(expected.where("kept"))
    ]


def test_partially_aggregates_before_shuffle(spark):
    with written_plans() as plans:
        find_exact_duplicates(make_documents(spark, ["a"] * 9))
    salted_shuffle_pattern = r"Exchange hashpartitioning\(digest\S* salt\S* content.*\n.*Aggregate.*partial_min"
    assert re.search(salted_shuffle_pattern, plans[0])


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_edge_case_documents(spark, [])).collect() == []
    assert drop_exact_duplicates(make_edge_case_documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.EXACT_COPIES, medium_dir)
    assert_same_rows(queries.exact_copies(spark, medium_dir), expected)
