"""Test the filter audit against a reference that applies the filters sequentially in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from starcast.llm import queries, queries_sql
from starcast.llm.filter_audit import (
    PackedCounters,
    audit_filters,
    compute_filter_masks,
    with_label_flags,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def failed_filters(doc_id, text, rows):
    words = re.findall(r"\S+", text, re.ASCII)
    earlier_texts = [
        row[1] or "" for row in rows if None not in (row[0], doc_id) and row[0] < doc_id
    ]
    failures = (
        len(words) < 200,
        2 * len(set(words)) < len(words),
        50 * len(re.findall("[A-Z]", text)) > len(text),
        any(symbol in text for symbol in "#$%&*|"),
        text in earlier_texts,
    )
    return {filter_name for filter_name, fails in zip("ABCDE", failures) if fails}


def expected_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    for source in {row[3] or "" for row in rows}:
        source_rows = [row for row in rows if (row[3] or "") == source]
        docs = [
            (doc_id, failed_filters(doc_id, text or "", rows))
            for doc_id, text, *_ in source_rows
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [doc for doc in remaining if filter_name not in doc[1]]
                redundant = sum(filter_name in failed for _, failed in docs) - len(
                    removed_ids
                )
                unique = sum(failed == {filter_name} for _, failed in docs)
                lost_counts = (
                    sum(doc_id in label_ids for doc_id in removed_ids)
                    for label_ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        filter_name,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant,
                        unique,
                        *lost_counts,
                    )
                )
                shapley[filter_name] += len(removed_ids)
        yield from (
            (source, *metrics, shapley[filter_name]) for filter_name, *metrics in steps
        )


def run_audit(spark, data_dir, rows, labels):
    make_edge_case_documents(spark, rows).selectExpr(
        "*", "1 part", "2 mask", "3 words"
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return collect_tuples(queries.filter_interactions(spark, str(data_dir)))


def test_handles_edge_case_rows_and_filter_boundaries(any_spark, tmp_path):
    def make_text(n_words, n_distinct):
        return "\v".join(f"w {i % n_distinct}" for i in range(n_words))

    texts = [
        make_text(199, 199),
        *(make_text(200, n) for n in (200, 100, 99)),
        make_text(200, 200) + " ",
    ]
    texts += [
        "A" + "😀" * 49,
        "A" + "😀" * 48,
        "É",
        *(f"{make_text(300, 300)}{c}" for c in "#$%&*|@"),
    ]
    texts += [make_text(250, 250)] * 30
    rows = [
        *EDGE_CASE_ROWS,
        *((20 + i, text, "en", "ab"[i % 2], 0) for i, text in enumerate(texts)),
    ]
    labels = [
        (1, 1, 1),
        (5, 1, 0),
        (5, 0, 1),
        (6, None, None),
        (None, 1, 1),
        (999, 1, 1),
    ]
    labels += [(doc_id, doc_id % 2, doc_id % 3) for doc_id in range(20, 60)]
    assert run_audit(any_spark, tmp_path, rows, labels) == sorted(
        expected_audit(rows, labels)
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:1]], ids=["no documents", "no labels"]
)
def test_handles_empty_tables(spark, tmp_path, rows):
    assert run_audit(spark, tmp_path, rows, []) == sorted(expected_audit(rows, []))


def test_packed_counters_hold_max_count_without_overflow():
    counters, max_count = PackedCounters(5), 2**63 - 1
    unit_counts_a, unit_counts_b = (
        counters.sum([mask], [1]) for mask in (0b00110, 0b11111)
    )
    for name, counts in counters.sum([0b00110, 0b11111], [max_count - 5, 5]).items():
        assert len(counts) == 600
        assert (
            counts == unit_counts_a[name] * (max_count - 5) + unit_counts_b[name] * 5
        ).all()
    with pytest.raises(OverflowError):
        counters.sum([0, 1], [max_count, 1])


def test_supports_custom_filter_rules(spark):
    docs = make_documents(spark, ["a", "a", "b c", "b c", "d e"]).selectExpr(
        "*", "7 AS shard"
    )
    report = audit_filters(
        compute_filter_masks(docs, ["size(words) < 2"], "shard"), "sc"
    )
    assert collect_tuples(report) == [
        ("7", "cs", 1, 3, 2, 0, 1, 3),
        ("7", "cs", 2, 2, 1, 1, 1, 3),
        ("7", "sc", 1, 3, 2, 0, 1, 3),
        ("7", "sc", 2, 2, 1, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(report, "ABCDEFGH")


def test_filter_order_delimits_multi_character_names(spark):
    masks = make_df(spark, [("p", 0b01)], "part string, mask int")
    first_steps = audit_filters(masks, ["a", "aa"]).where("step = 1")
    assert collect_tuples(first_steps.select("filter_order", "removed")) == [
        ("a>aa", 1),
        ("aa>a", 0),
    ]
    with pytest.raises(ValueError, match="mustn't hold >"):
        audit_filters(masks, ["a", "a>a"])


def test_label_flag_overwrites_existing_column(spark):
    rows = [(doc_id, "p", 1, "stale") for doc_id in (1, 2, None)]
    masks = make_df(spark, rows, "doc_id bigint, part string, mask int, good string")
    flagged = with_label_flags(
        masks, make_df(spark, [(1, 1, 0)], LABELS_SCHEMA), {"good": col("quality") == 1}
    )
    assert collect_tuples(
        audit_filters(flagged, "A", ["good"]).select("removed", "good_lost")
    ) == [(3, 1)]


def test_sample_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.FILTER_INTERACTIONS, medium_dir)
    assert_same_rows(queries.filter_interactions(spark, medium_dir), expected)
