"""Test fill-in-the-middle (FIM) examples and their round trip against a list-slicing reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from starcast.llm import queries, queries_sql
from starcast.llm.fill_in_middle import InfillSettings, fill_in_middle, restore
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    get_physical_plan,
    run_sql,
)

UNIT_PATTERNS = {"word": r"\s*\S+|\s+", "line": r"[^\n]*\n|[^\n]+", "character": "."}
FRAGMENTS = [*" \t\n\r\v\f\x85  <>\\é😀字", "$1", "word", "<P", "M>", "  "]


def expected_fim_row(doc_id, text, settings):
    text, hash_key = text or "", "" if doc_id is None else doc_id
    units = re.findall(UNIT_PATTERNS[settings.unit], text, re.ASCII | re.DOTALL)
    digest = hashlib.sha256(f"{settings.seed}:{hash_key}".encode()).hexdigest()
    *split_hashes, infill_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    marked = any(marker in text for marker in settings.markers)
    if not text or marked or infill_hash % 100 >= settings.infill_percent:
        return doc_id, len(units), "plain", text, None, None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    marked = {
        letter: marker + part
        for letter, marker, part in zip("pms", settings.markers, parts)
    }
    fim_format = "spm" if order_hash % 100 < settings.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        fim_format,
        "".join(map(marked.get, fim_format)),
        *parts,
        text,
    )


def assert_matches_reference(docs, settings):
    actual = Counter(
        map(tuple, restore(fill_in_middle(docs, settings), settings).collect())
    )
    assert actual == Counter(
        expected_fim_row(row.doc_id, row.text, settings) for row in docs.collect()
    )
    return Counter(row[2] for row in actual)


@pytest.mark.parametrize(
    "settings",
    [
        InfillSettings(),
        InfillSettings(
            "line", 90, 50, ("<|fim_prefix|>", "<|fim_middle|>", "<|fim_suffix|>"), 7
        ),
        InfillSettings("character", 100, 20, ("$1]", "2\\[", "😀.*")),
    ],
    ids=lambda settings: settings.unit,
)
def test_edge_case_texts_match_reference(spark, settings):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    texts += [f"one {marker} two" for marker in settings.markers * 5]
    assert (
        min(
            assert_matches_reference(make_documents(spark, texts), settings)[f]
            for f in ("plain", "psm", "spm")
        )
        > 50
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_long_texts_do_not_overflow_stack(spark, unit):
    texts = ["é 😀\n" * 200_000, "x" * 500_000, "a" + " " * 500_000]
    assert_matches_reference(
        make_documents(spark, texts), InfillSettings(unit, infill_percent=100)
    )


def test_handles_edge_case_rows(spark):
    assert_matches_reference(
        make_edge_case_documents(spark, EDGE_CASE_ROWS),
        InfillSettings(infill_percent=100),
    )
    assert not assert_matches_reference(
        make_edge_case_documents(spark, []), InfillSettings()
    )


@pytest.mark.parametrize("markers", ["a,b,a", ",b,c", "##,b,c", "ab,bc,d"])
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillSettings(markers=tuple(markers.split(",")))


def test_sample_matches_reference_sql_and_evaluates_each_regex_once(spark, medium_dir):
    result = queries.infilling_examples(spark, medium_dir)
    plan = get_physical_plan(result)
    assert_scalable_plan(plan)
    assert [
        plan.count(function_name)
        for function_name in ("regexp_extract_all", "regexp_replace")
    ] == [1, 1]
    assert "Exchange" not in plan
    assert_same_rows(result, run_sql(queries_sql.INFILLING_EXAMPLES, medium_dir))
