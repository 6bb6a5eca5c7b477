"""Tests for tokenization, best-fit packing plans and round trips through packed sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starcast.llm import queries
from starcast.llm.packing import (
    assemble_sequences,
    assign_slots,
    tokenize_and_chunk,
    number_copies,
    plan_slots,
)
from starcast.llm.tables import read_corpus_table
from starcast.llm.tokens import WordTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents

FRAGMENTS = [*" \n\t\r\v\x1c\x00\x85  　.,!'|<>é😀字a1", "'s", "<|endoftext|>", "  "]


@cache
def tokenizers(name="byte_bpe_50k.json"):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(definition), WordTokenizer(definition)


def expected_pieces(rows):
    for doc_id, text, *_ in rows:
        encoded = tokenizers()[0].encode(text or "", add_special_tokens=False)
        ids = np.array([*encoded.ids, 2], "<u4")
        for chunk_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    return sorted(loads)


def contiguous_sequence_lengths(slots):
    """Assert (sequence, offset, length) slots are contiguous and return sorted sequence lengths."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_word_tokenizer_matches_reference_tokenizer(name, texts):
    reference_tokenizer, word_tokenizer = tokenizers(name)
    ids, offsets = word_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_slot_plan_matches_reference_best_fit(histogram):
    runs = plan_slots(histogram, 20)
    slots, ranks = [], defaultdict(list)
    for run in runs:
        for slot_index in range(run.n_slots):
            sequence, position = divmod(slot_index, run.per_sequence)
            offset = run.first_offset + position * run.length
            slots.append((run.first_sequence + sequence, offset, run.length))
            ranks[run.length].append(run.first_rank + slot_index)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert contiguous_sequence_lengths(slots) == reference_best_fit(
        Counter(histogram).elements(), 20
    )


def test_slot_plan_has_bounded_size_and_rejects_oversized_chunks():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 1025)}))
        < 10_000
    )
    with pytest.raises(ValueError, match="1 to 1024"):
        plan_slots({1025: 1})


def test_edge_case_rows_round_trip_through_sequences(spark):
    chunks = tokenize_and_chunk(make_edge_case_documents(spark))
    assigned = assign_slots(
        chunks.selectExpr("*", "1 AS rank", "2 AS offset", "3 AS slice")
    )
    rows = assigned.collect()
    assert Counter(row[:5] for row in rows) == Counter(expected_pieces(EDGE_CASE_ROWS))
    sequences = {row.sequence_id: row for row in assemble_sequences(assigned).collect()}
    for row in rows:
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
        )
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4096 for row in sequences.values()
    )


def test_copies_are_numbered_and_packed_in_layers(skewed_spark):
    rows = [row for row in EDGE_CASE_ROWS if row[0] not in (4, -8)] + [
        (10, "again", "", "", 0)
    ] * 40
    copies = number_copies(
        make_edge_case_documents(skewed_spark, rows).withColumn("copy", lit("extra"))
    )
    assigned = assign_slots(
        tokenize_and_chunk(copies, carried=["copy"]), n_layers=3
    ).collect()
    copy_counts = Counter(row[0] for row in rows)
    expected = Counter(
        (doc_id, copy) for doc_id, n in copy_counts.items() for copy in range(n)
    )
    assert Counter((row.doc_id, row.copy) for row in assigned) == expected
    loads = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in assigned
    )
    assert len({(row.sequence_id, row.copy % 3) for row in assigned}) == len(loads)


def test_handles_empty_table(spark):
    assert (
        assign_slots(tokenize_and_chunk(make_edge_case_documents(spark, []))).collect()
        == []
    )


def test_packed_pieces_matches_reference_best_fit(spark, small_dir):
    rows = queries.packed_pieces(spark, small_dir).collect()
    chunks = expected_pieces(read_corpus_table(spark, small_dir).collect())
    assert sorted(row[:5] for row in rows) == sorted(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    loads = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_best_fit((row.length for row in rows), 1024)
