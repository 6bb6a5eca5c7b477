"""Tests for the corpus pipeline stages on sample data, edge-case rows and empty input."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from starcast.llm.tables import read_corpus_table, checkpoint_to_table
from starcast.sources.store import Store
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents
from tests.llm.test_near_dedup import brute_force as near_classes
from tests.llm.test_packing import expected_pieces, contiguous_sequence_lengths
from tests.support import make_df, collect_tuples


def test_stage_outputs_on_sample_data(spark, small_dir):
    docs = original = read_corpus_table(spark, small_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = checkpoint_to_table(stage(spark, docs, small_dir))
        results.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, pieces = results

    labels = collect_tuples(
        read_corpus_table(spark, small_dir, "labels").select("doc_id", "quality")
    )
    passed_ids = {row.doc_id for row in filtered}
    assert all(doc_id in passed_ids for doc_id, quality in labels if quality)
    assert any(doc_id not in passed_ids for doc_id, quality in labels if not quality)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    assert {row.doc_id for row in near_deduped} == {
        canonical_id for _, canonical_id, *_ in near_classes(exact_deduped)
    }
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter((*row[:4], row.ids) for row in pieces) == Counter(
        expected_pieces(mixed)
    )
    assert (
        contiguous_sequence_lengths(
            (row.sequence_id, row.offset, row.length) for row in pieces
        )[-1]
        <= 1024
    )

    assert len({(row.doc_id, row.copy, row.piece) for row in pieces}) == len(pieces)
    copy_counts = Counter(row.doc_id for row in mixed)
    expected = {
        (doc_id, copy) for doc_id, n in copy_counts.items() for copy in range(n)
    }
    assert {(row.doc_id, row.copy) for row in pieces} == expected
    sequence_ids, copies = zip(*sorted({(row.sequence_id, row.copy) for row in pieces}))
    assert list(sequence_ids) == list(range(len(copies))) and list(copies) == sorted(
        copies
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    make_edge_case_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = make_df(
        spark, [(2, 0), (4, 1), (5, 1), (9, None)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert (
        packed_ids >= {5, 7} and packed_ids.isdisjoint({1, 2, 4, 6})
        if rows
        else not packed_ids
    )


def test_cli_writes_sequences_containing_every_piece(
    spark, small_dir, tmp_path, capsys
):
    corpus_pipeline.main([small_dir, "--output-dir", str(tmp_path)])
    store = Store(spark, str(tmp_path))
    assert f"sequences: {store.path('sequences')}" in capsys.readouterr().out
    sequences = dict(store.read("sequences").select("sequence_id", "ids").collect())
    pieces = store.read("pieces").collect()
    assert (
        sum(map(len, sequences.values()))
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        token_bytes = sequences[piece.sequence_id][4 * piece.offset :][
            : 4 * piece.length
        ]
        assert zlib.crc32(token_bytes) == piece.ids_crc32
