"""Tests that results are unaffected by shuffle file loss and Python worker batch size."""

from __future__ import annotations

import pytest

from starcast.llm import queries
from starcast.llm.batches import BATCH_BYTES_CONF, prepare_workers
from tests.lost_machines import losing_shuffle_files
from tests.support import settings, collect_tuples

SHUFFLE_QUERIES = (
    queries.nearest_embeddings,
    queries.exact_copies,
    queries.near_copies,
    queries.document_languages,
    queries.quality_scores,
    queries.source_mix,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.secret_findings,
    queries.filter_interactions,
)


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_by_shuffle_file_loss_and_small_batches(
    spark, small_dir, query
):
    expected = collect_tuples(query(spark, small_dir))
    with settings(spark, {BATCH_BYTES_CONF: "8k"}), losing_shuffle_files(spark):
        assert collect_tuples(query(spark, small_dir)) == expected


def test_prepare_workers_preserves_configured_batch_size(spark):
    with settings(spark, {BATCH_BYTES_CONF: "100m"}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_BYTES_CONF) == "100m"
