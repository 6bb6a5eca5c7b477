"""Test that scratch tables are deleted after a step writes its result, which stays readable."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starcast.sources import scratch
from starcast.streaming import scoring
from tests.support import SMALL_TREE_SETTINGS, settings


@pytest.fixture(autouse=True)
def own_shared_folder(monkeypatch, tmp_path):
    """Use a per-test scratch folder, since other applications may write to the session's shared one."""
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))


def remaining_scratch_folders(spark, job: Callable, data_dir: str) -> set[Path]:
    """Run a job, check that its result is readable, and return any remaining scratch folders."""
    assert job(spark, data_dir, trees=SMALL_TREE_SETTINGS).collect()
    return set(Path(scratch.shared_folder(spark)).iterdir())


def remaining_scratch_columns(spark, job: Callable, data_dir: str) -> set[str]:
    files = (
        f
        for folder in remaining_scratch_folders(spark, job, data_dir)
        for f in folder.glob("*.parquet")
    )
    return {name for file in files for name in pq.read_schema(file).names}


def test_streaming_scoring_cleans_up_training_scratch_tables(spark, small_dir):
    assert not remaining_scratch_folders(
        spark, scoring.stream_hybrid_scoring, small_dir
    )
