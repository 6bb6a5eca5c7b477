"""Test output publishing and the lifecycle of intermediate scratch tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starcast.sources import store as store_module
from starcast.sources.scratch import materialize, scratch_scope, shared_folder
from starcast.sources.store import Store
from tests.support import make_df, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, records, "id int, value string")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


def test_replace_keeps_previous_versions_readable(rows, reopen):
    versions = [reopen().replace("t", rows((i, "x"))) for i in range(5)]
    assert reopen().version == 5
    assert collect_tuples(reopen().read("t")) == [(4, "x")]
    assert collect_tuples(versions[0]) == [(0, "x")]


def test_interrupted_commit_publishes_nothing(rows, reopen):
    reopen().replace("t", rows((1, "old")))
    with pytest.raises(KeyboardInterrupt), reopen().commit() as commit:
        commit.upsert("t", rows((1, "new")), ["id"])
        commit.replace("other", rows((2, "new")))
        raise KeyboardInterrupt
    assert reopen().names == ["t"]
    assert collect_tuples(reopen().read("t")) == [(1, "old")]


def test_upserts_replace_by_key_before_and_after_compaction(rows, reopen, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {}
    for changes in ({1: "a", 2: "a"}, {2: "b", 3: "b"}, {2: None}, {}, {3: "e"}):
        with reopen().commit() as commit:
            commit.upsert("t", rows(*changes.items()), ["id"])
        expected |= changes
        assert collect_tuples(reopen().read("t")) == sorted(expected.items())
    assert len({Path(file).parent for file in reopen().read("t").inputFiles()}) == 2


def test_appends_keep_duplicate_rows(rows, reopen):
    for batch_id in range(2):
        with reopen().commit(batch_id) as commit:
            commit.append("t", rows((1, "x")))
    assert collect_tuples(reopen().read("t")) == [(1, "x")] * 2
    assert reopen().batch_id == 1


def test_small_appends_are_compacted_without_rewriting_base_data(
    spark, rows, reopen, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    reopen().replace(
        "t", spark.range(10_000).selectExpr("int(id)", "md5(string(id)) AS value")
    )
    base_path = reopen().path("t")
    for _ in range(7):
        with reopen().commit() as commit:
            commit.append("t", rows((-1, "x")))
    assert reopen().paths("t")[0] == base_path and len(reopen().paths("t")) <= 3
    assert reopen().read("t").count() == 10_007


def test_concurrent_writer_is_rejected(rows, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace("t", rows((1, "first")))
    with pytest.raises(FileExistsError, match="another job"):
        second_writer.replace("t", rows((1, "second")))
    assert collect_tuples(reopen().read("t")) == [(1, "first")]


def test_store_needs_only_latest_manifest_and_ignores_drafts(rows, reopen, tmp_path):
    manifest_dir = tmp_path / "_manifests"
    manifest_dir.mkdir()
    (manifest_dir / ".draft-cut-short").write_text("{")
    assert reopen().names == []
    for value in ("old", "new"):
        reopen().replace("t", rows((1, value)))
    (manifest_dir / "00000001.json").unlink()
    assert collect_tuples(reopen().read("t")) == [(1, "new")]


def test_missing_output_error_includes_output_name(reopen):
    with pytest.raises(FileNotFoundError, match="no published output named 'model'"):
        reopen().path("model")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark, rows):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_df = materialize(rows((1, "x")))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(rows((2, "y"))))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert collect_tuples(unscoped_df) == [(1, "x")]
    assert get_first_input_file(unscoped_df).is_relative_to(
        urlparse(shared_folder(spark)).path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_spark) == "hdfs:///shared"
