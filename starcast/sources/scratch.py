"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcast.session import RELEASE_AFTER_SECONDS, limit
from starcast.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Snappy, Spark's default, only compresses repeated sequences, which random ids and codes lack.
COMPRESSION = "zstd"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder. On a cluster that would be a
    different folder on every machine, so there the setting is required.
    """
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return spark.sparkContext.getCheckpointDir()


def _new_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or application exits."""
    return _new_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Long-running applications, such as streaming jobs, wrap each unit of work in a scope.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger cleanup of unreferenced shuffle files after a long-running block.

    Spark only detects them during driver garbage collection. A mostly idle driver may delay GC
    until the shuffle files from every step of a job have accumulated on disk.
    """
    start_time = time.monotonic()
    yield
    if time.monotonic() - start_time >= limit(spark, RELEASE_AFTER_SECONDS):
        spark._jvm.System.gc()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in a scratch folder and read it back.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. Parquet also
    enables column pruning downstream and gives the optimizer accurate size statistics.
    """
    return _write_and_read(df, create_scratch_folder(df.sparkSession))


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    path = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read(build(), path)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.mode("append").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationState:
    """The materialized state of an iterative job. Only the latest iteration is kept on disk."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous one."""
        previous_folder, self._folder = self._folder, _new_folder(df.sparkSession)
        state_df = _write_and_read(df, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return state_df
