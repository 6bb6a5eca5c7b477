"""SparkSession helpers: recommended settings, Starcast tuning limits and concurrent actions."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance. Results are the same without them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE detect skewed blocks even with more than 2,000 shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join, avoiding the sort, when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # State for running totals never expires, so it must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative and streaming jobs rerun the same stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM won't JIT-compile methods above this size, such as the one computing all 26 z-scores.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a call site for every column expression makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_ROWS = "spark.starcast.broadcastRows"
HOT_KEY_ROWS = "spark.starcast.hotKeyRows"
LEARNER_ROWS = "spark.starcast.learnerRows"
LONG_HISTORY = "spark.starcast.longHistory"
MERGE_BYTES = "spark.starcast.mergeBytes"
PASS_ROWS = "spark.starcast.passRows"
RELEASE_AFTER_SECONDS = "spark.starcast.releaseAfterSeconds"
SMALL_INPUT_BYTES = "spark.starcast.smallInputBytes"

# Thresholds that control how work is distributed across tasks. They never affect results.
_DEFAULT_LIMITS = {
    BROADCAST_ROWS: 1_000_000,
    HOT_KEY_ROWS: 100_000,
    LEARNER_ROWS: 500_000,
    LONG_HISTORY: 2_000,
    MERGE_BYTES: 1024**3,
    PASS_ROWS: 5_000_000,
    RELEASE_AFTER_SECONDS: 5,
    SMALL_INPUT_BYTES: 8 * 1024 * 1024,
}

# Cap the task count of a fan-out stage at this multiple of the shuffle partition count.
_TASKS_PER_PARTITION = 16

# Each pass scans the full input, so the number of passes must stay bounded as the input grows.
_MAX_PASSES = 3


def build_session(
    app_name: str = "starcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` may override."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def limit(spark: SparkSession, name: str) -> int:
    """Return the configured value of a ``spark.starcast.*`` limit, or its default."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_tasks_for_rows(
    spark: SparkSession, n_rows: float, rows_per_task: int = 1_000_000
) -> int:
    """Return the task count for a stage that fans out to ``n_rows`` rows after its shuffle."""
    cores = spark.sparkContext.defaultParallelism
    waves = 1 + int(n_rows / (cores * rows_per_task))
    return min(waves * cores, _TASKS_PER_PARTITION * get_shuffle_partitions(spark))


def num_shuffle_passes(spark: SparkSession, n_rows: int) -> int:
    """Return the number of passes for a shuffle much larger than its ``n_rows`` input rows."""
    return min(1 + n_rows // limit(spark, PASS_ROWS), _MAX_PASSES)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH``, since they don't inherit ``sys.path``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Training tree models runs many short, sequential jobs that leave most cores idle for other
    actions to use. Threads inherit the caller's job group, so cancelling it cancels every action.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
