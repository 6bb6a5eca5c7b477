"""Helpers for corpus tables and the intermediate tables that operators write between steps."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from starcast.llm.batches import sanitize_text
from starcast.operators.ranking import number_rows
from starcast.operators.skew import HotKeys
from starcast.sources.scratch import IterationState, materialize

# Composite key that identifies a text even when several rows share an id.
TEXT_KEY = ["doc_id", "variant"]

# Shuffle files can be as large as the corpus and aren't needed once a step is checkpointed.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of writes in progress, and the config value before the first one started.
_active_writer_counts: Counter[SparkSession] = Counter()
_original_cleanup_settings: dict[SparkSession, str] = {}
_writers_lock = threading.Lock()


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``NAME.parquet``, which may be a file or a directory, from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_key_columns() -> list[Column]:
    """Return the ``TEXT_KEY`` column expressions for a documents table."""
    return [col("doc_id").cast("bigint"), xxhash64(sanitize_text()).alias("variant")]


def null_safe_key(column: str) -> Column:
    """Encode a column as a string join key in which nulls match each other and sort last."""
    return expr(f"coalesce(concat('=', string({column})), '~')")


def bounded_sample(df: DataFrame, n: int, seed: int, *hash_cols: str) -> DataFrame:
    """Return the ``n`` rows with the smallest hash of ``hash_cols``, sorted, in one partition.

    A prefilter limits the sort to about ``2 * n`` rows, rather than ``n`` from every partition.
    """
    row_hash = xxhash64(lit(seed), *hash_cols)
    fraction = (2 * n + 100) / max(df.count(), 1)
    return df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(n)


def checkpoint_to_table(
    df: DataFrame, state: IterationState | None = None
) -> DataFrame:
    """Materialize a DataFrame as a table in shared storage, so it survives executor loss.

    If ``state`` is given, the new table replaces that state's previous table.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return state.advance(df) if state else materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The config is session-wide, so the last thread to exit restores it."""
    with _writers_lock:
        _original_cleanup_settings.setdefault(
            spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        _active_writer_counts[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            _active_writer_counts[spark] -= 1
            if not _active_writer_counts[spark]:
                del _active_writer_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_CONF, _original_cleanup_settings.pop(spark)
                )


@dataclass(frozen=True)
class DuplicateKeyIndexer:
    """Assigns an index to rows that share a key. Avoids shuffling full rows if keys are unique."""

    key: str
    hot: HotKeys | None

    @classmethod
    def find(cls, df: DataFrame, key: str) -> DuplicateKeyIndexer:
        """Build an indexer by counting rows per key. The key column must not contain nulls."""
        duplicate_counts = checkpoint_to_table(
            df.groupBy(key).count().where("count > 1")
        )
        return cls(
            key,
            (
                None
                if duplicate_counts.isEmpty()
                else HotKeys.from_counts(duplicate_counts, key, "count")
            ),
        )

    def number(
        self, df: DataFrame, order_by: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        """Number each key's rows from 0. Rows must match those given to ``find``; columns may vary."""
        if self.hot is None:
            return df.withColumn(output_col, lit(0).cast("bigint"))
        numbered = number_rows(df, [self.key], order_by, output_col, self.hot)
        return numbered.withColumn(output_col, col(output_col) - 1)
