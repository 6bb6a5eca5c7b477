"""Hash-bucket stored tables so that a small batch only reads the buckets containing its keys.

Rows are clustered and sorted by a hash of their lookup key, so a filter on that hash can skip row
groups and pages using Parquet statistics. Longer lists of hashes use dictionary filtering instead,
which skips row groups but not pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod

from starcast.session import BROADCAST_ROWS, limit
from starcast.sources.scratch import materialize

BUCKET = "bucket"

_NUM_BUCKETS = 1 << 20

# Filters on up to this many buckets also use equality predicates, which let Parquet skip pages.
_MAX_EQUALITY_PREDICATES = 256

# Batches that span more buckets than this fall back to a full table scan.
_MAX_FILTER_BUCKETS = 1 << 14


def _bucket_id(*key: str) -> Column:
    return pmod(F.hash(*key), _NUM_BUCKETS)


def cluster_by_bucket(rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows by ``bucket`` for writing. Spark splits oversized buckets."""
    return rows.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET)


def bucketed(rows: DataFrame, *key: str) -> DataFrame:
    """Add a ``bucket`` column hashed from the key columns and cluster the rows by it."""
    return cluster_by_bucket(rows.withColumn(BUCKET, _bucket_id(*key)))


def bucketed_in_place(rows: DataFrame, *key: str) -> DataFrame:
    """Like ``bucketed``, but without a shuffle, so a bucket may be spread across all files."""
    return rows.withColumn(BUCKET, _bucket_id(*key)).sortWithinPartitions(BUCKET)


def build_bucket_filter(rows: DataFrame, *key: str) -> Column | None:
    """Return a filter for the buckets containing the rows' keys, or None if there are too many."""
    buckets = [
        row[0]
        for row in rows.select(_bucket_id(*key))
        .distinct()
        .take(_MAX_FILTER_BUCKETS + 1)
    ]
    if len(buckets) > _MAX_FILTER_BUCKETS:
        return None
    buckets = buckets or [-1]
    in_set = expr(f"{BUCKET} IN ({', '.join(map(str, buckets))})")
    # Equality predicates skip pages but are slow per row, so the IN filter drops most rows first.
    return (
        in_set & expr(_build_equality_predicate(buckets))
        if len(buckets) <= _MAX_EQUALITY_PREDICATES
        else in_set
    )


def bucket_range_filters(n: int) -> list[Column]:
    """Return filters that split the buckets into ``n`` contiguous ranges."""
    boundaries = (i * _NUM_BUCKETS // n for i in range(n + 1))
    return [col(BUCKET).between(low, high - 1) for low, high in pairwise(boundaries)]


def _build_equality_predicate(buckets: list[int]) -> str:
    """Build a balanced OR tree of equalities. Parquet page skipping only uses a set's min/max."""
    mid = len(buckets) // 2
    if not mid:
        return f"{BUCKET} = {buckets[0]}"
    return f"({_build_equality_predicate(buckets[:mid])} OR {_build_equality_predicate(buckets[mid:])})"


def prune_buckets(table: DataFrame, bucket_filter: Column | None) -> DataFrame:
    """Apply an optional filter from ``build_bucket_filter`` and drop the ``bucket`` column."""
    return (table if bucket_filter is None else table.where(bucket_filter)).drop(BUCKET)


def lookup_batch_rows(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Look up a batch's keys in a bucketed table that has one row per key.

    A batch with too many keys for a bucket filter requires a full scan. The semi-join still avoids
    shuffling the table, provided Spark considers the keys small enough to broadcast.
    """
    keys = batch.select(key).distinct()
    return prune_buckets(table, build_bucket_filter(batch, key)).join(
        keys, key, "left_semi"
    )


@dataclass(frozen=True)
class KeyLookup:
    """Filters bucketed tables to a batch's keys at scan time, so other rows aren't shuffled.

    Unlike ``lookup_batch_rows``, it never shuffles the table, so it supports any number of rows
    per key.

    Attributes:
        keys: The distinct keys, or None if there are more than ``spark.starcast.broadcastRows``.
        touched: The bucket filter for the keys, or None if they span too many buckets.
    """

    keys: DataFrame | None = None
    touched: Column | None = None

    @classmethod
    def of(cls, batch: DataFrame, key: str) -> KeyLookup:
        """Build a lookup by materializing and counting the batch's distinct keys."""
        keys = materialize(batch.select(key).distinct())
        if keys.count() > limit(batch.sparkSession, BROADCAST_ROWS):
            return cls()
        return cls(keys, build_bucket_filter(keys, key))

    def rows(self, table: DataFrame) -> DataFrame:
        """Return the rows matching the keys, or all rows if the keys exceed the broadcast limit."""
        pruned_df = prune_buckets(table, self.touched)
        if self.keys is None:
            return pruned_df
        return pruned_df.join(broadcast(self.keys), self.keys.columns, "left_semi")


FULL_SCAN = KeyLookup()
