"""Mitigate data skew caused by popular businesses and very active users.

Aggregations are unaffected, as Spark partially aggregates rows before the shuffle. Joins send all
rows of a key to one task, so ``HotKeys`` detects the skewed keys and salts only those.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from starcast.columns import PAIR, id_columns
from starcast.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    limit,
    get_shuffle_partitions,
    num_tasks_for_rows,
)

# Per-column cap on salted keys. Any further key holds at most 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key at the hot key threshold. Sets the sampling fraction.
_SAMPLES_PER_HOT_KEY = 100

# Salted keys are hash-partitioned, so an even distribution needs several splits per partition.
_SPLITS_PER_PARTITION = 4


def row_salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a deterministic salt for distributing the rows of a key.

    The salt combines a hash of the row's ids with its partition id, which separates exact
    duplicates. Unlike a random salt, it is stable across task retries.
    """
    return F.hash(*keys, *id_columns(df.columns)).cast("bigint") + spark_partition_id()


def _add_salt_columns(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    splits: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    salt = when(splits > 1, pmod(row_salt(facts, keys), splits)).otherwise(0)
    all_salts = explode(sequence(lit(0), splits - 1))
    return facts.withColumn(salt_col, salt), lookup.withColumn(salt_col, all_salts)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    splits: Column | None,
    how: str,
) -> DataFrame:
    """Join with each key's facts salted into ``splits`` buckets and its lookup rows replicated."""
    if splits is None:
        return facts.join(lookup, list(keys), how)
    salted, replicated = _add_salt_columns(facts, lookup, keys, splits, "_salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def grid_join(
    left: DataFrame,
    left_hot_keys: HotKeys,
    right: DataFrame,
    right_hot_keys: HotKeys,
    key: str,
) -> DataFrame:
    """Inner join two DataFrames, either of which may be skewed on ``key``.

    Each side is salted according to its own row count and replicated once per split of the other
    side. If a key is hot on one side only, the small side is not salted and the large side is not
    replicated.
    """
    salt_cols = []
    if (splits := left_hot_keys.split_count([key])) is not None:
        left, right = _add_salt_columns(left, right, [key], splits, "_row")
        salt_cols.append("_row")
    if (splits := right_hot_keys.split_count([key])) is not None:
        right, left = _add_salt_columns(right, left, [key], splits, "_column")
        salt_cols.append("_column")
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of each column, mapped to their number of splits (salt buckets).

    This only affects partitioning. Join results are the same whichever keys are marked as hot.
    """

    splits: Mapping[str, Mapping[str, int]] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str] = PAIR) -> HotKeys:
        """Estimate from a sample which values have more than ``spark.starcast.hotKeyRows`` rows.

        Small files are sampled too: a hot key compresses to almost nothing.
        """
        fraction = min(_SAMPLES_PER_HOT_KEY / limit(df.sparkSession, HOT_KEY_ROWS), 1.0)
        return cls._hottest(
            df.sample(fraction, seed=0)
            .select(*(col(name).cast("string") for name in columns))
            .unpivot([], list(columns), "name", "value")
            .groupBy("name", "value")
            .agg((count("*") / fraction).alias("n_rows")),
            MAX_HOT_KEYS * len(columns),
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, column: str, count_col: str) -> HotKeys:
        """Find a column's hot values from precomputed row counts."""
        exprs = (
            f"'{column}' AS name",
            f"string({column}) AS value",
            f"{count_col} AS n_rows",
        )
        return cls._hottest(counts.selectExpr(*exprs), MAX_HOT_KEYS)

    @classmethod
    def _hottest(cls, counts: DataFrame, max_keys: int) -> HotKeys:
        spark = counts.sparkSession
        threshold = limit(spark, HOT_KEY_ROWS)
        hot_counts = counts.where(f"n_rows > {threshold} AND value IS NOT NULL")
        max_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
        splits: dict[str, dict[str, int]] = {}
        for name, value, n_rows in hot_counts.orderBy(desc("n_rows")).take(max_keys):
            splits.setdefault(name, {})[value] = min(
                math.ceil(n_rows / threshold), max_splits
            )
        return cls(splits)

    def __or__(self, other: HotKeys) -> HotKeys:
        """Return the union of the hot keys, keeping the larger split count for each."""
        splits = {name: dict(values) for name, values in self.splits.items()}
        for name, values in other.splits.items():
            merged = splits.setdefault(name, {})
            merged.update(
                {value: max(n, merged.get(value, 1)) for value, n in values.items()}
            )
        return HotKeys(splits)

    def values(self, column: str) -> Mapping[str, int]:
        """Return a column's hot values, mapped to their split counts."""
        return self.splits.get(column, {})

    def renamed(self, column: str, *aliases: str) -> HotKeys:
        """Reuse the hot values of ``column`` for ``aliases``, which hold the same ids."""
        return HotKeys({alias: self.values(column) for alias in aliases})

    def split_count(self, keys: Sequence[str]) -> Column | None:
        """Return the split count for each row's key, or None if no such key is hot.

        A composite key uses the minimum, as it can't have more rows than any of its components.
        """
        if not all(self.values(name) for name in keys):
            return None
        split_counts = []
        for name in keys:
            value = col(name).cast("string")
            hot_values = self.values(name)
            splits_map = map_from_arrays(
                lit(list(hot_values)), lit(list(hot_values.values()))
            )
            split_counts.append(
                when(value.isin(*hot_values), splits_map[value]).otherwise(1)
            )
        return reduce(least, split_counts)

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Left, inner, semi or anti join skewed ``facts`` to a ``lookup`` with few rows per key."""
        return salted_join(facts, lookup, keys, self.split_count(keys), how)

    def look_up(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        key: str,
        max_rows: int,
        how: str = "left",
    ) -> DataFrame:
        """Like ``join``, for a narrow lookup table known to have at most ``max_rows`` rows.

        Tables of up to ``spark.starcast.broadcastRows`` rows are broadcast. Without the hint, Spark
        would shuffle the facts before detecting that a table computed in the same plan is small.
        """
        if max_rows <= limit(facts.sparkSession, BROADCAST_ROWS):
            return facts.join(broadcast(lookup), key, how)
        return self.join(facts, lookup, [key], how)

    def cluster(
        self, df: DataFrame, key: str, n_exploded_rows: int | None = None
    ) -> DataFrame:
        """Repartition by ``key``, so that downstream per-key operations need no shuffle.

        If any key is hot, ``df`` is returned unchanged and those operations shuffle on their own
        finer-grained keys. If they explode the rows, pass the resulting row count as
        ``n_exploded_rows`` to get enough partitions.
        """
        if self.values(key):
            return df
        if n_exploded_rows is None:
            return df.repartition(key)
        return df.repartition(num_tasks_for_rows(df.sparkSession, n_exploded_rows), key)

    def gather(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key``, salting hot keys to spread each across a few partitions."""
        if (splits := self.split_count([key])) is None:
            return df.repartition(key)
        salted = df.withColumn("_salt", pmod(row_salt(df, [key]), splits))
        return salted.repartition(key, "_salt").drop("_salt")


NO_HOT_KEYS = HotKeys()
