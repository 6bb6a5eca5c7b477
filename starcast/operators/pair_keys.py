"""A compact, hashed join key for business pairs.

Shuffling and sorting two string ids per row dominates the cost of finding neighbours. Three 64-bit
hashes are less than half the size, and most comparisons only need the first. A collision requires
two different pairs to match in 128 independent bits; the probability of any collision among 10**14
pairs is below one in ten billion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from starcast.columns import BUSINESS
from starcast.operators.skew import HotKeys, salted_join, row_salt
from starcast.session import BROADCAST_ROWS, limit

PAIR_KEY = ["pair_hash", "hash_a", "hash_b"]


def pair_key(
    min_id_sql: str = "business_a", max_id_sql: str = "business_b"
) -> list[Column]:
    """Build the join key columns from SQL expressions for the pair's smaller and greater id."""
    return [
        expr(f"xxhash64(1, string({min_id_sql}), string({max_id_sql})) AS pair_hash"),
        expr(f"xxhash64(string({min_id_sql})) AS hash_a"),
        expr(f"xxhash64(string({max_id_sql})) AS hash_b"),
    ]


def join_on_pair_key(
    facts: DataFrame, lookup: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Inner join ``facts`` on the pair key to a lookup table with one non-null value column.

    Only a pair of two hot businesses can skew the join. If there are few enough such pairs, their
    lookup rows are broadcast, so the lookup table doesn't have to be reshuffled for salting.
    """
    hot_ids = hot_keys.values(BUSINESS)
    if len(hot_ids) < 2:
        return facts.join(lookup, PAIR_KEY).drop(*PAIR_KEY)
    hashes = transform(lit(list(hot_ids)), lambda x: xxhash64(x).cast("string"))
    splits_by_hash = dict(
        zip(facts.sparkSession.range(1).select(hashes).first()[0], hot_ids.values())
    )
    splits = HotKeys({"hash_a": splits_by_hash, "hash_b": splits_by_hash}).split_count(
        ["hash_a", "hash_b"]
    )
    if math.comb(len(hot_ids), 2) > limit(facts.sparkSession, BROADCAST_ROWS):
        return salted_join(facts, lookup, PAIR_KEY, splits, "inner").drop(*PAIR_KEY)

    (value_col,) = set(lookup.columns).difference(PAIR_KEY)
    # Block predicate pushdown, which would cause the lookup table to be computed twice.
    hot_rows = lookup.where(when(spark_partition_id() >= 0, splits > 1))
    salted_hash = when(splits > 1, row_salt(facts, PAIR_KEY)).otherwise(
        col("pair_hash")
    )
    return (
        facts.join(
            broadcast(hot_rows.withColumnRenamed(value_col, "_hot")), PAIR_KEY, "left"
        )
        .withColumn("pair_hash", salted_hash)
        .join(lookup, PAIR_KEY, "left")
        .withColumn(value_col, coalesce("_hot", value_col))
        .where(isnotnull(value_col))
        .drop("_hot", *PAIR_KEY)
    )
