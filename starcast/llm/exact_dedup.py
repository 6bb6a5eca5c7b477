"""Exact deduplication of documents by whitespace-normalized text, for any number of duplicates.

Duplicates are aggregated in three stages to avoid skew from heavily duplicated texts:

1. Each input partition is reduced to one row per text. This is the partial aggregation of the next
   stage, since all rows in a partition have the same salt.
2. Partitions with the same salt are aggregated by digest.
3. The per-salt results are merged.

Every stage groups by the full text as well as its digest, so hash collisions don't affect results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starcast.llm.tables import null_safe_key, checkpoint_to_table
from starcast.operators.skew import HotKeys

# With a million input partitions, stage 2 and 3 tasks see at most about a thousand rows per text.
N_SALTS = 1024

# Matches any run of ASCII whitespace except a single space, which needs no rewriting.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as a lowercase hex string."""
    return sha2(content, 256)


def find_exact_duplicates(docs: DataFrame, digest_fn: Digest = sha256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space. A null text is treated as empty, and texts are compared in full regardless of length.
    Each group keeps the row with the smallest id, and only one copy if that row is itself
    duplicated. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    groups = _aggregate_by_text(docs, digest_fn)
    hot_keys = HotKeys.from_counts(groups, "digest", "group_size")
    members = _drop_hash_collisions(
        hot_keys.join(_number_duplicate_rows(docs, digest_fn), groups, ["digest"]),
        groups,
    )
    is_kept = expr("doc_id <=> keep_id AND repeat = 1")
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, digest_fn: Digest = sha256) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    groups = _aggregate_by_text(docs, digest_fn)
    representatives = groups.withColumn("id", null_safe_key("keep_id"))
    candidates = (
        _number_duplicate_rows(docs, digest_fn)
        .where("repeat = 1")
        .join(representatives, ["id", "digest"])
    )
    return _drop_hash_collisions(candidates, groups).select("row.*")


def _keyed(docs: DataFrame, digest_fn: Digest) -> DataFrame:
    content = regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE, " ")
    normalized = docs.select(
        "doc_id", struct("*").alias("row"), content.alias("content")
    )
    # A nullable join key would make Spark compute the digest twice, once just for the null check.
    join_keys = {
        "id": null_safe_key("doc_id"),
        "digest": coalesce(digest_fn(col("content")), lit("")),
    }
    return normalized.withColumns(join_keys)


def _number_duplicate_rows(docs: DataFrame, digest_fn: Digest) -> DataFrame:
    """Add join keys and a ``repeat`` row number among rows with the same id and text."""
    window = Window.partitionBy("id", "digest", "variant").orderBy("id")
    keyed = _keyed(docs, digest_fn).withColumn("variant", xxhash64("content"))
    return keyed.repartition("id", "digest").withColumn(
        "repeat", row_number().over(window)
    )


def _aggregate_by_text(docs: DataFrame, digest_fn: Digest) -> DataFrame:
    """Return one row per distinct text, retaining the text itself only on a digest collision."""
    salted_groups = (
        _keyed(docs.select("doc_id", "text"), digest_fn)
        .withColumn("salt", spark_partition_id() % N_SALTS)
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return checkpoint_to_table(
        groups.withColumn(
            "colliding_content", when(has_collision, col("content"))
        ).drop("content")
    )


def _drop_hash_collisions(matched: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop false matches from hash collisions. If there are none, the join can prune the text."""
    if groups.where("colliding_content IS NOT NULL").isEmpty():
        return matched
    return matched.where("colliding_content IS NULL OR colliding_content = content")
