"""Compute upserts from incoming batches, so that only changed rows are written to stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, struct

from starcast.columns import PAIR
from starcast.operators.ratings import deduplicate_ratings


def filter_to_delivered_keys(
    stored_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the incoming batch.

    Spark can broadcast a small batch in this semi-join, but not when it is the preserved side of
    an outer join. Filtering the large table first therefore avoids shuffling it.
    """
    return stored_df.join(batch_df.select(*key_cols), list(key_cols), "left_semi")


def add_null_line_id(df: DataFrame) -> DataFrame:
    """Add a null ``line_id`` to records with no source line, so any ingested line supersedes them."""
    return df.withColumn("line_id", lit(None).cast("bigint"))


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the record with the highest ``line_id`` for each key, with a ``versions`` count."""
    latest_record = max_by(struct(*df.columns), "line_id").alias("record")
    grouped_df = df.groupBy(key).agg(latest_record, count("*").alias("versions"))
    return grouped_df.select("record.*", "versions")


def filter_newer_than_stored(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming records that are new or have a higher ``line_id`` than the stored record.

    Expects one incoming record per key. Upserting only these records makes the merge idempotent
    and safe for out-of-order batches.
    """
    existing_df = filter_to_delivered_keys(
        stored_df.selectExpr(key, "line_id AS stored_line_id"), batch_df, [key]
    )
    joined_df = batch_df.join(existing_df, key, "left")
    newer_df = joined_df.where("stored_line_id IS NULL OR line_id > stored_line_id")
    return newer_df.select(stored_df.columns)


def rating_changes(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return incoming ratings that are new or higher than the stored one, with any ``old_stars``."""
    deduped_df = deduplicate_ratings(batch_df)
    existing_df = filter_to_delivered_keys(
        stored_df.selectExpr(*PAIR, "stars AS old_stars"), deduped_df, PAIR
    )
    return deduped_df.join(existing_df, PAIR, "left").where(
        "old_stars IS NULL OR stars > old_stars"
    )


def sum_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving the column names."""
    return df.groupBy(*key_cols).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in key_cols)
    )


def add_to_totals(
    stored_df: DataFrame | None, deltas_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the deltas to any stored totals and return the new totals for the affected keys."""
    if stored_df is not None:
        deltas_df = deltas_df.unionByName(
            filter_to_delivered_keys(
                stored_df.select(deltas_df.columns), deltas_df, key_cols
            )
        )
    return sum_by_key(deltas_df, key_cols)
