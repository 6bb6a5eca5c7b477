"""Merge a delivered batch of CSV and JSON lines into the model's six input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.columns import BUSINESS, USER
from starcast.functions.numeric import finite_or_null
from starcast.operators.merge import get_latest_records
from starcast.sources.lines import accepted

# Each side table's source feed and upsert key. Tables without a key are append-only.
_FEED_BY_TABLE = {
    "user_profiles": ("user", USER),
    "businesses": ("business", BUSINESS),
    "tips": ("tip", None),
    "photos": ("photo", None),
    "checkins": ("checkin", BUSINESS),
}


def merge_delivered_lines(
    tables: Mapping[str, DataFrame], rating_lines: DataFrame, json_lines: DataFrame
) -> dict[str, DataFrame]:
    """Merge the accepted parsed lines into ``tables`` and return the updated tables.

    Ratings, tips and photos are appended without deduplication. Profiles and check-ins are
    upserted, keeping the last line for each id. Numbers that overflow a double become null.
    """
    train = tables["train_ratings"]
    merged = {
        "train_ratings": train.unionByName(accepted(rating_lines).select(train.columns))
    }
    finite_doubles = {
        name: finite_or_null(col(name))
        for name, dtype in json_lines.dtypes
        if dtype == "double"
    }
    json_lines = json_lines.withColumns(finite_doubles).withColumnRenamed(
        "time", "time_counts"
    )
    for name, (feed, key) in _FEED_BY_TABLE.items():
        existing, updates = tables[name], accepted(
            json_lines.where(col("feed") == feed)
        )
        columns = [column for column in existing.columns if column in updates.columns]
        if key:
            updates = get_latest_records(updates.select("line_id", *columns), key)
            existing = existing.join(updates, key, "left_anti")
        merged[name] = existing.unionByName(
            updates.select(columns), allowMissingColumns=True
        )
    return merged
