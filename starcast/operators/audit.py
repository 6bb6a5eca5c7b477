"""Data quality checks to run on the input tables before training."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starcast.columns import BUSINESS, PAIR, USER
from starcast.operators.evaluation import aggregate_to_rows
from starcast.operators.ratings import filter_labelled
from starcast.sources.tables import InputError, SideTables

# Tables that must have one row per id. A duplicate id would cause join fan-out.
_UNIQUE_KEY_BY_TABLE = {
    "user_profiles": USER,
    "businesses": BUSINESS,
    "checkins": BUSINESS,
}
_MAX_EXAMPLES = 5


def require_unique_ids(side_tables: SideTables) -> None:
    """Raise ``InputError`` with examples if a user, business or check-in id is duplicated."""
    ids = reduce(
        DataFrame.union,
        (
            getattr(side_tables, table).selectExpr(
                f"'{table}' AS table", f"string({key}) AS id"
            )
            for table, key in _UNIQUE_KEY_BY_TABLE.items()
        ),
    )
    duplicates = ids.dropna().groupBy("table", "id").count().where("count > 1")
    examples = duplicates.orderBy("table", "id").take(_MAX_EXAMPLES)
    if examples:
        details = "; ".join(
            f"{table} has {id!r} {count} times" for table, id, count in examples
        )
        raise InputError(f"ids must be unique, but {details}")


def _count_check_failures(
    table: str, key_counts: DataFrame, failure_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the total and failed row counts for each check.

    ``failure_exprs`` maps each check to a SQL expression for how many of a key's ``count`` rows fail.
    """
    return aggregate_to_rows(
        key_counts,
        (
            {
                "table_name": f"'{table}'",
                "check_name": f"'{check}'",
                "n_rows": "coalesce(sum(count), 0)",
                "n_failed": f"coalesce(sum({failure_expr}), 0)",
            }
            for check, failure_expr in failure_exprs.items()
        ),
    )


def _flag_matched_keys(key_counts: DataFrame, keys: DataFrame) -> DataFrame:
    return key_counts.join(keys.withColumn("found", lit(True)), keys.columns, "left")


def _check_foreign_key(
    table: str, df: DataFrame, check: str, parent_keys: DataFrame
) -> DataFrame:
    """Count orphaned rows, aggregating per key before the join so that hot keys can't skew it."""
    key_counts = _flag_matched_keys(
        df.groupBy(parent_keys.columns).count(), parent_keys
    )
    return _count_check_failures(table, key_counts, {check: "if(found, 0, count)"})


def integrity_audit(
    train: DataFrame, val: DataFrame, side_tables: SideTables
) -> DataFrame:
    """Count null stars, duplicate keys, orphaned ids and validation pairs leaked into training."""

    def count_by_pair(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy(PAIR).agg(
            F.count("*").alias("count"), F.count("stars").alias("rated")
        )

    pair_checks = {"null_stars": "count - rated", "repeated_pair": "count - 1"}
    val_checks = {**pair_checks, "pair_in_training": "if(found, count, 0)"}
    val_pairs = _flag_matched_keys(
        count_by_pair(val), filter_labelled(train).select(PAIR).distinct()
    )
    rating_tables = {"train_ratings": train, "val_ratings": val}
    activity_tables = {
        "tips": side_tables.tips,
        "photos": side_tables.photos,
        "checkins": side_tables.checkins,
    }
    user_ids = side_tables.user_profiles.select(USER)
    business_ids = side_tables.businesses.select(BUSINESS)
    reports = [
        _count_check_failures("train_ratings", count_by_pair(train), pair_checks),
        _count_check_failures("val_ratings", val_pairs, val_checks),
        _count_check_failures(
            "photos",
            side_tables.photos.groupBy("photo_id").count(),
            {"repeated_id": "count - 1"},
        ),
        *(
            _check_foreign_key(*table, "unknown_user", user_ids)
            for table in rating_tables.items()
        ),
        *(
            _check_foreign_key(*table, "unknown_business", business_ids)
            for table in (rating_tables | activity_tables).items()
        ),
    ]
    return reduce(DataFrame.union, reports)
