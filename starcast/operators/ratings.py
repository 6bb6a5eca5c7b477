"""Deduplicate, aggregate and list ratings by user-business pair, user or business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from starcast.columns import BUSINESS, PAIR, USER
from starcast.operators.ranking import number_rows_by_range, number_rows
from starcast.operators.skew import HotKeys

# Entity type labels for reports that cover both users and businesses.
SIDES = {USER: "user", BUSINESS: "business"}
ENTITY_KEY = ["side", "entity_id"]


def other_side(key: str) -> str:
    """Return the business id column given the user id column, and vice versa."""
    return BUSINESS if key == USER else USER


def filter_labelled(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null ``stars``."""
    return ratings.where("stars IS NOT NULL")


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the highest rating for each user-business pair."""
    return rating_conflicts(ratings).select(*PAIR, "stars")


def rating_conflicts(ratings: DataFrame) -> DataFrame:
    """Return the maximum stars, minimum stars and rating count for each user-business pair."""
    return (
        filter_labelled(ratings)
        .groupBy(PAIR)
        .agg(
            F.max("stars").alias("stars"),
            F.min("stars").alias("least_stars"),
            count("*").alias("n_rows"),
        )
    )


def mean_rating(ratings: DataFrame, key: str) -> DataFrame:
    """Average stars per user (``user_mean``) or business (``business_mean``), with duplicates."""
    return (
        filter_labelled(ratings)
        .groupBy(key)
        .agg(avg("stars").alias(f"{SIDES[key]}_mean"))
    )


def explode_by_side(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each row into a user row and a business row, keyed by ``side`` and ``entity_id``."""
    stack_args = ", ".join(f"'{side}', {key}" for key, side in SIDES.items())
    return df.selectExpr(
        f"stack(2, {stack_args}) AS (side, entity_id)", *passthrough_cols
    )


def to_entity_key(df: DataFrame, key: str) -> DataFrame:
    """Replace the key column of a user or business table with ``side`` and ``entity_id``."""
    return df.select(lit(SIDES[key]).alias("side"), "*").withColumnRenamed(
        key, "entity_id"
    )


def entity_means(ratings: DataFrame) -> DataFrame:
    """Return the rating count and mean stars of every user and business. Supports streaming."""
    return (
        explode_by_side(filter_labelled(ratings), "stars")
        .groupBy(ENTITY_KEY)
        .agg(count("*").alias("n"), avg("stars").alias("mean_stars"))
    )


def rating_lists(ratings: DataFrame, key: str) -> DataFrame:
    """Collect the sorted ratings of each user or business into two parallel arrays.

    Each list must fit in a single row. Use ``numbered_ratings`` if it might not.
    """
    other_key = other_side(key)
    entries = sort_array(collect_list(struct(other_key, "stars"))).alias("entries")
    return (
        filter_labelled(ratings)
        .groupBy(key)
        .agg(count("*").alias("n"), entries)
        .selectExpr(
            key,
            "n",
            f"entries.{other_key} AS {other_key}s",
            "entries.stars AS stars_list",
        )
    )


def numbered_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Return ``rating_lists`` in long format, with each entry's position in ``list_pos``."""
    labelled = filter_labelled(ratings)
    order_by = [other_side(key), "stars"]
    hot_keys = HotKeys.find(labelled, columns=[key])
    return number_rows(labelled, [key], order_by, "list_pos", hot_keys).select(
        key, "list_pos", *order_by
    )


def dense_index(ratings: DataFrame, key: str) -> DataFrame:
    """Assign a contiguous 0-based index, in id order, to the users or businesses with ratings."""
    index_col = f"{SIDES[key]}_index"
    numbered = number_rows_by_range(
        filter_labelled(ratings).select(key).distinct(), [], [key], index_col
    )
    return numbered.withColumn(index_col, col(index_col) - 1)


def rating_count_histogram(ratings: DataFrame) -> DataFrame:
    """Count users and businesses in power-of-two buckets of their deduplicated rating count."""
    rating_counts = (
        explode_by_side(deduplicate_ratings(ratings)).groupBy(ENTITY_KEY).count()
    )
    bucket = expr("shiftleft(1L, length(bin(count)) - 1)").alias("band")
    return rating_counts.groupBy("side", bucket).agg(
        count("*").alias("n_entities"),
        F.sum("count").alias("n_ratings"),
        F.max("count").alias("largest"),
    )
