"""Views of the training ratings as a sparse matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import BUSINESS, USER
from starcast.operators import blending, cores, factors, ratings
from starcast.operators.skew import HotKeys
from starcast.sources.store import open_store
from starcast.sources.tables import read_table


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the highest rating per user-business pair, with its minimum and row count."""
    return ratings.rating_conflicts(read_table(spark, data_dir, "train_ratings"))


def mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per user and per business, the shrinkage target for predictions."""
    return ratings.entity_means(read_table(spark, data_dir, "train_ratings"))


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, with sorted arrays of rated businesses and their stars."""
    return ratings.rating_lists(read_table(spark, data_dir, "train_ratings"), USER)


def business_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ratings as numbered rows, as a hot key's list won't fit in one row."""
    return ratings.numbered_ratings(
        read_table(spark, data_dir, "train_ratings"), BUSINESS
    )


def export_rating_matrix_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's ratings as numbered rows with dense indexes, for any history length."""
    train = read_table(spark, data_dir, "train_ratings")
    entries = ratings.numbered_ratings(train, USER)
    hot_keys = HotKeys.find(train)
    columns = [*entries.columns, "user_index", "business_index"]
    with open_store(spark, output_dir, "export_rating_matrix").commit() as commit:
        for key, table in ((USER, "users"), (BUSINESS, "businesses")):
            index = commit.replace(table, ratings.dense_index(train, key))
            entries = hot_keys.join(entries, index, [key])
        return commit.replace("entries", entries.select(columns))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sparsity and skew with a histogram of rating counts per user and per business."""
    return ratings.rating_count_histogram(read_table(spark, data_dir, "train_ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core, within which every user and business has at least five ratings."""
    return cores.find_k_core(read_table(spark, data_dir, "train_ratings"))


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline ratings for users and businesses, each adjusted for the other's biases."""
    return factors.bias_baseline(read_table(spark, data_dir, "train_ratings"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a deterministic 25% of the labelled validation pairs for evaluating a blend."""
    return blending.holdout_split(
        ratings.filter_labelled(read_table(spark, data_dir, "val_ratings"))
    )
