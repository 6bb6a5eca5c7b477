"""Item-item similarity tables for businesses, and analyses of the similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import BUSINESS
from starcast.operators import graph, similarity
from starcast.operators.audiences import shared_audiences
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import filter_labelled
from starcast.sources.store import open_store
from starcast.sources.tables import read_table


def item_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Pearson similarity of every pair of businesses with a rater in common."""
    pairs = similarity.item_similarity(read_table(spark, data_dir, "train_ratings"))
    return open_store(spark, output_dir, "item_similarity").replace(
        "similarities", pairs
    )


def item_similarity_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item similarities with ratings centred on each business's overall mean."""
    return similarity.item_similarity_global(
        read_table(spark, data_dir, "train_ratings")
    )


def _load_similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.trusted_similarity_edges(
        RatingMatrix.of(read_table(spark, data_dir, "train_ratings"))
    )


def similar_businesses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a serving table of the ten most similar businesses for each business."""
    neighbours = similarity.most_similar(_load_similarity_edges(spark, data_dir))
    return open_store(spark, output_dir, "similar_businesses").replace(
        "similar_businesses", neighbours
    )


def neighbour_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the similarity graph's connected components. Recommendations never cross components."""
    vertices = (
        filter_labelled(read_table(spark, data_dir, "train_ratings"))
        .select(BUSINESS)
        .distinct()
    )
    return graph.connected_components(vertices, _load_similarity_edges(spark, data_dir))


def business_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's exposure with weighted PageRank over the similar-business lists."""
    train = read_table(spark, data_dir, "train_ratings")
    matrix, business_codes = RatingMatrix.of(train).with_business_codes()
    neighbours = similarity.most_similar(similarity.trusted_similarity_edges(matrix))
    return business_codes.decode(graph.weighted_pagerank(neighbours), BUSINESS)


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of businesses that have at least half of their raters in common."""
    return shared_audiences(read_table(spark, data_dir, "train_ratings"))
