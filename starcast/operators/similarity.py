"""Item-item similarity between businesses, based on the ratings of users who rated both."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, sqrt, when
from pyspark.sql.types import IntegralType

from starcast.columns import BUSINESS, BUSINESS_PAIR
from starcast.functions.numeric import clamp, round_to_nine_decimals, snap_to_zero
from starcast.operators.co_ratings import co_ratings_of_shared_pairs
from starcast.operators.homes import compute_means_and_clusters
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import top_per_group
from starcast.operators.stripes import (
    PARTITIONED_PAIR_KEY,
    histories,
    build_stripe_blocks,
    explode_blocks,
)

MIN_SIMILARITY = 0.2

# With fewer co-raters than this, the correlation is 1 or -1 regardless of the ratings.
MIN_TRUSTED_CO_RATERS = 3

# Tolerance for zero variance. Integer stars sum exactly; others leave about this relative error.
_RELATIVE_ERROR = 1e-12


class Moments(NamedTuple):
    """Sufficient statistics for a pair's similarity: six sums over its co-raters.

    Sums can be partially aggregated before a shuffle and updated incrementally when a rating
    changes. ``F.corr`` can't be updated, and is undefined for a single rater or constant ratings,
    which is the case for most pairs.
    """

    co_raters: Column
    sum_a: Column
    sum_b: Column
    sum_aa: Column
    sum_bb: Column
    sum_ab: Column

    @classmethod
    def of(cls, value_col: str = "stars", condition: Column | None = None) -> Moments:
        """Build the aggregates of a co-rating value, optionally filtered by ``condition``."""
        a = col(f"{value_col}_a")
        b = col(f"{value_col}_b")
        if condition is not None:
            a, b = when(condition, a), when(condition, b)
        return cls(
            count(a), F.sum(a), F.sum(b), F.sum(a * a), F.sum(b * b), F.sum(a * b)
        )

    @classmethod
    def stored(cls, prefix: str = "") -> Moments:
        """Reference precomputed sums in columns named ``prefix`` plus the field name."""
        return cls(*(col(prefix + name) for name in cls._fields))

    def named(self) -> list[Column]:
        """Return the sums aliased to their field names."""
        return [column.alias(name) for name, column in self._asdict().items()]

    def pearson(self, degenerate: float | None = 1.0) -> Column:
        """Return the correlation: ``degenerate`` if either side is constant, null if no rows."""
        scaled_var_a = self.co_raters * self.sum_aa - self.sum_a * self.sum_a
        scaled_var_b = self.co_raters * self.sum_bb - self.sum_b * self.sum_b
        scaled_cov = self.co_raters * self.sum_ab - self.sum_a * self.sum_b
        tolerance = self.co_raters * _RELATIVE_ERROR
        has_variance = (scaled_var_a > tolerance * self.sum_aa) & (
            scaled_var_b > tolerance * self.sum_bb
        )
        correlation = _cosine_similarity(scaled_cov, scaled_var_a, scaled_var_b)
        return when(has_variance, correlation).when(self.co_raters > 0, degenerate)

    def cosine(self, degenerate: float | None = 1.0) -> Column:
        """Return the cosine similarity, or ``degenerate`` if either vector is all zeros."""
        cosine = _cosine_similarity(self.sum_ab, self.sum_aa, self.sum_bb)
        return when(least(self.sum_aa, self.sum_bb) > 0, cosine).otherwise(degenerate)


def _cosine_similarity(
    dot_product: Column, sq_norm_a: Column, sq_norm_b: Column
) -> Column:
    return snap_to_zero(clamp(dot_product / sqrt(sq_norm_a * sq_norm_b), -1.0, 1.0))


def deviation() -> Column:
    """Return ``stars`` minus ``business_mean``, with near-zero results snapped to 0."""
    return snap_to_zero(expr("stars - business_mean"))


def centre_on_business_means(
    matrix: RatingMatrix, business_means: DataFrame
) -> RatingMatrix:
    """Subtract the business's overall mean from each cell's stars.

    Any additional columns of ``business_means`` are joined onto the cells.
    """
    cells = matrix.hot.join(matrix.cells, business_means, [BUSINESS], "inner")
    return matrix.with_cells(
        cells.withColumn("stars", deviation()).drop("business_mean")
    )


def assign_clusters(matrix: RatingMatrix) -> RatingMatrix:
    """Encode the user ids of a matrix built from ratings and add each cell's ``home`` cluster."""
    matrix, _ = matrix.with_user_codes()
    clusters = compute_means_and_clusters(matrix).drop("business_mean")
    return matrix.with_cells(
        matrix.hot.join(matrix.cells, clusters, [BUSINESS], "inner")
    )


def pair_sums(
    co_ratings: DataFrame, keys: Sequence[Column | str] = BUSINESS_PAIR
) -> DataFrame:
    """Aggregate co-ratings into the ``Moments`` sums for each business pair."""
    return co_ratings.groupBy(*keys).agg(*Moments.of().named())


def all_pair_sums(matrix: RatingMatrix) -> DataFrame:
    """Compute the sums for every business pair with a co-rater, without shuffling per-pair rows."""
    co_ratings = explode_blocks(
        build_stripe_blocks(histories(matrix), matrix), matrix.hot, matrix.partitions
    )
    # Each partition has few distinct business_a values. Sorting makes business_b compress well too.
    sums = pair_sums(co_ratings, PARTITIONED_PAIR_KEY).sortWithinPartitions(
        "business_b"
    )
    column_pairs = [BUSINESS_PAIR, ("sum_a", "sum_b"), ("sum_aa", "sum_bb")]
    smaller_id_first = {
        name: expr(f"if(business_a < business_b, {name}, {other})")
        for column_pair in column_pairs
        for name, other in (column_pair, reversed(column_pair))
    }
    return sums.withColumns(smaller_id_first).select(*BUSINESS_PAIR, *Moments._fields)


def similarity_from_sums(
    sums: DataFrame, centred: bool = False, degenerate: float | None = 1.0
) -> DataFrame:
    """Compute ``co_raters`` and ``similarity`` from each pair's sums.

    Uses Pearson correlation over the co-raters, or cosine if the stars are already ``centred``.
    """
    moments = Moments.stored()
    similarity = moments.cosine(degenerate) if centred else moments.pearson(degenerate)
    keys = [name for name in sums.columns if name not in Moments._fields]
    return sums.select(*keys, "co_raters", similarity.alias("similarity"))


def item_similarity(ratings: DataFrame, degenerate: float | None = 1.0) -> DataFrame:
    """Compute the Pearson correlation over co-raters for every business pair that has any."""
    sums = all_pair_sums(assign_clusters(RatingMatrix.of(ratings)))
    return similarity_from_sums(sums, degenerate=degenerate)


def item_similarity_global(
    ratings: DataFrame, degenerate: float | None = 1.0
) -> DataFrame:
    """Like ``item_similarity``, with stars centred on each business's mean over all its ratings."""
    matrix, _ = RatingMatrix.of(ratings).with_user_codes()
    matrix = centre_on_business_means(matrix, compute_means_and_clusters(matrix))
    return similarity_from_sums(
        all_pair_sums(matrix), centred=True, degenerate=degenerate
    )


def filter_neighbours(
    similarities: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_co_raters: int = 1,
) -> DataFrame:
    """Keep pairs with at least ``min_co_raters`` and a similarity strictly above the minimum."""
    is_similar = round_to_nine_decimals(col("similarity")) > min_similarity
    return similarities.where(f"co_raters >= {min_co_raters}").where(is_similar)


def trusted_similarity_edges(matrix: RatingMatrix) -> DataFrame:
    """Return the similar pairs that have at least ``MIN_TRUSTED_CO_RATERS`` co-raters."""

    def to_trusted_edges(sums: DataFrame) -> DataFrame:
        return filter_neighbours(
            similarity_from_sums(sums), min_co_raters=MIN_TRUSTED_CO_RATERS
        )

    if matrix.costly_users is not None:
        return to_trusted_edges(
            pair_sums(co_ratings_of_shared_pairs(matrix, MIN_TRUSTED_CO_RATERS))
        )
    if isinstance(matrix.cells.schema[BUSINESS].dataType, IntegralType):
        return to_trusted_edges(all_pair_sums(matrix))
    # Few pairs pass the filter, so it is cheaper to aggregate on integer codes and decode afterwards.
    encoded, codes = matrix.with_business_codes()
    decoded = edges = to_trusted_edges(all_pair_sums(encoded))
    for id_col in reversed(BUSINESS_PAIR):
        decoded = codes.decode(decoded, id_col, encoded.hot.renamed(BUSINESS, id_col))
    return decoded.select(edges.columns)


def most_similar(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return each business's top ``k`` neighbours. Ties go to more co-raters, then smaller id."""
    symmetric_edges = edges.selectExpr(
        "stack(2, business_a, business_b, business_b, business_a) AS (business_id, similar_id)",
        "co_raters",
        "similarity",
    )
    order_by = [
        round_to_nine_decimals(col("similarity")).desc(),
        desc("co_raters"),
        "similar_id",
    ]
    top_k = top_per_group(symmetric_edges, [BUSINESS], order_by, k)
    return top_k.select(BUSINESS, "place", "similar_id", "co_raters", "similarity")
