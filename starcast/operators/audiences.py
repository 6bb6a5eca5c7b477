"""Find businesses rated by largely the same users, without comparing all pairs.

This is a set-similarity join with prefix and position filters (Xiao, Wang, Lin and Yu, 2008). Each
audience (a business's set of raters) is sorted by one global order, least active users first. Two
audiences that meet the threshold must share a user in their prefixes, so only prefix users generate
candidates. Highly active users, who account for most pairs, sort last and generate none. The
filters have no false negatives, and each candidate is verified exactly against the full audiences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from starcast.columns import BUSINESS, BUSINESS_PAIR, PAIR, USER
from starcast.functions.numeric import EPSILON, sql_double
from starcast.operators.co_ratings import co_ratings, look_up_co_ratings
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import number_rows
from starcast.sources.scratch import materialize

_PAIR_WITH_SIZES = [*BUSINESS_PAIR, "audience_a", "audience_b"]


def shared_audiences(
    ratings: DataFrame, min_overlap: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Return business pairs whose audiences have Jaccard similarity of at least ``min_overlap``."""
    matrix = RatingMatrix.of(ratings)
    members = materialize(_get_audience_members(matrix, min_audience))
    ranked = number_rows(
        members, [BUSINESS], ["activity", USER], "position", matrix.hot
    )
    candidates = _find_candidate_pairs(
        matrix.with_cells(ranked.drop("activity")), min_overlap - EPSILON
    )
    return (
        look_up_co_ratings(members.drop("activity"), candidates, matrix.hot)
        .groupBy(_PAIR_WITH_SIZES)
        .agg(count("*").alias("co_raters"))
        .withColumn(
            "overlap", expr("co_raters / (audience_a + audience_b - co_raters)")
        )
        .where(col("overlap") >= min_overlap)
        .select(*BUSINESS_PAIR, "co_raters", "overlap")
    )


def _get_audience_members(matrix: RatingMatrix, min_audience: int) -> DataFrame:
    """Return the raters of businesses with at least ``min_audience`` of them.

    ``audience`` is the business's rater count and ``activity`` is the user's rating count.
    """
    members = matrix.cells.select(PAIR)
    hot_keys = matrix.hot
    audience_sizes = members.groupBy(BUSINESS).agg(count("*").alias("audience"))
    members = hot_keys.join(
        members, members.groupBy(USER).agg(count("*").alias("activity")), [USER]
    )
    return hot_keys.join(
        members,
        audience_sizes.where(f"audience >= {min_audience}"),
        [BUSINESS],
        "inner",
    )


def _find_candidate_pairs(ranked_matrix: RatingMatrix, min_overlap: float) -> DataFrame:
    """Return pairs that could reach the threshold if all users after their last match were shared."""
    threshold = sql_double(min_overlap)
    prefixes = materialize(
        ranked_matrix.cells.where(f"audience - position + 1 >= {threshold} * audience")
    )
    matches = (
        co_ratings(ranked_matrix.with_cells(prefixes))
        .where(
            f"least(audience_a, audience_b) >= {threshold} * greatest(audience_a, audience_b)"
        )
        .groupBy(_PAIR_WITH_SIZES)
        .agg(
            expr("count(*) AS seen"),
            expr(
                "min(least(audience_a - position_a, audience_b - position_b)) AS after_last"
            ),
        )
    )
    # Any remaining common user must come after the prefix that ends first.
    max_remaining = (
        f"least(after_last, ceil({threshold} * greatest(audience_a, audience_b)) - 1)"
    )
    min_intersection = f"{threshold} / (1 + {threshold}) * (audience_a + audience_b)"
    return matches.where(f"seen + {max_remaining} >= {min_intersection}")
