"""Distance joins for finding businesses near the ones a user has rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starcast.columns import BUSINESS, PAIR, USER
from starcast.functions.numeric import sql_double
from starcast.operators.ratings import filter_labelled
from starcast.operators.skew import HotKeys, grid_join
from starcast.sources.scratch import materialize

EARTH_RADIUS_KM = 6371

# Coordinates as a 3D unit vector. A 3D grid needs no special cases at the poles or the date line.
_UNIT_VECTOR_EXPRS = (
    "cos(radians(latitude)) * cos(radians(longitude))",
    "cos(radians(latitude)) * sin(radians(longitude))",
    "sin(radians(latitude))",
)

_HAVERSINE_KM_SQL = f"""
    2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(
        pow(sin(radians(latitude - near_latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(near_latitude))
          * pow(sin(radians(longitude - near_longitude) / 2), 2)
    )))
"""


def join_within_distance(
    origins: DataFrame, candidates: DataFrame, max_km: float
) -> DataFrame:
    """Join each business in ``origins`` to the ``candidates`` within ``max_km``, as ``near_id``.

    ``distance_km`` is rounded to six decimals. Businesses without valid coordinates are dropped.
    Points are bucketed into a 3D grid with cells twice as wide as ``max_km``, so a search radius
    overlaps at most eight cells, and distances are only computed for points in those cells.
    """
    # Scale coordinates to grid cell units, with a small margin for rounding error.
    scale = sql_double(EARTH_RADIUS_KM / (2 * (max_km + 1e-3)))
    has_valid_coords = "abs(latitude) <= 90 AND abs(longitude) <= 180"
    cell_sql = ", ".join(f"floor({scale} * {axis})" for axis in _UNIT_VECTOR_EXPRS)
    search_cell_sql = ", ".join(
        f"floor({scale} * {axis} - 0.5D) + getbit(corner, {i})"
        for i, axis in enumerate(_UNIT_VECTOR_EXPRS)
    )
    left = origins.where(has_valid_coords).selectExpr(
        BUSINESS, "latitude", "longitude", f"xxhash64({cell_sql}) AS cube"
    )
    right = candidates.where(has_valid_coords).withColumn(
        "corner", expr("explode(sequence(0, 7))")
    )
    right = right.selectExpr(
        BUSINESS, "latitude", "longitude", f"xxhash64({search_cell_sql})"
    )
    right = right.toDF("near_id", "near_latitude", "near_longitude", "cube")
    left = materialize(left)
    right = materialize(right)
    return (
        grid_join(
            left,
            HotKeys.find(left, ["cube"]),
            right,
            HotKeys.find(right, ["cube"]),
            "cube",
        )
        .selectExpr(
            BUSINESS, "near_id", f"rint({_HAVERSINE_KM_SQL} * 1e6) / 1e6 AS distance_km"
        )
        .where(col("distance_km") <= max_km)
    )


def new_businesses_nearby(
    ratings: DataFrame, businesses: DataFrame, max_km: float
) -> DataFrame:
    """Return the open, unrated businesses near any that each user rated, with minimum distance."""
    rated_pairs = filter_labelled(ratings).select(PAIR)
    with_counts = businesses.join(
        rated_pairs.groupBy(BUSINESS).count(), BUSINESS, "left"
    )
    with_counts = materialize(
        with_counts.select(BUSINESS, "latitude", "longitude", "is_open", "count")
    )
    unrated = with_counts.where("count IS NULL AND is_open = 1")
    nearby = materialize(
        join_within_distance(with_counts.where("count > 0"), unrated, max_km)
    )
    hot_keys = HotKeys.from_counts(with_counts, BUSINESS, "count")
    return (
        grid_join(
            rated_pairs, hot_keys, nearby, HotKeys.find(nearby, [BUSINESS]), BUSINESS
        )
        .groupBy(USER, col("near_id").alias(BUSINESS))
        .agg(F.min("distance_km").alias("distance_km"))
    )
