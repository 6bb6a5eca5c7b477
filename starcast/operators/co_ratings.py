"""Find the users who rated both businesses in a pair.

Each function returns one row per user and business pair: ``user_id``, ``business_a``,
``business_b`` and every other cell column ``x`` as ``x_a`` and ``x_b``. They differ in how they
handle long rating histories. ``co_ratings`` generates all pairs, which is quadratic in the history
length, and distributes them across tasks. The other two only look up candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starcast.columns import BUSINESS, BUSINESS_PAIR, PAIR, USER
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import top_per_group
from starcast.operators.skew import HotKeys, grid_join
from starcast.session import LONG_HISTORY, limit
from starcast.sources.scratch import materialize

_TILE_KEY = ["_tile_row", "_tile_column"]


def co_ratings(matrix: RatingMatrix, focus: str | None = None) -> DataFrame:
    """Self-join the rating matrix on the user.

    ``focus`` names a boolean column of the cells. If given, a pair is generated only when that
    column is true for at least one of the user's two cells.
    """
    value_cols = [name for name in matrix.cells.columns if name not in (*PAIR, focus)]
    left = matrix.cells
    right = matrix.cells
    join_keys = [USER]
    if matrix.has_long_histories:
        (left, right), join_keys = _split_into_tiles(matrix, focus), [USER, *_TILE_KEY]
    if focus:
        left = left.where(focus).drop(focus)

    # The join output is far larger than its input, so Spark must not coalesce small partitions.
    left = _add_side_suffix(
        left.repartition(matrix.partitions, *join_keys), value_cols, "a"
    )
    right = _add_side_suffix(
        right.repartition(matrix.partitions, *join_keys), value_cols, "b"
    )
    joined = left.join(right.hint("merge"), join_keys)
    if focus:
        return _canonicalize_pairs(
            joined.where(f"business_a < business_b OR NOT {focus}"), value_cols
        )
    return joined.where("business_a < business_b").drop(*_TILE_KEY)


def _split_into_tiles(
    matrix: RatingMatrix, focus: str | None
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of the self-join, splitting each long history's pairs into a grid of tiles.

    Each left cell is hashed to one grid row and replicated to every column, and vice versa for
    right cells, so any two cells join in exactly one tile. Short histories use a single tile.
    """
    tile_size = limit(matrix.cells.sparkSession, LONG_HISTORY)
    grid_sizes = matrix.cells.groupBy(USER).agg(
        expr(f"greatest(ceil(count_if({focus or 'true'}) / {tile_size}), 1) AS _rows"),
        expr(f"ceil(count(*) / {tile_size}) AS _columns"),
    )
    cells_with_grid = matrix.hot.join(
        matrix.cells, grid_sizes.where("_columns > 1"), [USER]
    )
    cells_with_grid = cells_with_grid.fillna(1, ["_rows", "_columns"])

    def hash_salt(count_col: str) -> Column:
        return pmod(xxhash64(BUSINESS), col(count_col))

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def add_tile_key(row: Column, column: Column) -> DataFrame:
        return cells_with_grid.select(
            *matrix.cells.columns, row.alias(_TILE_KEY[0]), column.alias(_TILE_KEY[1])
        )

    left = add_tile_key(hash_salt("_rows"), explode_salts("_columns"))
    right = add_tile_key(explode_salts("_rows"), hash_salt("_columns"))
    return left, right


def co_ratings_of_shared_pairs(matrix: RatingMatrix, min_co_raters: int) -> DataFrame:
    """Return all co-ratings of pairs with at least ``min_co_raters`` common raters.

    Some pairs below the threshold may also be included. A qualifying pair still has a common rater
    after each business excludes its ``min_co_raters - 1`` most active raters. The longest histories
    can therefore be skipped during candidate generation and used only for lookups.
    """
    short_histories, long_histories = matrix.split_off_costly()
    short_co_ratings = co_ratings(short_histories)
    if long_histories is None:
        return short_co_ratings
    history_lengths = long_histories.hot.join(
        long_histories.cells.select(PAIR),
        long_histories.cells.groupBy(USER).count(),
        [USER],
    )
    top_raters = top_per_group(
        history_lengths, [BUSINESS], [desc("count"), USER], min_co_raters - 1
    )
    pruned_matrix = long_histories.with_cells(
        materialize(long_histories.cells.join(top_raters, PAIR, "left_anti"))
    )
    candidates = short_co_ratings.select(BUSINESS_PAIR).union(
        co_ratings(pruned_matrix).select(BUSINESS_PAIR)
    )
    return short_co_ratings.unionByName(
        look_up_co_ratings(
            long_histories.cells, candidates.distinct(), long_histories.hot
        )
    )


def look_up_co_ratings(
    cells: DataFrame, pairs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the common raters of each business pair in ``pairs``, which must be distinct.

    Each pair is expanded to the raters of the business with fewer ratings, then joined to the other
    business's ratings. A popular business is therefore expanded only when paired with an even more
    popular one.
    """
    value_cols = [name for name in cells.columns if name not in PAIR]
    pairs = materialize(pairs.select(BUSINESS_PAIR))
    pair_hot_keys = HotKeys.find(pairs, columns=BUSINESS_PAIR)
    rater_counts = cells.groupBy(BUSINESS).count()
    for side in "ab":
        key = f"business_{side}"
        pairs = pair_hot_keys.join(
            pairs, rater_counts.toDF(key, f"raters_{side}"), [key], "inner"
        )
    ordered_pairs = pairs.selectExpr(
        "if(raters_a <= raters_b, business_a, business_b) AS business_a",
        "if(raters_a <= raters_b, business_b, business_a) AS business_b",
    )
    ordered_pairs = materialize(ordered_pairs)
    ordered_hot_keys = HotKeys.find(ordered_pairs, columns=["business_a"])
    hot_keys |= hot_keys.renamed(BUSINESS, *BUSINESS_PAIR)
    probes = grid_join(
        _add_side_suffix(cells, value_cols, "a"),
        hot_keys,
        ordered_pairs,
        ordered_hot_keys,
        "business_a",
    )
    matches = hot_keys.join(
        probes, _add_side_suffix(cells, value_cols, "b"), [USER, "business_b"], "inner"
    )
    return _canonicalize_pairs(matches, value_cols)


def _add_side_suffix(cells: DataFrame, value_cols: list[str], side: str) -> DataFrame:
    renames = {
        BUSINESS: f"business_{side}",
        **{name: f"{name}_{side}" for name in value_cols},
    }
    return cells.withColumnsRenamed(renames)


def _canonicalize_pairs(pairs: DataFrame, value_cols: list[str]) -> DataFrame:
    return pairs.selectExpr(
        USER,
        *(
            f"if(business_a < business_b, {name}_{side}, {name}_{other}) AS {name}_{side}"
            for side, other in ("ab", "ba")
            for name in ("business", *value_cols)
        ),
    )
