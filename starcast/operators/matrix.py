"""Sparse user-business rating matrix, prepared for self-joins."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from starcast.columns import BUSINESS, PAIR, USER
from starcast.operators.id_codes import IdEncoder
from starcast.operators.ranking import top_per_group
from starcast.operators.ratings import SIDES, filter_labelled
from starcast.operators.skew import NO_HOT_KEYS, HotKeys
from starcast.session import LONG_HISTORY, run_in_parallel, limit, num_tasks_for_rows
from starcast.sources.scratch import materialize

# Number of co-ratings that one task can aggregate in memory without spilling.
CO_RATINGS_PER_TASK = 2_000_000

# Precomputed sort key for sampling a user's cells after the original ids have been encoded.
SAMPLE_DRAW = "_draw"


def mean_of_totals(key: str) -> Column:
    """Return the ``user_mean`` or ``business_mean`` aggregate over a matrix's ``totals``."""
    return expr(f"sum(total) / sum(n_rows) AS {SIDES[key]}_mean")


def _encode_users(cells: DataFrame, hot: HotKeys) -> DataFrame:
    """Add ``user_code`` and the per-user cell count ``n_rated`` to cells partitioned by user.

    Hot users stay split across partitions, so they get a negative code and an estimated count.
    """
    partition_keys = [col(USER)]
    num_splits = hot.split_count([USER])
    if num_splits is not None:
        partition_keys.append(col("_part"))
        cells = cells.withColumn(
            "_part", pmod(xxhash64(BUSINESS), num_splits)
        ).repartition(*partition_keys)
    user_window = Window.partitionBy(*partition_keys)
    code = F.min("_row").over(user_window)
    n_rated = count("*").over(user_window)
    if num_splits is not None:
        hot_index = array_position(
            lit(list(hot.values(USER))), col(USER).cast("string")
        )
        code = when(num_splits > 1, -hot_index).otherwise(code)
        n_rated = n_rated * num_splits
    return (
        cells.withColumn("_row", monotonically_increasing_id())
        .withColumns({"user_code": when(isnotnull(USER), code), "n_rated": n_rated})
        .drop("_row", "_part")
    )


@dataclass(frozen=True)
class RatingMatrix:
    """One rating per user-business pair, with the size and skew statistics used to plan joins.

    Attributes:
        cells: Matrix entries: ``user_id``, ``business_id`` and any value columns.
        hot: Hot user and business keys.
        has_long_histories: Whether any user has more than ``spark.starcast.longHistory`` cells.
        costly_users: Users with long histories, set only if they account for more than half of all
            co-ratings. Only then is looking up pairs in their histories cheaper than a self-join.
        partitions: Number of partitions to use for the self-join.
        n_users: Number of users.
        totals: Sum and count of the ratings in each cell, with the user's code and cell count. Set
            only if the matrix was built from ratings.
    """

    cells: DataFrame
    hot: HotKeys
    has_long_histories: bool
    costly_users: DataFrame | None
    partitions: int
    n_users: int
    totals: DataFrame | None = None

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingMatrix:
        """Build the matrix in one full scan, keeping the highest rating per user and business."""
        agg_exprs = "max(stars) AS stars", "sum(stars) AS total", "count(*) AS n_rows"
        # Colocate each user's cells so that their id is stored and shuffled roughly once.
        hot = HotKeys.find(ratings, [USER])
        totals = (
            hot.cluster(filter_labelled(ratings), USER)
            .groupBy(PAIR)
            .agg(*map(expr, agg_exprs))
        )
        totals = materialize(_encode_users(totals, hot))
        matrix = cls.of_cells(
            totals.select(*PAIR, "stars"), totals.groupBy("user_code").count()
        )
        return replace(matrix, totals=totals)

    @classmethod
    def of_cells(
        cls, cells: DataFrame, history_lengths: DataFrame | None = None
    ) -> RatingMatrix:
        """Build a matrix from rows already deduplicated by pair. Triggers a job to count them.

        Pass ``history_lengths`` if each user's cell ``count`` is available without shuffling ids.
        """
        spark = cells.sparkSession
        user_counts = cells.groupBy(USER).count()
        is_long_history = f"count > {limit(spark, LONG_HISTORY)}"
        stats_df = (
            user_counts if history_lengths is None else history_lengths
        ).selectExpr(
            f"coalesce(sum(if({is_long_history}, pow(count, 2) / 2, 0)), 0)",
            "coalesce(sum(pow(count, 2) / 2), 0)",
            "count(*)",
        )
        stats, hot = run_in_parallel(spark, stats_df.first, lambda: HotKeys.find(cells))
        long_co_ratings, total_co_ratings, n_users = stats
        return cls(
            cells,
            hot,
            has_long_histories=long_co_ratings > 0,
            costly_users=(
                user_counts.where(is_long_history).select(USER)
                if long_co_ratings > total_co_ratings / 2
                else None
            ),
            partitions=num_tasks_for_rows(spark, total_co_ratings, CO_RATINGS_PER_TASK),
            n_users=n_users,
        )

    def means(self, key: str, *extra_aggs: Column) -> DataFrame:
        """Compute ``user_mean`` or ``business_mean`` per ``key``, including duplicate ratings.

        ``extra_aggs`` are additional aggregates over ``totals``.
        """
        return self.totals.groupBy(key).agg(mean_of_totals(key), *extra_aggs)

    def with_cells(self, cells: DataFrame) -> RatingMatrix:
        """Return a copy with new values or a subset of the cells, neither of which adds skew."""
        return replace(self, cells=cells)

    def with_user_codes(
        self, sample: int | None = None
    ) -> tuple[RatingMatrix, IdEncoder]:
        """Encode the user ids of a matrix built from ratings. Return the matrix and the encoder.

        The result is clustered by business, so joining or grouping by business shuffles each id
        roughly once. Pass ``sample`` if ``sampled`` will later be called with that size.
        """
        users = self.totals.groupBy(col("user_code").alias("code")).agg(
            F.max(USER).alias("id")
        )
        encoder = IdEncoder(users.select("id", "code"), self.n_users)
        df = self.totals
        if sample:
            needs_sampling = expr(f"n_rated > {sample} OR user_code < 0")
            df = df.withColumn(SAMPLE_DRAW, when(needs_sampling, xxhash64(*PAIR)))
        df = df.withColumn(USER, col("user_code")).drop("user_code")
        totals = materialize(
            self.hot.gather(df, BUSINESS).sortWithinPartitions(BUSINESS)
        )
        encoded_matrix = replace(
            self,
            cells=totals.drop("total", "n_rows", "n_rated"),
            hot=encoder.hot_codes(self.hot, USER),
            costly_users=self.costly_users
            and encoder.encode(self.costly_users, USER, NO_HOT_KEYS),
            totals=totals.withColumn("user_code", col(USER)),
        )
        return encoded_matrix, encoder

    def with_business_codes(self) -> tuple[RatingMatrix, IdEncoder]:
        """Encode business ids with order-preserving codes. Return the matrix and the encoder."""
        encoder = IdEncoder.in_order(self.cells, BUSINESS)
        cells = encoder.encode(self.cells, BUSINESS, self.hot)
        hot = encoder.hot_codes(self.hot, BUSINESS)
        return replace(self, cells=cells, hot=hot, totals=None), encoder

    def sampled(self, max_per_user: int) -> RatingMatrix:
        """Sample each user's cells deterministically, based only on the ids."""
        sort_key = SAMPLE_DRAW if SAMPLE_DRAW in self.cells.columns else xxhash64(*PAIR)
        sample_df = top_per_group(
            self.cells, [USER], [sort_key, BUSINESS], max_per_user
        )
        sampled_matrix = self.with_cells(sample_df.drop("place", SAMPLE_DRAW))
        allows_long_histories = max_per_user > limit(
            self.cells.sparkSession, LONG_HISTORY
        )
        return sampled_matrix if allows_long_histories else sampled_matrix._all_short()

    def split_off_costly(self) -> tuple[RatingMatrix, RatingMatrix | None]:
        """Split into matrices for regular users and ``costly_users`` (None if there are none)."""
        if self.costly_users is None:
            return self, None
        costly_users = materialize(self.costly_users)
        regular_cells = self.hot.join(self.cells, costly_users, [USER], "left_anti")
        costly_cells = self.hot.join(self.cells, costly_users, [USER], "left_semi")
        return self.with_cells(regular_cells)._all_short(), self.with_cells(
            materialize(costly_cells)
        )

    def _all_short(self) -> RatingMatrix:
        return replace(self, has_long_histories=False, costly_users=None)
