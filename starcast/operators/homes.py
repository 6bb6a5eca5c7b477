"""Cluster businesses that share raters, so each user's history is shuffled to only a few tasks.

Most co-ratings come from a few long histories, and users mostly rate within one area, so a
business's cluster (the ``home`` column) is derived from its most active raters. Clusters only
affect partitioning: any assignment gives the same results, and in the worst case a history is
shuffled once per business it contains.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    mode,
    pmod,
    when,
    xxhash64,
)

from starcast.columns import BUSINESS, PAIR, USER
from starcast.operators.id_codes import IdEncoder, PairEncoder
from starcast.operators.matrix import CO_RATINGS_PER_TASK, RatingMatrix, mean_of_totals
from starcast.session import LONG_HISTORY, limit, get_shuffle_partitions
from starcast.sources.scratch import materialize

CLUSTER_ID = "home"

# Sentinel cluster id for businesses whose similarities are not needed.
NO_CLUSTER = -1

_N_CLUSTERS = 1 << 20

# Clusters are hash-partitioned, so balancing the load requires several clusters per task.
_CO_RATINGS_PER_HOME = CO_RATINGS_PER_TASK // 4

# Shorter histories say little about locality and are cheaper to replicate than to include in voting.
_MIN_VOTING_HISTORY = 20

# Sort key that orders users by history length, breaking ties with a hash of the user id.
_RATER_PRIORITY_SQL = "shiftleft(n_rated, 31) + pmod(xxhash64(user_id), 2147483648)"


def _aggregate_business_stats(matrix: RatingMatrix) -> DataFrame:
    return matrix.totals.groupBy(BUSINESS).agg(
        mean_of_totals(BUSINESS),
        expr(f"max({_RATER_PRIORITY_SQL}) AS rater"),
        expr("max(n_rated) AS n_rated"),
        expr("sum(n_rated) AS co_ratings"),
    )


def _group(businesses: DataFrame) -> list[Column | str]:
    """Return the grouping keys: the anchor ``rater`` and a salt that splits long histories."""
    n_buckets = ceil(col("n_rated") / limit(businesses.sparkSession, LONG_HISTORY))
    return ["rater", pmod(xxhash64(BUSINESS), n_buckets)]


def compute_means_and_clusters(matrix: RatingMatrix) -> DataFrame:
    """Compute each business's ``business_mean`` and cluster id for a matrix built from ratings.

    Businesses that share an anchor rater are split into several clusters if the group has too many
    businesses or co-ratings.
    """
    businesses = _aggregate_business_stats(matrix)
    group_keys = _group(businesses)
    n_clusters = ceil(
        F.sum("co_ratings").over(Window.partitionBy(*group_keys)) / _CO_RATINGS_PER_HOME
    )
    cluster_hash = pmod(
        F.hash(*group_keys, pmod(F.hash(BUSINESS), n_clusters)), _N_CLUSTERS
    )
    # When each pair is needed only once, a cluster receives only the suffix of a history starting
    # at its own entries. So sort large clusters first, and put businesses that would receive very
    # many histories last.
    sort_rank = when(col("co_ratings") > _CO_RATINGS_PER_HOME, 256).otherwise(
        expr("255 - int(4 * log2(n_rated))")
    )
    return businesses.select(
        BUSINESS,
        "business_mean",
        (sort_rank * _N_CLUSTERS + cluster_hash).alias(CLUSTER_ID),
    )


def _elect_anchor_raters(matrix: RatingMatrix) -> DataFrame:
    """Map each business id hash (``_hash``) to the hash of its anchor rater (``elected``).

    This is one round of label propagation. Each business is labelled with its most active eligible
    rater, each rater takes the most common label in their history, and each business then takes
    the most common label among its raters. Long histories and hot businesses are excluded to avoid
    skew.
    """
    max_history = limit(matrix.totals.sparkSession, LONG_HISTORY)
    eligible_df = matrix.totals.where(
        col("n_rated").between(_MIN_VOTING_HISTORY, max_history)
    )
    if (num_splits := matrix.hot.split_count([BUSINESS])) is not None:
        eligible_df = eligible_df.where(num_splits == 1)
    most_common = mode("proposal", deterministic=True)
    return (
        eligible_df.select(
            F.hash(BUSINESS).alias("_hash"), expr(_RATER_PRIORITY_SQL).alias("voter")
        )
        .withColumn(
            "proposal", F.hash(F.max("voter").over(Window.partitionBy("_hash")))
        )
        .select(
            "_hash", most_common.over(Window.partitionBy("voter")).alias("proposal")
        )
        .repartition("_hash")
        .groupBy("_hash")
        .agg(most_common.alias("elected"))
    )


def _compute_load_shares(businesses: DataFrame) -> DataFrame:
    """Compute each ``_group``'s split count, load share and the cumulative share preceding it.

    These are returned as ``_n_parts``, ``_share`` and ``_before``. The prefix sum is computed
    within slices, so only the per-slice totals go through a single task.
    """

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("_load").over(window) - col("_load")

    load_sum = F.sum("_load").alias("_load")
    n_slices = get_shuffle_partitions(businesses.sparkSession)
    groups = (
        businesses.groupBy("_group")
        .agg(load_sum)
        .withColumn("_slice", pmod("_group", n_slices))
    )
    slices = groups.groupBy("_slice").agg(load_sum)
    slice_offsets = slices.select(
        "_slice",
        exclusive_prefix_sum(Window.orderBy("_slice")).alias("_start"),
        F.sum("_load").over(Window.partitionBy()).alias("_all"),
    )
    group_offset = col("_start") + exclusive_prefix_sum(
        Window.partitionBy("_slice").orderBy("_group")
    )
    return groups.join(slice_offsets, "_slice").select(
        "_group",
        ceil(col("_load") / _CO_RATINGS_PER_HOME).alias("_n_parts"),
        expr("_load / _all AS _share"),
        (group_offset / col("_all")).alias("_before"),
    )


def compute_means_and_voted_clusters(matrix: RatingMatrix, n_homes: int) -> DataFrame:
    """Like ``compute_means_and_clusters``, but each history spans fewer clusters.

    Grouping by a single rater fragments an area into many groups. Voting merges them at the cost
    of a few small shuffles, which pays off when each cluster receives full histories. The merged
    groups are too large to balance by hashing, so they are range-partitioned by cumulative load
    into ``n_homes`` clusters with roughly equal co-rating counts.
    """
    stats_df = _aggregate_business_stats(matrix).withColumn("_hash", F.hash(BUSINESS))
    is_short_history = col("n_rated") <= limit(stats_df.sparkSession, LONG_HISTORY)
    anchor_rater = coalesce(when(is_short_history, col("elected")), F.hash("rater"))
    anchored_df = stats_df.join(
        _elect_anchor_raters(matrix), "_hash", "left"
    ).withColumn("rater", anchor_rater)
    group_id = F.hash(*_group(anchored_df)).alias("_group")
    # Cap each business's load at one split, since a hot business is aggregated in other tasks.
    load = least("co_ratings", lit(_CO_RATINGS_PER_HOME)).alias("_load")
    businesses = materialize(
        anchored_df.select(BUSINESS, "business_mean", group_id, load)
    )
    position = expr("_before + _share * pmod(hash(business_id), _n_parts) / _n_parts")
    cluster_id = floor(position * n_homes).cast("int").alias(CLUSTER_ID)
    return businesses.join(_compute_load_shares(businesses), "_group").select(
        BUSINESS, "business_mean", cluster_id
    )


def encode_with_clusters(ratings: DataFrame) -> tuple[RatingMatrix, PairEncoder]:
    """Return a rating matrix with encoded ids and a cluster id per cell, along with its encoder."""
    matrix, user_encoder = RatingMatrix.of(ratings).with_user_codes()
    clusters = materialize(compute_means_and_clusters(matrix).drop("business_mean"))
    business_encoder = IdEncoder.in_order(clusters, BUSINESS)
    lookup_df = clusters.join(business_encoder.table.toDF(BUSINESS, "code"), BUSINESS)
    joined_df = matrix.hot.join(matrix.totals.drop("user_code"), lookup_df, [BUSINESS])
    totals = materialize(joined_df.withColumn(BUSINESS, col("code")).drop("code"))
    encoded_matrix = replace(
        matrix,
        cells=totals.select(*PAIR, "stars", CLUSTER_ID),
        hot=business_encoder.hot_codes(matrix.hot, BUSINESS),
        totals=totals.withColumn("user_code", col(USER)),
    )
    return encoded_matrix, PairEncoder(user_encoder, business_encoder)
