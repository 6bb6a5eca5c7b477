"""Shuffle user histories to the businesses they rated, instead of shuffling individual pairs.

A *stripe* (Lin and Dyer, 2010) is a row with one ``business_a`` and parallel arrays over several
``business_b``. It costs a few bytes per pair to shuffle. Once stripes are exploded, all rows of a
pair are colocated, so grouping or joining on ``PARTITIONED_PAIR_KEY`` needs no further shuffle.

Rows that have a ``CLUSTER_ID`` are partitioned by it. The stripes of one history and one cluster
are packed into a single *block*, so the history is shuffled once per cluster, not per business.

A hot business is too large for one task, so its pairs are salted by partner (``business_b``).
Stripes with ``PARTNER_CLUSTERS`` route such a pair to the partner's cluster instead. That task
already receives the reversed co-ratings, so they are *mirrored* there rather than shuffled singly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starcast.columns import BUSINESS, PAIR, USER
from starcast.operators.homes import CLUSTER_ID, NO_CLUSTER
from starcast.operators.id_codes import IdEncoder
from starcast.operators.matrix import RatingMatrix
from starcast.operators.skew import HotKeys
from starcast.session import LONG_HISTORY, limit

TASK_ID = "_task"

PARTNER_CLUSTERS = "home_b"

# business_b comes first because it decides most comparisons when a task's rows are sorted.
PARTITIONED_PAIR_KEY = ["business_b", "business_a", TASK_ID]

# Partial and final aggregation share a task's memory here, so tasks get half the usual pairs.
_TASKS_PER_PARTITION = 2

_OWN_RATING_COLUMNS = ["own_ids", "own_stars"]


def histories(matrix: RatingMatrix, order: str = CLUSTER_ID) -> DataFrame:
    """Collect each user's ratings into one array per column, sorted by ``order``.

    Long histories are split across several rows. If the matrix has no ``CLUSTER_ID`` column, each
    business is treated as its own cluster.
    """
    ratings, group_keys = matrix.cells.dropna(subset=PAIR), [col(USER)]
    ratings = matrix.hot.cluster(ratings, USER)
    if CLUSTER_ID not in ratings.columns:
        ratings = ratings.withColumn(CLUSTER_ID, pmod(F.hash(BUSINESS), 2**31 - 1))
    columns = [order, *(name for name in ratings.columns if name not in (USER, order))]
    if matrix.has_long_histories:
        n_ratings = count("*")
        max_length = limit(ratings.sparkSession, LONG_HISTORY)
        if matrix.hot.values(USER):
            heavy_users = (
                ratings.groupBy(USER)
                .agg(n_ratings.alias("_n"))
                .where(f"_n > {max_length}")
            )
            ratings = matrix.hot.join(ratings, heavy_users, [USER]).fillna(1, ["_n"])
        else:
            ratings = ratings.withColumn("_n", n_ratings.over(Window.partitionBy(USER)))
        group_keys.append(pmod(xxhash64(BUSINESS), ceil(col("_n") / max_length)))
    entries = sort_array(collect_list(struct(*columns))).alias("entries")
    grouped = ratings.groupBy(*group_keys).agg(entries)
    return grouped.select(USER, *(col("entries")[name].alias(name) for name in columns))


def build_stripe_blocks(
    user_histories: DataFrame, matrix: RatingMatrix, both_ways: bool = False
) -> DataFrame:
    """Build one block per cluster in each history, with that cluster's ratings and their partners.

    The partners are the user's ratings in that cluster and all later ones. The first ``_n_mutual``
    are in the same cluster. With ``both_ways``, the partners are all of the user's ratings and
    include their cluster IDs, and the histories need not be sorted by cluster.
    """
    own_ratings = user_histories.select(USER, CLUSTER_ID, BUSINESS, "stars").toDF(
        USER, "own_homes", *_OWN_RATING_COLUMNS
    )
    partner_cols = ["homes", "business_b", "stars_b"]
    if matrix.has_long_histories:
        tiles = own_ratings.join(own_ratings.toDF(USER, *partner_cols), USER)
        tiles = tiles.repartition(matrix.partitions, USER, "own_ids", "business_b")
    else:
        tiles = own_ratings.withColumns(
            dict(zip(partner_cols, map(col, own_ratings.columns[1:])))
        )
    n_mutual = f"size(homes) - size(array_remove(homes, {CLUSTER_ID}))"
    if both_ways:
        start_pos, n_mutual = "1", "0"
    elif matrix.has_long_histories:
        start_pos = f"size(filter(homes, other -> other < {CLUSTER_ID})) + 1"
    else:
        start_pos = f"int(array_position(homes, {CLUSTER_ID}))"
    blocks = tiles.withColumn(
        CLUSTER_ID, explode(array_remove(array_distinct("own_homes"), NO_CLUSTER))
    )
    if not matrix.has_long_histories:
        blocks = blocks.where(f"{start_pos} < size(own_ids)")
    return blocks.selectExpr(
        CLUSTER_ID,
        f"{n_mutual} AS _n_mutual",
        *(
            f"filter({c}, (entry, i) -> own_homes[i] = {CLUSTER_ID}) AS {c}"
            for c in _OWN_RATING_COLUMNS
        ),
        *(f"slice({c}, {start_pos}, size({c})) AS {c}" for c in partner_cols[1:]),
        *([f"homes AS {PARTNER_CLUSTERS}"] if both_ways else []),
    )


def _is_hot(business: Column, hot_keys: HotKeys) -> Column:
    return business.cast("string").isin(*hot_keys.values(BUSINESS))


def _salt_bucket_count(hot_keys: HotKeys, column: str = "business_a") -> Column:
    n_buckets = hot_keys.renamed(BUSINESS, column).split_count([column])
    return lit(1) if n_buckets is None else n_buckets


def task_count(partitions: int) -> int:
    """Return the number of tasks to use for the given number of partitions."""
    return _TASKS_PER_PARTITION * partitions


def task_id_for(key: Column, partitions: int) -> Column:
    """Map a hash or cluster ID to a ``TASK_ID``."""
    return pmod(key, task_count(partitions)).cast("int")


def repartition_by_task(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition by ``TASK_ID``, so later operations whose keys include it need no shuffle."""
    return df.repartitionById(task_count(partitions), TASK_ID)


def _repartition_with_salt(
    df: DataFrame, partner: Column, partitions: int
) -> DataFrame:
    key = xxhash64("business_a", pmod(xxhash64(partner), col("_splits")))
    if CLUSTER_ID in df.columns:
        key = when(col("_splits") > 1, key).otherwise(col(CLUSTER_ID))
    return repartition_by_task(
        df.withColumn(TASK_ID, task_id_for(key, partitions)).drop("_splits"), partitions
    )


def partition_pairs(pairs: DataFrame, hot_keys: HotKeys, partitions: int) -> DataFrame:
    """Repartition pairs to the task of their ``business_a``, salting hot keys by ``business_b``."""
    return _repartition_with_salt(
        pairs.withColumn("_splits", _salt_bucket_count(hot_keys)),
        col("business_b"),
        partitions,
    )


def colocate_by_user_and_business(
    partitioned_df: DataFrame, hot_keys: HotKeys, partitions: int
) -> DataFrame:
    """Assign the same ``TASK_ID`` to all rows of a (user, business), even for a hot business."""
    task_id = when(
        _salt_bucket_count(hot_keys, BUSINESS) > 1,
        task_id_for(xxhash64(*PAIR), partitions),
    )
    return partitioned_df.withColumn(TASK_ID, task_id.otherwise(col(TASK_ID)))


def decode_in_tasks(
    df: DataFrame, column: str, encoder: IdEncoder, partitions: int
) -> DataFrame:
    """Repartition by ``TASK_ID``, then decode a column, so each ID is shuffled once per task.

    The input is read twice, so materialize it first if it is expensive to compute.
    """
    task_codes = df.select(column, TASK_ID).distinct()
    lookup = repartition_by_task(
        task_codes.join(encoder.table.toDF("_name", column), column), partitions
    )
    joined = repartition_by_task(df, partitions).join(
        lookup.hint("shuffle_hash"), [column, TASK_ID]
    )
    return joined.withColumn(column, col("_name")).select(df.columns)


def collect_stripes(partitioned_pairs: DataFrame, value_col: str) -> DataFrame:
    """Collect partitioned pairs and values into a stripe per business and task, with no shuffle."""
    group_keys = [
        name
        for name in partitioned_pairs.columns
        if name not in (value_col, "business_b")
    ]
    entries = sort_array(collect_list(struct(value_col, "business_b"))).alias("entries")
    stripes = partitioned_pairs.groupBy(group_keys).agg(entries)
    return stripes.select(
        *group_keys, "entries.business_b", f"entries.{value_col}"
    ).drop(TASK_ID)


def _split_hot_stripes(
    stripes: DataFrame, array_cols: list[str], hot_keys: HotKeys
) -> DataFrame:
    """Split a hot business's stripes into one per partner, with its 1-based index in ``_from``."""
    return (
        stripes.where("size(business_b) > 0")
        .withColumn("_splits", _salt_bucket_count(hot_keys))
        .withColumn("_step", expr("if(_splits > 1, 1, size(business_b))"))
        .withColumn("_from", expr("explode(sequence(1, size(business_b), _step))"))
        .withColumns(
            {name: expr(f"slice({name}, _from, _step)") for name in array_cols}
        )
        .drop("_step")
    )


def _is_routed_to_partner(hot_keys: HotKeys) -> Column:
    """Check for a hot business's split stripe whose partner has a cluster and is not itself hot."""
    has_cluster = get(PARTNER_CLUSTERS, 0) != NO_CLUSTER
    return (col("_splits") > 1) & has_cluster & ~_is_hot(get("business_b", 0), hot_keys)


def _add_mirrored_blocks(blocks: DataFrame) -> DataFrame:
    """Add a ``_mirrored`` copy of each block of non-hot businesses, with its two sides swapped."""
    column_pairs = [("own_ids", "business_b"), ("own_stars", "stars_b")]
    swapped = {
        name: expr(f"if(_mirrored, {other}, {name})")
        for names in column_pairs
        for name, other in (names, reversed(names))
    }
    mirror_flags = expr(
        "explode(if(business_a IS NULL, array(false, true), array(false)))"
    )
    return blocks.withColumn("_mirrored", mirror_flags).withColumns(swapped)


def explode_stripes(
    stripes: DataFrame, hot_keys: HotKeys, partitions: int
) -> DataFrame:
    """Shuffle stripes like ``partition_pairs``, then explode them to pairs, dropping self-pairs."""
    array_cols = [name for name, dtype in stripes.dtypes if dtype.startswith("array")]
    scalar_cols = [name for name in stripes.columns if name not in array_cols]
    split_stripes = _split_hot_stripes(stripes, array_cols, hot_keys).drop("_from")
    if PARTNER_CLUSTERS in array_cols:
        array_cols.remove(PARTNER_CLUSTERS)
        is_rerouted = _is_routed_to_partner(hot_keys)
        overrides = {CLUSTER_ID: get(PARTNER_CLUSTERS, 0), "_splits": 1}
        routing_cols = {
            name: when(is_rerouted, value).otherwise(col(name))
            for name, value in overrides.items()
        }
        split_stripes = split_stripes.withColumns(routing_cols).drop(PARTNER_CLUSTERS)
    return (
        _repartition_with_salt(split_stripes, get("business_b", 0), partitions)
        .select("*", posexplode("business_b").alias("_at", "_partner"))
        .selectExpr(
            *scalar_cols, TASK_ID, *(f"{name}[_at] AS {name}" for name in array_cols)
        )
        .where("business_a != business_b")
    )


def explode_blocks(blocks: DataFrame, hot_keys: HotKeys, partitions: int) -> DataFrame:
    """Explode ``build_stripe_blocks`` output into one row per co-rating, colocated by pair."""
    # Each hot business gets its own block with business_a set. The rest share one where it is null.
    hot_ids = F.filter("own_ids", lambda business: _is_hot(business, hot_keys))
    block_keys = F.slice(array_append(hot_ids, None), 1, size("own_ids"))
    slice_template = "if(business_a IS NULL, {0}, slice({0}, int(array_position(own_ids, business_a)), 1))"
    keyed_blocks = blocks.withColumn("business_a", explode(block_keys))
    keyed_blocks = keyed_blocks.withColumns(
        {name: expr(slice_template.format(name)) for name in _OWN_RATING_COLUMNS}
    )
    should_mirror = PARTNER_CLUSTERS in blocks.columns and bool(
        hot_keys.values(BUSINESS)
    )
    if should_mirror:
        split_blocks = _split_hot_stripes(
            keyed_blocks, ["business_b", "stars_b", PARTNER_CLUSTERS], hot_keys
        )
        split_blocks = split_blocks.where(~_is_routed_to_partner(hot_keys))
    else:
        split_blocks = _split_hot_stripes(
            keyed_blocks, ["business_b", "stars_b"], hot_keys
        )
    split_blocks = split_blocks.withColumn(
        "_n_mutual", expr("greatest(_n_mutual - _from + 1, 0)")
    )
    shuffled = _repartition_with_salt(
        split_blocks.drop("_from", PARTNER_CLUSTERS), get("business_b", 0), partitions
    )
    shuffled = (
        _add_mirrored_blocks(shuffled)
        if should_mirror
        else shuffled.withColumn("_mirrored", lit(False))
    )
    return (
        shuffled.select("*", posexplode("own_ids").alias("_own_at", "_own"))
        .where(
            isnotnull("business_a")
            | (_is_hot(col("_own"), hot_keys) == col("_mirrored"))
        )
        .select("*", posexplode("business_b").alias("_at", "_partner"))
        .where(~(col("_mirrored") & _is_hot(col("_partner"), hot_keys)))
        .where("if(_at < _n_mutual, _own < _partner, _own != _partner)")
        .selectExpr(
            CLUSTER_ID,
            TASK_ID,
            "_own AS business_a",
            "own_stars[_own_at] AS stars_a",
            "_partner AS business_b",
            "stars_b[_at] AS stars_b",
        )
    )
