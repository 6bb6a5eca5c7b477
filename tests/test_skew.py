"""Test that hot keys are detected and split across partitions without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from starcast.operators.co_ratings import (
    co_ratings,
    co_ratings_of_shared_pairs,
    look_up_co_ratings,
)
from starcast.operators.collaborative import neighbour_candidates
from starcast.operators.matrix import RatingMatrix
from starcast.operators.pair_keys import join_on_pair_key, pair_key
from starcast.operators.ranking import number_rows, preview, top_per_group
from starcast.operators.skew import HotKeys
from starcast.session import BROADCAST_ROWS, HOT_KEY_ROWS
from tests.awkward_tables import random_ratings
from tests.support import (
    make_df,
    get_physical_plan,
    count_shuffled_rows,
    settings,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sampling_detects_only_hot_keys(skewed_spark):
    df = skewed_spark.range(30_000).selectExpr(
        "id AS user_id", "if(id % 3 = 0, -1, id) AS business_id"
    )
    with settings(skewed_spark, {HOT_KEY_ROWS: "2000"}):
        hot_keys = HotKeys.find(df)
    assert list(hot_keys.splits) == ["business_id"]
    assert hot_keys.values("business_id") == {"-1": pytest.approx(5, abs=1)}


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    df = spark.range(2_000_000).selectExpr("'u' AS user_id", "'b' AS business_id")
    df.write.parquet(f"{tmp_path}/rows")
    assert list(
        HotKeys.find(spark.read.parquet(f"{tmp_path}/rows")).values("business_id")
    ) == ["b"]


def test_hot_user_pairs_are_split_without_replication(skewed_spark):
    pairs_df = make_df(skewed_spark, [("u", f"p{i}", None) for i in range(5000)])
    ratings_df = make_df(skewed_spark, [("u", f"b{i}", 3.0) for i in range(4)])
    with settings(skewed_spark, NO_COALESCE_CONF):
        result_df = neighbour_candidates(
            pairs_df, HotKeys.find(pairs_df), ratings_df, HotKeys.find(ratings_df)
        )
        assert result_df.count() == 20_000 and largest_task_share(result_df) < 0.6
        assert count_shuffled_rows(result_df) < 2.1 * 5000


def test_hot_business_lookups_are_split_without_replication(skewed_spark):
    ratings_df = make_df(skewed_spark, [("bot", f"b{i}", 3.0) for i in range(5000)])
    lookup_pairs = [("b0", f"b{i}") for i in range(1, 5000)]
    pairs_df = make_df(
        skewed_spark, lookup_pairs, "business_a string, business_b string"
    )
    with settings(skewed_spark, NO_COALESCE_CONF):
        result_df = look_up_co_ratings(ratings_df, pairs_df, HotKeys.find(ratings_df))
        assert result_df.count() == 4999 and largest_task_share(result_df) < 0.6
        assert count_shuffled_rows(result_df) < 4.1 * 5000


def test_hot_pair_join_shuffles_no_extra_rows(skewed_spark):
    rows = [("a", "b")] * 3000 + [
        (business_a, f"c{i}") for i in range(500) for business_a in "ab"
    ]
    facts_df = make_df(skewed_spark, rows, "business_a string, business_b string")
    facts_df = facts_df.select(
        monotonically_increasing_id().alias("user_id"), *pair_key()
    )
    lookup_df = facts_df.groupBy(facts_df.columns[1:]).count()
    with settings(skewed_spark, {**NO_COALESCE_CONF, BROADCAST_ROWS: "1"}):
        result_df = join_on_pair_key(
            facts_df, lookup_df, HotKeys({"business_id": {"a": 8, "b": 8}})
        )
        baseline_df = join_on_pair_key(facts_df, lookup_df, HotKeys())
        assert (
            collect_tuples(result_df) == collect_tuples(baseline_df)
            and largest_task_share(result_df) < 0.4
        )
        assert count_shuffled_rows(result_df) == count_shuffled_rows(baseline_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_spark, how):
    facts_df = make_df(skewed_spark, random_ratings(3) + [("u1", None, 1.0)])
    lookup_df = make_df(
        skewed_spark, [("b0", 1), ("b0", 2), ("b3", 3)], "business_id string, x int"
    )
    hot_keys = HotKeys({"business_id": {"b0": 5, "b2": 3, "absent": 2}})
    salted_df = hot_keys.join(facts_df, lookup_df, ["business_id"], how)
    assert collect_tuples(salted_df) == collect_tuples(
        facts_df.join(lookup_df, "business_id", how)
    )


def test_duplicate_rows_are_split_across_partitions(skewed_spark):
    duplicates_df = skewed_spark.range(0, 4000, 1, 40).selectExpr(
        "'u' AS user_id", "'b' AS business_id"
    )
    lookup_df = make_df(skewed_spark, [("b", 1)], "business_id string, x int")
    with settings(skewed_spark, NO_COALESCE_CONF):
        hot_keys = HotKeys.find(duplicates_df)
        assert (
            largest_task_share(hot_keys.join(duplicates_df, lookup_df, ["business_id"]))
            < 0.6
        )
        numbered_df = number_rows(
            duplicates_df, ["business_id"], ["user_id"], "n", hot_keys
        )
        assert largest_task_share(numbered_df) < 0.8
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 4001))


def test_row_numbers_match_with_and_without_hot_keys(skewed_spark):
    df = make_df(skewed_spark, random_ratings(4))

    def collect_numbered(hot_keys):
        return collect_tuples(
            number_rows(df, ["business_id"], [desc("stars"), "user_id"], "n", hot_keys)
        )

    assert collect_numbered(
        HotKeys({"business_id": {"b0": 4, "b2": 4}})
    ) == collect_numbered(HotKeys())


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = make_df(spark, random_ratings(4))
    top_df = top_per_group(df, ["business_id"], [desc("stars"), "user_id"], 2)
    assert get_physical_plan(top_df).count("WindowGroupLimit") == 2
    assert collect_tuples(preview(spark.range(3), [desc("id")], n=5)) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_long_user_history_is_split_across_partitions(skewed_spark):
    history_df = make_df(skewed_spark, [("u", f"b{i}", 3.0) for i in range(100)])
    pairs_df = co_ratings(RatingMatrix.of(history_df))
    assert pairs_df.distinct().count() == pairs_df.count() == 100 * 99 // 2
    assert largest_task_share(pairs_df) < 0.4


def test_focus_and_lookup_match_filtered_co_ratings(any_spark):
    matrix = RatingMatrix.of(make_df(any_spark, random_ratings(5)))
    columns = ["user_id", "business_a", "business_b", "stars_a", "stars_b"]
    all_rows = collect_tuples(co_ratings(matrix).select(columns))

    flagged_df = matrix.cells.withColumn("chosen", col("business_id").isin("b0", "b7"))
    focused_df = co_ratings(matrix.with_cells(flagged_df), focus="chosen")
    assert collect_tuples(focused_df.select(columns)) == [
        r for r in all_rows if {"b0", "b7"} & {*r[1:3]}
    ]

    lookup_pairs = [("b0", "b1"), ("B1", "b0"), ("b3", "b4"), ("b3", "unknown")]
    pairs_df = make_df(any_spark, lookup_pairs, "business_a string, business_b string")
    result_df = look_up_co_ratings(matrix.cells, pairs_df, matrix.hot)
    assert collect_tuples(result_df.select(columns)) == [
        r for r in all_rows if r[1:3] in lookup_pairs
    ]


def test_two_heavy_users_are_joined_only_to_candidate_pairs(skewed_spark):
    ratings = [(bot, f"b{i}", 3.0) for bot in ("bot1", "bot2") for i in range(200)]
    ratings += [("keen", f"b{i}", 4.0) for i in range(10)]
    ratings += [("casual", "b50", 5.0), ("casual", "b51", 5.0)]
    co_ratings_df = co_ratings_of_shared_pairs(
        RatingMatrix.of(make_df(skewed_spark, ratings)), 3
    )
    counts_by_user = Counter(row.user_id for row in co_ratings_df.collect())
    assert counts_by_user == {"keen": 45, "casual": 1, "bot1": 46, "bot2": 46}
