"""Test shuffle volume: histories are shuffled once per business cluster, without unneeded IDs."""

from __future__ import annotations

import random
import time
from collections.abc import Callable

import pytest
from pyspark.sql.functions import col, lit

from starcast.operators import homes
from starcast.operators import collaborative as predictor
from starcast.operators.collaborative import ItemCF
from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import item_similarity
from starcast.plans import collaborative, similarity
from starcast.plans.collaborative_sql import GLOBAL_CENTRING_PREDICTIONS
from starcast.session import HOT_KEY_ROWS, LONG_HISTORY
from starcast.sources.tables import read_train_and_val
from tests.awkward_tables import random_ratings
from tests.support import (
    add_file,
    assert_same_rows,
    make_df,
    get_physical_plan,
    count_shuffled_rows,
    run_sql,
    settings,
    written_plans,
)
from tests.test_disk_use import NO_AUTO_BROADCAST_CONF, measure_shuffle_bytes

N_TOWNS = 4
USERS_PER_TOWN = 15
BUSINESSES_PER_TOWN = 60
HISTORY = 40
ID_BYTES = 1000
N_RATINGS = N_TOWNS * USERS_PER_TOWN * HISTORY
RATINGS_BYTES = N_RATINGS * 2 * ID_BYTES


@pytest.fixture(scope="module")
def towns_dir(spark, tmp_path_factory):
    """Write synthetic ratings clustered by town, with IDs long enough to dominate shuffle size."""
    data_dir = tmp_path_factory.mktemp("towns")
    rng = random.Random(0)
    for _ in range(N_TOWNS):
        users, businesses = (
            [rng.randbytes(ID_BYTES // 2).hex() for _ in range(n)]
            for n in (USERS_PER_TOWN, BUSINESSES_PER_TOWN)
        )
        for table, n in (("train_ratings", HISTORY), ("val_ratings", 20)):
            rows = [
                (u, b, float(rng.randint(1, 5)))
                for u in users
                for b in rng.sample(businesses, n)
            ]
            add_file(data_dir, table, rows)
    add_file(data_dir, "businesses", [])
    return str(data_dir)


def count_shuffled_histories(spark, monkeypatch, job: Callable, data_dir: str) -> int:
    """Count the copies of user histories that a job shuffles for co-rating aggregation."""
    df_class, shuffled_dfs = type(spark.range(0)), []
    original_repartition = df_class.repartitionById

    def spy_repartition(df, *args):
        if "stars_b" in df.columns:
            shuffled_dfs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    job(spark, data_dir)
    return shuffled_dfs[-1].count()


@pytest.mark.parametrize(
    "job",
    [
        collaborative.cf_parameter_sweep,
        collaborative.cf_top_ten_neighbours,
        collaborative.cf_global_centring,
        collaborative.cf_ranking_quality,
        collaborative.cf_error_by_segment,
        collaborative.item_cf_job,
        collaborative.cf_prediction_terms,
        collaborative.baseline_rmse,
        collaborative.cf_capped_history,
        collaborative.cf_error_histogram,
    ],
)
def test_user_history_is_not_shuffled_once_per_rating(
    spark, monkeypatch, towns_dir, job
):
    assert count_shuffled_histories(spark, monkeypatch, job, towns_dir) < N_RATINGS / 4


def test_splitting_oversized_cluster_preserves_similarities(spark, monkeypatch):
    rows = [
        (f"u{u}", f"b{b}", float(1 + u * b % 5)) for u in range(5) for b in range(40)
    ]
    ratings_df = make_df(spark, rows)

    def count_clusters() -> int:
        return (
            homes.compute_means_and_clusters(RatingMatrix.of(ratings_df))
            .select(homes.CLUSTER_ID)
            .distinct()
            .count()
        )

    expected_df = item_similarity(ratings_df)
    assert count_clusters() == 1
    monkeypatch.setattr(homes, "_CO_RATINGS_PER_HOME", 1000)
    assert count_clusters() > 4
    assert_same_rows(item_similarity(ratings_df), expected_df)


def test_encoding_user_ids_preserves_sample(any_spark):
    matrix = RatingMatrix.of(make_df(any_spark, random_ratings(1)))
    encoded_matrix, user_codes = matrix.with_user_codes(sample=3)
    decoded_df = user_codes.decode(encoded_matrix.sampled(3).cells, "user_id").select(
        matrix.cells.columns
    )
    assert_same_rows(decoded_df, matrix.sampled(3).cells)


@pytest.mark.parametrize(
    "job",
    [
        similarity.item_similarity,
        collaborative.ranked_neighbours,
        similarity.item_similarity_global,
    ],
)
def test_string_ids_are_not_shuffled_per_business_pair(spark, towns_dir, job):
    assert measure_shuffle_bytes(spark, job, spark, towns_dir) < 4.5 * RATINGS_BYTES


def test_saved_model_does_not_shuffle_one_row_per_similarity(
    spark, towns_dir, tmp_path
):
    train_df, val_df = read_train_and_val(spark, towns_dir)
    ItemCF.fit(train_df.withColumn("stars", lit(5.0))).save(str(tmp_path))
    model = ItemCF.load(spark, str(tmp_path))
    assert count_shuffled_rows(model.predict(val_df)) < model.business_pairs.count() / 2


def capture_neighbour_inputs(spark, monkeypatch, job: Callable, data_dir: str) -> list:
    """Return the DataFrames that a job repartitions for neighbour search."""
    df_class, shuffled_dfs = type(spark.range(0)), []
    original_repartition = df_class.repartitionById

    def spy_repartition(df, *args):
        shuffled_dfs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    job(spark, data_dir)
    return shuffled_dfs


def test_top_neighbour_selection_does_not_shuffle_string_ids(
    spark, monkeypatch, towns_dir
):
    shuffled_dfs = capture_neighbour_inputs(
        spark, monkeypatch, collaborative.cf_top_ten_neighbours, towns_dir
    )
    assert shuffled_dfs and not any(
        "string" in df.schema.simpleString() for df in shuffled_dfs
    )


def test_ranking_does_not_rescan_validation_ratings(spark, towns_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "val_ratings" not in get_physical_plan(
            collaborative.cf_ranking_quality(spark, towns_dir)
        )


def capture_pair_mean_ids(
    spark, monkeypatch, job: Callable, data_dir: str
) -> list[set[str]]:
    """Return the string ID columns of each materialized DataFrame of pairs and their mean ratings."""
    id_columns = []
    original_materialize = predictor.materialize

    def spy_materialize(df):
        if "user_mean" in df.columns:
            id_columns.append({name for name, dtype in df.dtypes if dtype == "string"})
        return original_materialize(df)

    monkeypatch.setattr(predictor, "materialize", spy_materialize)
    assert "user_id:string" not in get_physical_plan(job(spark, data_dir))
    return id_columns


def test_error_by_segment_drops_string_user_ids(spark, monkeypatch, towns_dir):
    job = collaborative.cf_error_by_segment
    assert capture_pair_mean_ids(spark, monkeypatch, job, towns_dir) == [
        {"business_id"}
    ]


def test_businesses_are_not_joined_with_their_own_id_mapping(spark, towns_dir):
    with written_plans() as plans:
        collaborative.item_cf_job(spark, towns_dir)
    assert plans and not any("struct<id:string" in plan for plan in plans)


def test_computing_history_lengths_does_not_reshuffle_user_ids(spark):
    rng = random.Random(0)
    ratings_df = make_df(
        spark, [(rng.randbytes(ID_BYTES // 2).hex(), "b", 3.0) for _ in range(1000)]
    )
    assert (
        measure_shuffle_bytes(spark, lambda: RatingMatrix.of(ratings_df).cells)
        < 1.5 * 1000 * ID_BYTES
    )


def test_baseline_rmse_drops_string_ids(spark, monkeypatch, towns_dir):
    assert capture_pair_mean_ids(
        spark, monkeypatch, collaborative.baseline_rmse, towns_dir
    ) == [set()]


def test_sampling_does_not_reshuffle_short_histories(spark, towns_dir):
    jobs = collaborative.cf_capped_history, collaborative.cf_prediction_terms
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        sampled_count, full_count = (
            count_shuffled_rows(job(spark, towns_dir)) for job in jobs
        )
    assert sampled_count < full_count + N_RATINGS / 2


def test_error_histogram_drops_string_ids(spark, monkeypatch, towns_dir):
    job = collaborative.cf_error_histogram
    assert capture_pair_mean_ids(spark, monkeypatch, job, towns_dir) == [set()]


def test_hot_pairs_join_centred_similarities_without_string_ids(
    spark, monkeypatch, small_dir
):
    job = collaborative.cf_global_centring
    expected = job(spark, small_dir).toArrow()
    with settings(spark, NO_AUTO_BROADCAST_CONF | {"spark.starcast.hotKeyRows": "4"}):
        shuffled_dfs = capture_neighbour_inputs(
            spark,
            monkeypatch,
            lambda *args: assert_same_rows(job(*args), expected),
            small_dir,
        )
    assert shuffled_dfs and not any(
        "string" in df.schema.simpleString() for df in shuffled_dfs
    )


N_LOCALS = 300
LOCAL_HISTORY = 24
LANDMARKS = ["airport", "stadium"]


@pytest.fixture(scope="module")
def travellers_dir(spark, tmp_path_factory):
    """Write synthetic ratings where the most active users span towns and everyone rates two landmarks."""
    data_dir = tmp_path_factory.mktemp("travellers")
    rng = random.Random(0)
    towns = [[f"b{town}-{i}" for i in range(40)] for town in range(10)]
    all_businesses = [business for town in towns for business in town]
    histories = {
        f"local{i}": rng.sample(towns[i % 10], LOCAL_HISTORY) for i in range(N_LOCALS)
    }
    histories |= {
        f"traveller{i}": rng.sample(all_businesses, 60 + i) for i in range(20)
    }
    pairs = [
        (user, business)
        for user, history in histories.items()
        for business in history + LANDMARKS
    ]
    add_file(
        data_dir, "train_ratings", [(*pair, float(rng.randint(1, 5))) for pair in pairs]
    )
    val_businesses = [business for town in towns for business in town[2:]]
    val_rows = [
        (user, b, 3.0)
        for user in histories
        for b in (rng.choice(val_businesses), rng.choice(LANDMARKS))
    ]
    add_file(
        data_dir,
        "val_ratings",
        val_rows + [("local0", business, 3.0) for business in val_businesses],
    )
    return str(data_dir)


def read_ratings_without_landmarks(spark, data_dir: str):
    train_df, val_df = read_train_and_val(spark, data_dir)
    return train_df.where(~col("business_id").isin(LANDMARKS)), val_df


def test_cross_town_users_do_not_inflate_local_history_replication(
    spark, monkeypatch, travellers_dir
):
    def job(*args):
        cf_settings = predictor.CFSettings(centre_on_business=True)
        return predictor.predict_item_cf(
            *read_ratings_without_landmarks(*args), cf_settings
        )

    assert (
        count_shuffled_histories(spark, monkeypatch, job, travellers_dir) < 3 * N_LOCALS
    )


def test_hot_business_does_not_shuffle_one_row_per_co_rating(
    spark, monkeypatch, travellers_dir
):
    job = collaborative.cf_global_centring
    with settings(spark, {HOT_KEY_ROWS: "100"}):
        shuffled_count = count_shuffled_histories(
            spark, monkeypatch, job, travellers_dir
        )
    assert shuffled_count < len(LANDMARKS) * N_LOCALS * LOCAL_HISTORY / 4


@pytest.mark.parametrize("long_history", ["2000", "78"])
def test_mirrored_co_ratings_preserve_predictions(
    spark, travellers_dir, tmp_path, long_history
):
    expected = run_sql(GLOBAL_CENTRING_PREDICTIONS, travellers_dir)
    train_df, val_df = read_train_and_val(spark, travellers_dir)
    with settings(spark, {HOT_KEY_ROWS: "100", LONG_HISTORY: long_history}):
        assert_same_rows(
            collaborative.cf_global_centring(spark, travellers_dir), expected
        )
        ItemCF.fit(train_df, predictor.CFSettings(centre_on_business=True)).save(
            str(tmp_path)
        )
        assert_same_rows(ItemCF.load(spark, str(tmp_path)).predict(val_df), expected)


def test_large_community_is_distributed_evenly_across_clusters(spark, monkeypatch):
    monkeypatch.setattr(homes, "_CO_RATINGS_PER_HOME", 50_000)
    rows = [(f"u{u}", f"b{b}", 3.0) for u in range(3) for b in range(800)]
    assignments_df = homes.compute_means_and_voted_clusters(
        RatingMatrix.of(make_df(spark, rows)), n_homes=8
    )
    cluster_sizes = dict(assignments_df.groupBy(homes.CLUSTER_ID).count().collect())
    assert (
        sorted(cluster_sizes) == list(range(8)) and sum(cluster_sizes.values()) == 800
    )
    assert max(cluster_sizes.values()) < 150
