"""Tests for feature engineering, scaling and approximate reports."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pytest import approx

from starcast.operators import profiling
from starcast.operators.audit import require_unique_ids
from starcast.operators.features import FEATURES, OPTIONAL_FEATURES, FeatureTables
from starcast.operators.scaling import Scaler
from starcast.plans import features, features_sql, reports, reports_sql
from starcast.sources.store import Store
from starcast.sources.tables import InputError, SideTables
from tests.support import make_df, run_sql, to_pandas, collect_tuples


@pytest.fixture
def side(spark):
    known_business = (
        "known",
        10,
        4.0,
        "NV",
        1,
        36.0,
        -115.0,
        {"RestaurantsPriceRange2": "2"},
    )
    return SideTables(
        make_df(spark, [("known", 4, 8, 2.0), ("zeros", 0, 5, 0.0)], "user_profiles"),
        make_df(spark, [known_business, ("nulls", *[None] * 7)], "businesses"),
        make_df(spark, [("known", "good good", None, None)], "tips"),
        make_df(spark, [("p", "pictured", None)] * 2, "photos"),
        make_df(spark, [("pictured", {"Mon-9": 7})], "checkins"),
    )


def test_missing_feature_values_are_imputed(spark, side):
    pairs = [
        ("known", "known"),
        ("zeros", "pictured"),
        ("new", "nulls"),
        ("new", "new"),
    ]
    features_df = FeatureTables.build(side).attach(
        make_df(spark, pairs, "user_id string, business_id string"),
        FEATURES + OPTIONAL_FEATURES,
    )
    by_business = {row.business_id: row for row in features_df.collect()}
    known, with_photos, null_profile, unseen = (
        by_business[business] for _, business in pairs
    )
    assert len(FEATURES) == 26
    assert all(None not in row for row in by_business.values())
    assert (known.review_useful, known.star_useful, known.state) == (2, 1, 30)
    assert (known.price_rating, known.price_noise, known.price_star) == (4, 5, 0.5)
    assert (with_photos.review_useful, with_photos.star_useful) == (0, 0)
    assert (with_photos.photo_len, with_photos.checkin, with_photos.lat) == (2, 7, 36)
    assert (unseen.user_review_count, unseen.useful, unseen.user_avg_stars) == (2, 0, 1)
    assert unseen[2:] == null_profile[2:]


def test_duplicate_profile_id_raises_input_error(side):
    require_unique_ids(side)
    with pytest.raises(InputError, match="checkins has 'pictured' 2 times"):
        require_unique_ids(replace(side, checkins=side.checkins.union(side.checkins)))


def test_z_scores_use_population_stddev_of_training_set(spark, tmp_path):
    train = make_df(spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "a double, b double")
    Scaler.fit(train, ["a", "b"]).save(spark, str(tmp_path))
    scaler = Scaler.load(spark, str(tmp_path))
    z = 1.224745
    assert collect_tuples(scaler.standardize(train)) == [
        (approx(-z), 0),
        (0, 0),
        (approx(z), 0),
    ]
    unseen = make_df(spark, [(2.0, 2.1)], "a double, b double")
    assert collect_tuples(scaler.standardize(unseen)) == [(0, approx(2))]


def test_feature_matrix_job_publishes_matrices_and_preview(spark, small_dir, tmp_path):
    matrix = features.feature_matrix_job(spark, small_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    sizes = {name: store.read(name).count() for name in store.names}
    counts = dict(collect_tuples(matrix.groupBy("dataset").count()))
    assert sizes == {
        "train_features": counts["train"],
        "val_features": counts["val"],
        "preview": 5,
    }


def test_approx_quantile_rank_error_is_within_half_percent(spark, medium_dir):
    report = to_pandas(reports.approx_feature_quantiles(spark, medium_dir))
    matrix = run_sql(features_sql.FEATURE_MATRIX, medium_dir).to_pandas()
    matrix = matrix[(matrix.dataset == "train") & matrix.stars.notna()]
    assert len(report) == 130 and set(report.n) == {len(matrix)}
    for feature, pct, _, estimate in report.itertuples(index=False):
        values = matrix[feature]
        tolerance = 1e-9 * abs(estimate)
        assert ((values - estimate).abs() <= tolerance).any()
        assert (values < estimate - tolerance).mean() <= pct / 100 + 0.005
        assert (values <= estimate + tolerance).mean() >= pct / 100 - 0.005


def test_approx_frequent_words_are_within_error_bounds(spark, medium_dir):
    exact = (
        run_sql(reports_sql.EXACT_WORD_COUNTS, medium_dir)
        .to_pandas()
        .set_index("token")
        .n
    )
    report = to_pandas(reports.approx_frequent_tip_words(spark, medium_dir)).set_index(
        "token"
    )
    total = exact.sum()
    assert set(report.total_tokens) == {total}
    assert set(exact.index[exact >= 0.005 * total]) <= set(report.index)
    assert (exact[report.index] >= 0.004 * total).all()
    assert ((report.approx_count - exact[report.index]).abs() <= 0.001 * total).all()


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    tips = spark.range(200_000).selectExpr("'b' AS business_id", f"{word_expr} AS text")
    assert collect_tuples(profiling.frequent_words(tips)) == [
        ("in", approx(1000, abs=200), 200_000)
    ]
    assert collect_tuples(profiling.frequent_words(tips.limit(0))) == []


def test_raters_by_state_are_exact_for_small_groups(any_spark, awkward_dir):
    exact = run_sql(reports_sql.EXACT_RATERS_BY_STATE, awkward_dir).to_pylist()
    estimated = reports.approx_raters_by_state(any_spark, awkward_dir)
    assert set(collect_tuples(estimated)) == {tuple(row.values()) for row in exact}


def test_approx_distinct_is_accurate_for_large_groups_and_ignores_duplicates(
    spark, side
):
    ratings = spark.range(150_000).selectExpr(
        "string(id) AS user_id", "'known' AS business_id", "1D AS stars"
    )
    (baseline,) = collect_tuples(
        profiling.approx_distinct_by_state(ratings, side.businesses)
    )
    (with_duplicates,) = collect_tuples(
        profiling.approx_distinct_by_state(
            ratings.union(ratings).coalesce(1), side.businesses
        )
    )
    assert baseline == ("NV", 150_000, approx(150_000, rel=0.03), 1)
    assert with_duplicates[2:] == baseline[2:]
