"""Tests for collaborative filtering against hand-computed values and a brute-force reference."""

from __future__ import annotations

from collections import defaultdict
from statistics import correlation, fmean

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from starcast.operators.collaborative import (
    CFSettings,
    ItemCF,
    predict_item_cf,
    shrink_to_baseline,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import item_similarity
from starcast.plans import collaborative
from starcast.session import LONG_HISTORY
from starcast.sources.files import read_ratings
from starcast.sources.store import Store
from starcast.sources.tables import read_table
from tests.awkward_tables import random_ratings
from tests.support import (
    add_file,
    assert_same_rows,
    make_df,
    settings,
    to_pandas,
    collect_tuples,
)

PAIRS_SCHEMA = "user_id string, business_id string"
STARS = {
    "u1": {"A": 5, "B": 4, "C": 1, "D": 3},
    "u2": {"A": 3, "B": 2, "C": 3, "D": 3},
    "u3": {"A": 1, "B": 3, "C": 5},
    "u4": {"B": 5, "C": 1, "D": 4, "E": 2},
    "u5": {"A": 4, "E": 2},
    "u6": {"F": 5},
}
RATINGS = [
    (u, b, float(stars)) for u, history in STARS.items() for b, stars in history.items()
]


def predict(spark, ratings, pairs, **options):
    cf_settings = CFSettings(**options)
    scored = predict_item_cf(
        make_df(spark, ratings), make_df(spark, pairs, PAIRS_SCHEMA), cf_settings
    )
    return {
        (user, business): (cf, support)
        for user, business, cf, support in scored.collect()
    }


def assert_predictions(actual, expected):
    assert actual == {pair: pytest.approx(value) for pair, value in expected.items()}


def brute_force(ratings, user, business):
    """Compute reference ``cf`` and ``support`` values for one pair directly from their definitions."""
    labeled = [row for row in ratings if row[2] is not None]
    user_stars = [stars for u, _, stars in labeled if u == user]
    business_stars = [stars for _, b, stars in labeled if b == business]
    if not (user_stars and business_stars):
        return fmean(business_stars or [3]), 0
    ratings_by_business = defaultdict(dict)
    for u, b, stars in sorted(labeled):
        ratings_by_business[b][u] = stars
    target = ratings_by_business.pop(business)
    neighbors = []
    for candidate in ratings_by_business.values():
        if user in candidate and (co_raters := target.keys() & candidate.keys()):
            x, y = zip(*((target[u], candidate[u]) for u in co_raters))
            similarity = correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else 1
            if round(similarity, 9) > 0.2:
                neighbors.append((candidate[user], similarity))
    weight = min(len(neighbors) / 50, 1)
    neighbor_mean = fmean(*zip(*neighbors)) if neighbors else 0
    return weight * neighbor_mean + (1 - weight) * (
        fmean(user_stars) + fmean(business_stars)
    ) / 2, len(neighbors)


def test_similarities_match_hand_computed_values(spark):
    similarities = (
        item_similarity(make_df(spark, RATINGS))
        .where("business_a = 'A'")
        .drop("business_a")
    )
    assert collect_tuples(similarities) == [
        ("B", 3, 0.5),
        ("C", 3, -1.0),
        ("D", 2, 1.0),
        ("E", 1, 1.0),
    ]


def test_predictions_match_hand_computed_values(spark):
    expected = {
        ("u4", "A"): (0.06 * 3.4 + 0.94 * 3.125, 3),
        ("u6", "A"): ((5 + 3.25) / 2, 0),
        ("u2", "Z"): (3.0, 0),
        ("u9", "A"): (3.25, 0),
        ("u9", "Z"): (3.0, 0),
    }
    assert_predictions(predict(spark, RATINGS, list(expected)), expected)


def test_cold_start_business_can_fall_back_to_user_mean(spark):
    scored = predict(
        spark, RATINGS, [("u2", "Z"), ("u9", "Z")], cold_business_takes_user_mean=True
    )
    assert scored == {("u2", "Z"): (2.75, 0), ("u9", "Z"): (3.0, 0)}


def test_shrinkage_ends_at_full_support(spark):
    rows = [(5.0, support, 2.0, 4.0) for support in (0, 25, 49, 50, 51)]
    schema = "weighted double, support long, user_mean double, business_mean double"
    df = make_df(spark, rows, schema)
    assert [row[0] for row in df.select(shrink_to_baseline()).collect()] == [
        3,
        4,
        4.96,
        5,
        5,
    ]


def test_similarity_threshold_is_exclusive(spark):
    x, y = (1, 2, 3, 4), (3, 2, 1, 4)
    assert correlation(x, y) == pytest.approx(0.2)
    ratings = [(f"u{i}", "A", float(stars)) for i, stars in enumerate(x)]
    ratings += [(f"u{i}", "B", float(stars)) for i, stars in enumerate(y)]
    ratings.append(("me", "B", 5.0))
    assert predict(spark, ratings, [("me", "A")])["me", "A"][1] == 0
    assert (
        predict(spark, ratings, [("me", "A")], min_similarity=0.19)["me", "A"][1] == 1
    )


def test_constant_fractional_ratings_have_zero_variance(spark):
    ratings = [
        (f"u{i}", b, s) for i in range(7) for b, s in (("A", 3.7), ("B", 1.0 + i % 5))
    ]
    assert collect_tuples(item_similarity(make_df(spark, ratings))) == [
        ("A", "B", 7, 1.0)
    ]


def test_supports_numeric_ids(any_spark):
    rows = [
        (u, b, float(1 + u * b % 5))
        for u in range(12)
        for b in range(12)
        if (u + b) % 5
    ]
    schema = "user_id long, business_id long, stars double"
    pairs = make_df(any_spark, [(2, 3, None)], schema)
    scored = predict_item_cf(make_df(any_spark, rows, schema), pairs)
    assert scored.first()[3:] == pytest.approx(brute_force(rows, 2, 3))


USER_IDS, BUSINESS_IDS = "pqrstuv", "ABCDEF"
RATING_STRATEGY = st.tuples(
    st.sampled_from(USER_IDS),
    st.sampled_from(BUSINESS_IDS),
    st.sampled_from([None, 1.0, 2.0, 3.0, 4.0, 5.0]),
)


@hypothesis_settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(RATING_STRATEGY, max_size=3)
    | st.lists(RATING_STRATEGY, min_size=25, max_size=60)
)
def test_predictions_match_brute_force(spark, ratings):
    expected = {
        (u, b): brute_force(ratings, u, b) for u in USER_IDS for b in BUSINESS_IDS
    }
    assert_predictions(predict(spark, ratings, list(expected)), expected)


def test_long_history_predictions_match_brute_force_above_full_support(any_spark):
    ratings = [
        (u, f"b{i}", float(1 + (i + len(u)) % 5))
        for u in ("a", "bb")
        for i in range(90)
    ]
    expected = {(u, "b0"): brute_force(ratings, u, "b0") for u in ("a", "bb")}
    assert expected["a", "b0"][1] > 50
    assert_predictions(predict(any_spark, ratings, list(expected)), expected)


@pytest.mark.parametrize(("long_history", "looked_up"), [(4, True), (20, False)])
def test_uses_lookup_only_when_long_histories_dominate(spark, long_history, looked_up):
    ratings = random_ratings(1)
    pairs = random_ratings(2, n=30)
    with settings(spark, {LONG_HISTORY: str(long_history)}):
        assert RatingMatrix.of(make_df(spark, ratings)).has_long_histories
        model = ItemCF.fit(make_df(spark, ratings), only_for=make_df(spark, pairs))
        scored = model.predict(make_df(spark, pairs)).collect()
    assert (model.long_cells is not None) == looked_up
    for user, business, _, *prediction in scored:
        assert prediction == pytest.approx(brute_force(ratings, user, business))


def test_saved_model_scores_arbitrary_pairs(any_spark, tmp_path):
    ratings = random_ratings(1)
    ItemCF.fit(make_df(any_spark, ratings), CFSettings(default_stars=2.0)).save(
        str(tmp_path)
    )
    scored = ItemCF.load(any_spark, str(tmp_path)).predict(
        make_df(any_spark, random_ratings(2))
    )
    rated_businesses = {business for _, business, stars in ratings if stars}
    for user, business, _, *prediction in scored.collect():
        expected = (
            brute_force(ratings, user, business)
            if business in rated_businesses
            else (2, 0)
        )
        assert prediction == pytest.approx(expected)


def test_sampling_long_histories_approximates_exact_predictions(spark, medium_dir):
    sort_cols = ["user_id", "business_id", "stars"]
    exact, sampled = (
        to_pandas(job(spark, medium_dir)).sort_values(sort_cols, ignore_index=True)
        for job in (collaborative.item_cf_job, collaborative.cf_capped_history)
    )
    assert 0 < ((exact.cf - sampled.cf) ** 2).mean() ** 0.5 <= 0.06
    train = to_pandas(read_table(spark, medium_dir, "train_ratings")).dropna()
    in_long_history = train.groupby("user_id").business_id.transform("nunique") > 100
    is_unaffected = ~exact.business_id.isin(train.business_id[in_long_history])
    assert is_unaffected.any()
    assert_same_rows(sampled[is_unaffected], exact[is_unaffected])


def test_predictions_csv_matches_returned_rows_after_rerun(
    spark, awkward_dir, tmp_path
):
    first_run_settings = CFSettings(full_support=2)
    collaborative.score_pairs_file_job(
        spark, awkward_dir, str(tmp_path), first_run_settings
    )
    scored = collaborative.score_pairs_file_job(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    written = read_ratings(spark, store.path("predictions")).where("stars IS NOT NULL")
    assert collect_tuples(written) == collect_tuples(
        scored.select("user_id", "business_id", "cf")
    )
    assert spark.read.csv(store.path("predictions"), header=True).columns[2] == "cf"
    reasons = {row.reason for row in store.read("quarantine").collect()}
    assert reasons == {"blank", "too_few_fields", "empty_id"}


def test_predicts_from_ratings_and_pairs_csv_files(spark, tmp_path):
    (tmp_path / "r.csv").write_text(
        "".join(f"{u},{b},{stars}\n" for u, b, stars in RATINGS)
    )
    (tmp_path / "p.csv").write_text("user_id,business_id\nu6,A\n")
    scored = collaborative.predict_cf_from_files(
        spark, f"{tmp_path}/r.csv", f"{tmp_path}/p.csv"
    )
    assert collect_tuples(scored) == [("u6", "A", 4.125, 0)]


def test_reports_return_all_rows_for_empty_ratings(spark, tmp_path):
    add_file(tmp_path, "train_ratings", [])
    add_file(tmp_path, "val_ratings", [("u", "b", None)])
    data_dir = str(tmp_path)
    assert collect_tuples(collaborative.item_cf_job(spark, data_dir)) == [
        ("u", "b", None, 3.0, 0)
    ]
    assert collect_tuples(collaborative.cf_error_histogram(spark, data_dir)) == [
        (i, 0, 0) for i in range(5)
    ]
    baselines = collect_tuples(collaborative.baseline_rmse(spark, data_dir))
    assert [row[1:] for row in baselines] == [(0, None, None)] * 5
    sweep = collect_tuples(collaborative.cf_parameter_sweep(spark, data_dir))
    assert [row[2:] for row in sweep] == [(0, None, None)] * 20
