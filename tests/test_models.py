"""Test the trained models' held-out accuracy, closed-form solutions and outputs."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pytest
from pyspark.sql.functions import expr
from pytest import approx

from starcast.operators import explain
from starcast.operators.factors import FactorModel, FactorSettings
from starcast.operators.scaling import Scaler
from starcast.operators.trees import (
    TrainingSet,
    TreeModel,
    TreeSettings,
    fit_boosted_trees,
)
from starcast.session import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from starcast.sources.tables import InputError, SideTables, read_train_and_val
from tests.awkward_tables import random_ratings
from tests.support import (
    SMALL_TREE_SETTINGS,
    assert_same_rows,
    make_df,
    rmse,
    sample_data_dir,
    settings,
    to_pandas,
    collect_tuples,
)

PASSTHROUGH_COLUMNS = ["user_id", "business_id", "stars"]


def test_tree_predictions_are_independent_of_partitioning(spark):
    large_dir = sample_data_dir("sf0.1")
    train_df, val_df = read_train_and_val(spark, large_dir)

    def fit_and_predict(ratings_df):
        model, tables = fit_boosted_trees(
            ratings_df, SideTables.read(spark, large_dir), SMALL_TREE_SETTINGS
        )
        return model.score(val_df, tables).toArrow()

    expected = fit_and_predict(train_df)
    overrides = {
        SMALL_INPUT_BYTES: "0",
        HOT_KEY_ROWS: "2000",
        "spark.sql.shuffle.partitions": "7",
    }
    with settings(spark, overrides):
        assert_same_rows(fit_and_predict(train_df.repartition(5)), expected)


def test_training_fails_when_all_stars_are_null(spark, awkward_dir):
    with pytest.raises(InputError, match="no ratings with stars"):
        fit_boosted_trees(
            make_df(spark, [("u", "b", None)]), SideTables.read(spark, awkward_dir)
        )


def fit_tree_model(df, features, tree_settings):
    return TreeModel.fit(
        TrainingSet(df, df.count(), Scaler.fit(df, features), {}), tree_settings
    )


def test_feature_importances_and_contributions_match_known_function(spark):
    df = spark.range(400).selectExpr(
        "double(id % 2) a", "double(id div 2 % 2) b", "7D c"
    )
    df = df.withColumn("stars", expr("1 + 3 * a + b"))
    model = fit_tree_model(
        df, ["a", "b", "c"], TreeSettings(n_trees=2, max_depth=1, learning_rate=0.5)
    )

    # The first stump removes all variance due to a, and the second halves the residual due to b.
    gains = {"a": 2.25, "b": 0.25 - 0.25**2, "c": 0}
    assert collect_tuples(explain.feature_importance(spark, model)) == [
        (name, approx(gain / sum(gains.values())), rank)
        for rank, (name, gain) in enumerate(gains.items(), 1)
    ]
    contributions = explain.prediction_contributions(
        df.where("stars = 5"), model
    ).first()
    expected = {"stars": 5, "model": 4.75, "base_value": 3, "a": 1.5, "b": 0.25, "c": 0}
    assert contributions.asDict() == approx(expected)


def test_feature_importance_is_zero_for_constant_labels(spark):
    df = spark.range(20).selectExpr("double(id) AS a", "4D AS stars")
    model = fit_tree_model(df, ["a"], SMALL_TREE_SETTINGS)
    assert collect_tuples(explain.feature_importance(spark, model)) == [("a", 0, 1)]


def test_user_factors_match_ridge_regression_solution(any_spark):
    ratings_df = make_df(any_spark, random_ratings(1))
    model = FactorModel.fit(
        ratings_df, FactorSettings(rank=2, iterations=1, factor_penalty=1.0)
    )
    joined_pdf = to_pandas(ratings_df).dropna().merge(to_pandas(model.businesses))
    for user in model.users.collect():
        user_pdf = joined_pdf[joined_pdf.user_id == user.user_id]
        x = np.c_[np.ones(len(user_pdf)), np.stack(user_pdf.factors)]
        y = user_pdf.stars - model.mean - user_pdf.offset
        expected = np.linalg.solve(x.T @ x + np.diag([3.0, 1.0, 1.0]), x.T @ y)
        assert [user.offset, *user.factors] == approx(expected, abs=1e-9)


def test_latent_factors_outperform_bias_only_model_on_low_rank_data(spark):
    rng = np.random.default_rng(0)
    stars = np.clip(
        np.rint(3 + rng.normal(0, 0.8, (200, 2)) @ rng.normal(0, 0.9, (2, 150))), 1, 5
    )
    ratings = [(f"u{u}", f"b{b}", value) for (u, b), value in np.ndenumerate(stars)]
    val_mask = rng.random(len(ratings)) < 0.4
    train_df, val_df = (
        make_df(spark, list(compress(ratings, mask))) for mask in (~val_mask, val_mask)
    )
    factor_rmse, bias_only_rmse = (
        rmse(
            to_pandas(FactorModel.fit(train_df, factor_settings).predict(val_df)),
            "prediction",
        )
        for factor_settings in (FactorSettings(), FactorSettings(factor_penalty=1e9))
    )
    assert factor_rmse < 0.5 * bias_only_rmse
