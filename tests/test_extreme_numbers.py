"""Tests that features and z-scores stay finite and accurate for very large and very small doubles."""

from __future__ import annotations

import math
import random
import statistics
from fractions import Fraction

import numpy as np
from pyspark.sql.functions import lit
from pytest import approx

from starcast.functions.numeric import MAX_DOUBLE, finite_mean, safe_divide, sql_double
from starcast.operators.features import FEATURES, OPTIONAL_FEATURES, FeatureTables
from starcast.operators.scaling import Scaler
from starcast.sources.tables import SideTables
from tests.support import make_df, to_pandas

EXTREMES = [
    5e-324,
    1e-320,
    1e-200,
    1e200,
    1e308,
    MAX_DOUBLE,
    MAX_DOUBLE,
    -MAX_DOUBLE,
    math.inf,
    math.nan,
]


def test_z_scores_match_exact_arithmetic(spark, tmp_path):
    rng = random.Random(0)
    columns = {
        "opposite": [MAX_DOUBLE] * 11 + [-MAX_DOUBLE],
        "widest": [MAX_DOUBLE, -MAX_DOUBLE] * 6,
        "outlier": [1e308, *map(float, range(11))],
        "tiny": [rng.uniform(-1, 1) * 1e-300 for _ in range(11)] + [0.0],
        "across_units": [2.0**300 * rng.uniform(0.5, 2) for _ in range(12)],
        "any_size": [
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-320, 308) for _ in range(12)
        ],
        "constant": [1e308] * 12,
    }
    schema = ", ".join(f"{name} double" for name in ("id", *columns))
    train = make_df(
        spark, list(zip(map(float, range(12)), *columns.values())), schema
    ).repartition(3)
    Scaler.fit(train, list(columns)).save(spark, str(tmp_path))
    scaler = Scaler.load(spark, str(tmp_path))
    z_scores = to_pandas(scaler.standardize(train)).sort_values("id")
    for name, values in columns.items():
        mean, stddev = Fraction(statistics.mean(values)), Fraction(
            statistics.pstdev(values)
        )
        expected = [float((Fraction(value) - mean) / (stddev or 1)) for value in values]
        assert z_scores[name].tolist() == approx(expected, abs=1e-9), name


def test_overflowing_z_scores_are_clamped_to_max_double(spark):
    train = make_df(
        spark, [(0.001,), (0.003,), (None,), (math.inf,), (math.nan,)], "a double"
    )
    scaler = Scaler.fit(train, ["a"])
    assert scaler.scales[0][1:] == approx((0.002, 0.001))
    outliers = make_df(spark, [(1e308,), (-1e308,), (None,)], "a double")
    assert [row.a for row in scaler.standardize(outliers).collect()] == [
        MAX_DOUBLE,
        -MAX_DOUBLE,
        None,
    ]
    assert [row[0][0] for row in outliers.select(scaler.vector(0.5)).collect()] == [
        MAX_DOUBLE,
        -MAX_DOUBLE,
        0,
    ]


def test_finite_mean_and_safe_divide_handle_overflow(spark):
    df = make_df(spark, [(value,) for value in EXTREMES], "x double").coalesce(1)
    assert df.agg(finite_mean("x")).first()[0] == approx(statistics.mean(EXTREMES[:-2]))
    quotients = [row[0] for row in df.select(safe_divide(lit(-2.0), "x")).take(4)]
    assert quotients == [0, 0, approx(-2e200), approx(-2e-200, abs=0)]


def test_sql_double_round_trips_extreme_values(spark):
    values = [*EXTREMES, -math.inf, None]
    assert repr([*spark.range(1).selectExpr(*map(sql_double, values)).first()]) == repr(
        values
    )


def test_features_are_finite_for_extreme_profile_values(spark):
    ids = [str(i) for i in range(len(EXTREMES))]
    max_long = 2**63 - 1
    attributes = {"RestaurantsPriceRange2": "4", "RestaurantsAttire": "dressy"}
    businesses = [
        (i, max_long, x, "NV", 1, x, x, attributes) for i, x in zip(ids, EXTREMES)
    ]
    side = SideTables(
        make_df(
            spark,
            [(i, 3, -max_long - 1, x) for i, x in zip(ids, EXTREMES)],
            "user_profiles",
        ),
        make_df(spark, businesses, "businesses"),
        *(make_df(spark, [], name) for name in ("tips", "photos", "checkins")),
    )
    pairs = make_df(
        spark, [(i, i) for i in (*ids, "unknown")], "user_id string, business_id string"
    )
    feature_cols = [*FEATURES, *OPTIONAL_FEATURES]
    features_df = FeatureTables.build(side).attach(pairs, feature_cols)
    for df in (
        features_df,
        Scaler.fit(features_df, feature_cols).standardize(features_df),
    ):
        assert np.isfinite(to_pandas(df)[feature_cols].to_numpy(float)).all()
