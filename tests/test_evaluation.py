"""Tests for blending and error reports against hand-computed values for five labeled rows."""

from __future__ import annotations

import pytest
from pytest import approx

from starcast.operators import evaluation
from tests.support import make_df, collect_tuples

ROWS = [
    (4.0, 3.0, 10, 3.0),
    (2.0, 4.5, 50, 5.0),
    (5.0, 5.25, 60, 1.0),
    (3.0, 3.5, 35, 2.0),
    (1.0, 2.0, 0, 4.0),
    (1.0, 1.0, 0, None),
]


@pytest.fixture
def scored(spark):
    return make_df(spark, ROWS, "cf double, model double, support long, stars double")


def collect_predictions(df):
    return [row.prediction for row in df.collect()]


def test_error_histogram_tolerates_float_error_at_bin_edges(spark):
    df = make_df(
        spark, [(3 - 1e-13, 3.0), (4 - 1e-13, 3.0)], "prediction double, stars double"
    )
    assert collect_tuples(evaluation.error_histogram(df))[:2] == [(0, 1, 1), (1, 1, 1)]


def test_compare_predictors_reports_error_metrics(scored):
    (report,) = collect_tuples(
        evaluation.compare_predictors(scored, {"neighbours": "cf"})
    )
    assert report == ("neighbours", 5, approx(2.683282), approx(2.4), 0, 2, 0, 0, 1, 2)


def test_rmse_by_support_uses_overlapping_bands(scored):
    report = {
        row.band: row[1:3] for row in evaluation.rmse_by_support(scored).collect()
    }
    assert report == {
        "below_20": (2, approx(2.236068)),
        "from_30": (3, approx(2.943920)),
        "from_40": (2, approx(3.535534)),
        "from_50": (2, approx(3.535534)),
    }


def test_weight_sweep_matches_direct_blend_at_every_weight(scored):
    sweep = collect_tuples(evaluation.blend_weight_sweep(scored))
    assert [row[:3] for row in sweep] == [(step, step / 49, 5) for step in range(50)]
    for _, w, _, rmse in sweep:
        squared_errors = [
            (w * cf + (1 - w) * model - stars) ** 2 for cf, model, _, stars in ROWS[:5]
        ]
        assert rmse == approx((sum(squared_errors) / 5) ** 0.5, rel=1e-12)


def test_reports_return_all_rows_for_unlabeled_input(scored):
    unlabeled = scored.where("stars IS NULL")
    assert [
        r[2:] for r in collect_tuples(evaluation.blend_weight_sweep(unlabeled))
    ] == [(0, None)] * 50
    assert [r[1:] for r in collect_tuples(evaluation.rmse_by_support(unlabeled))] == [
        (0, None, None)
    ] * 4
