"""Tests for encoders, sentiment scores and splits against hand-computed values."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql.functions import array, col, lit

from starcast.functions import attributes
from starcast.functions.numeric import (
    clamp,
    round_to_nine_decimals,
    safe_divide,
    snap_to_zero,
    sql_double,
)
from starcast.functions.sentiment import EXPLORATORY_LEXICON, lexicon_score
from starcast.plans import ratings
from tests.support import make_df, to_pandas, collect_tuples

MAP_TYPE = "map<string,string>"


def assert_column_results(spark, column, data_type, cases):
    """Check ``column`` against ``(input, expected)`` cases, passing each input as column ``x``."""
    df = make_df(spark, [(value,) for value, _ in cases], f"x {data_type}")
    results = [row[0] for row in df.select(column).collect()]
    assert [(value, result) for (value, _), result in zip(cases, results)] == cases


def test_int_attribute_parses_only_ascii_digits(spark):
    expected = {"2": 2, "007": 7, "999999999": 999999999, "1234567890": 0, None: 0}
    expected |= dict.fromkeys(
        ["", "None", "$$", " 2", "2\n", "-1", "+1", "2.0", "٢"], 0
    )
    cases = [
        (None, 0),
        ({}, 0),
        ({"K": "2"}, 0),
        *(({"k": t}, n) for t, n in expected.items()),
    ]
    assert_column_results(spark, attributes.int_attribute("x", "k"), MAP_TYPE, cases)


def test_ordinal_encoders_require_exact_match(spark):
    noise = {"quiet": 1, "average": 2, "loud": 3, "very_loud": 4}
    noise |= dict.fromkeys(["Quiet", "u'loud'", "", "quiet,average", None], 2.5)
    cases = [
        (None, 2.5),
        *(({"NoiseLevel": text}, code) for text, code in noise.items()),
    ]
    assert_column_results(spark, attributes.noise_level("x"), MAP_TYPE, cases)
    attire = {"casual": 1, "formal": 2, "dressy": 3, "dressy ": 0}
    cases = [
        ({}, 0),
        *(({"RestaurantsAttire": text}, code) for text, code in attire.items()),
    ]
    assert_column_results(spark, attributes.attire_level("x"), MAP_TYPE, cases)


def test_flag_attribute_distinguishes_false_from_missing(spark):
    expected = {"True": 1, "true": 1, "1": 1, "TRUE": 0, "False": 0, "None": 0, None: 0}
    cases = [
        (None, 0.5),
        ({}, 0.5),
        *(({"k": text}, flag) for text, flag in expected.items()),
    ]
    assert_column_results(spark, attributes.flag_attribute("x", "k"), MAP_TYPE, cases)


def test_nested_flag_parses_stringified_dict(spark):
    filler_entries = ", ".join(f"'name{i}': False" for i in range(5000))
    expected = {
        "{'garage': False, 'lot': True}": 1,
        ' { "lot"\t:\n"True" , } ': 1,
        "{u'lot':u'True'}": 1,
        f"{{{filler_entries}, 'lot': True}}": 1,
        "{'lot': False, 'valet': True}": 0,
        **{f"{{'lot': {number} }}": 1 for number in ("1", "1.0", "+1.", "10e-1")},
        **{
            f"{{'lot': {literal}}}": 0
            for literal in ("'1'", "0", "11", "1.5", "1f", "true")
        },
        "{'lot': None}": 0,
        "{'lot': 'Truer'}": 0,
        "{'lot': 'True story'}": 0,
        "{'parking lot': True, 'Lot': True}": -1,
        """{'note': "it's 'lot': True, we think"}""": -1,
        "{'note': 'lot'}": -1,
        "'lot': True": -1,
        "{}": -1,
        "None": -1,
        None: -1,
    }
    cases = [(None, -1), *(({"k": text}, flag) for text, flag in expected.items())]
    assert_column_results(
        spark, attributes.nested_flag("x", "k", "lot"), MAP_TYPE, cases
    )


def test_state_codes(spark):
    assert len(attributes.STATES) == 56
    known = [("AL", 1), ("NV", 30), ("DS", 45), ("WY", 56)]
    unknown = [(state, 0) for state in ("AZ", "SD", "nv", " NV", "", "AL,AK", None)]
    assert_column_results(spark, attributes.state_code("x"), "string", known + unknown)
    assert_column_results(
        spark, attributes.state_code("x", states=()), "string", [("NV", 0), ("", 0)]
    )


def test_checkin_total_skips_nulls_and_supports_64_bit_sums(spark):
    cases = [
        (None, 0),
        ({}, 0),
        ({"a": None}, 0),
        ({"a": 2**40, "b": None, "c": 1}, 2**40 + 1),
    ]
    cases += [
        ({"a": 2**63 - 1, "b": 1, "c": -5}, 2**63 - 5),
        ({"a": 2**63 - 1, "b": 1}, None),
    ]
    assert_column_results(
        spark, attributes.checkin_total("x"), "map<string,bigint>", cases
    )


def test_sentiment_with_and_without_punctuation(spark):
    scores = array(
        lexicon_score("x"),
        lexicon_score("x", strip=True),
        lexicon_score("x", EXPLORATORY_LEXICON, strip=True),
    )
    cases = [
        ("Great food, great!", [1, 2, 2]),
        ("good good bad", [1, 1, 1]),
        ("slow and bland", [-2, -2, -1]),
        ("my favorite", [1, 1, 0]),
        ("not good", [1, 1, 1]),
        ("go.od nice?", [0, 1, 1]),
        ("good\ngood good\u00a0good góod", [0, 0, 0]),
        ("filler " * 5000 + "yummy", [1, 1, 1]),
        ("", [0, 0, 0]),
        (None, [0, 0, 0]),
    ]
    assert_column_results(spark, scores, "string", cases)


def test_numeric_helpers(spark):
    x = col("x")
    assert_column_results(
        spark, clamp(x), "double", [(0.2, 1.0), (3.5, 3.5), (7.0, 5.0)]
    )
    assert_column_results(
        spark,
        safe_divide(lit(3.0), x),
        "double",
        [(2.0, 1.5), (0.0, 0), (-0.0, 0), (None, None)],
    )
    assert_column_results(
        spark, snap_to_zero(x), "double", [(-1e-10, 0), (1e-8, 1e-8), (None, None)]
    )
    assert_column_results(
        spark,
        round_to_nine_decimals(x),
        "double",
        [(0.2 + 1e-15, 0.2), (0.9999999999, 1.0)],
    )
    values = (0.1, -1e-300, 1e22, None)
    assert tuple(spark.range(1).selectExpr(*map(sql_double, values)).first()) == values


def test_holdout_fraction_is_25_percent_overall_and_for_hot_key(spark, medium_dir):
    split_df = to_pandas(ratings.holdout_split(spark, medium_dir))
    assert split_df.stars.notna().all()
    pairs = split_df.drop_duplicates(["user_id", "business_id", "is_test"])
    assert not pairs.duplicated(["user_id", "business_id"]).any()
    for subset in (pairs, pairs[pairs.business_id == pairs.business_id.mode()[0]]):
        assert abs(subset.is_test.mean() - 0.25) <= 2 / math.sqrt(len(subset))
