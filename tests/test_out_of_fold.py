"""Test out-of-fold predictions and learned word weights, which must not use their own fold's labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit
from pytest import approx
from starcast.operators.word_weights import WordWeights, word_shares
from starcast.plans.features import learned_sentiment_job
from tests.support import make_df, collect_tuples


def test_same_tokens_score_equally_and_untrained_model_defaults_to_three_stars(spark):
    texts = {"b": "So GOOD, so  good!", "twin": "good so", "blank": " . ", "none": None}
    tips_df = make_df(
        spark,
        [(business, text, None, None) for business, text in texts.items()],
        "tips",
    )
    photos_df = make_df(spark, [("p", "twin", "Good. So")], "photos")
    term_freq_df = word_shares(
        tips_df, photos_df, make_df(spark, [], "businesses")
    ).withColumn("fold", lit(0))
    untrained = WordWeights.fit(term_freq_df)
    assert collect_tuples(untrained.score(term_freq_df)) == [
        ("b", 4, None, 0, 3),
        ("twin", 4, None, 0, 3),
    ]
    weights_df = make_df(
        spark, [(0, "good", 6), (1, "so", 9)], "fold int, word string, weight double"
    )
    scores_df = WordWeights(untrained.intercepts, weights_df).score(term_freq_df)
    assert {row.text_stars for row in scores_df.collect()} == {3 + 6 * 2 / 24}
