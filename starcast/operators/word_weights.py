"""Learn out-of-fold word weights that predict a business's stars from its tips and captions.

A word's raw weight is the mean-centred rating of the businesses it appears with, shrunk towards
zero for rare words. A business's raw score is the sum of its word weights times their shares
(smoothed term frequencies). A least-squares linear fit then calibrates scores to stars. That fit
uses leave-one-out scores, because rare words would otherwise leak the business's own label.

All folds share the same few aggregations, and only per-fold statistics are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    covar_pop,
    explode,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rint,
    struct,
    var_pop,
)

from starcast.columns import BUSINESS
from starcast.functions.numeric import MAX_STARS, MIN_STARS, EPSILON, clamp, sql_double
from starcast.functions.sentiment import tokenize
from starcast.functions.splits import N_FOLDS, fold_of
from starcast.operators.skew import HotKeys, salted_join
from starcast.sources.scratch import materialize
from starcast.sources.small_inputs import repartition_small_input

NEUTRAL_STARS = 3.0

# Score terms are rounded to multiples of 1 / scale, so their sum is independent of row order.
_FIXED_POINT_SCALE = 2.0**44

_BUSINESS_STAT_COLUMNS = ["n_words", "stars", "fold"]


@dataclass(frozen=True)
class WordSettings:
    """Smoothing parameters for word shares and weights.

    Attributes:
        neutral_words: Pseudo-count of zero-weight words added to each business's word count.
        neutral_share: Prior share of an average business added to each word, shrinking its weight.
    """

    neutral_words: float = 20.0
    neutral_share: float = 0.3


DEFAULT_WORD_SETTINGS = WordSettings()


def word_shares(
    tips: DataFrame,
    photos: DataFrame,
    businesses: DataFrame,
    settings: WordSettings = DEFAULT_WORD_SETTINGS,
) -> DataFrame:
    """Return one row per business and ``word``, with its ``share`` and business-level statistics.

    The statistics are ``n_words``, ``fold`` and ``stars`` (null if out of range). ``code`` is a
    numeric surrogate key that replaces the business ID when these rows are shuffled by word.
    """
    texts = repartition_small_input(
        tips.select(BUSINESS, "text").union(photos.select(BUSINESS, "caption"))
    )
    words = texts.select(BUSINESS, explode(tokenize("text", strip=True)).alias("word"))
    # A text's words are shuffled together, so the repeated business ID adds little shuffle data.
    n_buckets = HotKeys.find(texts, [BUSINESS]).split_count([BUSINESS])
    salt = pmod(F.hash("word"), 1 if n_buckets is None else n_buckets)
    words = (
        words.where("word != ''").withColumn("part", salt).repartition(BUSINESS, "part")
    )
    counts = words.groupBy(BUSINESS, "part", "word").count().drop("part")
    counts = materialize(counts.sortWithinPartitions(BUSINESS))
    labels = businesses.select(BUSINESS, "stars").where(
        col("stars").between(MIN_STARS, MAX_STARS)
    )
    totals = counts.groupBy(BUSINESS).agg(F.sum("count").alias("n_words"))
    totals = materialize(totals.withColumn("code", monotonically_increasing_id()))
    business_stats = totals.join(labels, BUSINESS, "left").withColumn(
        "fold", fold_of(BUSINESS)
    )
    share = col("count") / (col("n_words") + settings.neutral_words)
    joined = HotKeys.find(counts, [BUSINESS]).join(counts, business_stats, [BUSINESS])
    return materialize(
        joined.select(
            BUSINESS, "code", *_BUSINESS_STAT_COLUMNS, "word", share.alias("share")
        )
    )


@dataclass(frozen=True)
class WordWeights:
    """The intercept and word weights for each fold, trained on the other folds."""

    intercepts: list[float]
    weights: DataFrame

    @classmethod
    def fit(
        cls, shares: DataFrame, settings: WordSettings = DEFAULT_WORD_SETTINGS
    ) -> WordWeights:
        """Fit on the labelled rows of ``word_shares``."""
        labelled = shares.where("stars IS NOT NULL")
        businesses = _explode_training_folds(
            labelled.select(BUSINESS, "fold", "stars").distinct()
        )
        mean_by_fold = dict(businesses.groupBy("fold").avg("stars").collect())
        means = [mean_by_fold.get(fold, NEUTRAL_STARS) for fold in range(N_FOLDS)]
        weighted_residual = col("share") * (col("stars") - lit(means)[col("fold")])
        training_rows = _explode_training_folds(labelled).withColumn(
            "excess", weighted_residual
        )
        smoothed_share = (F.sum("share") + settings.neutral_share).alias("evidence")
        sums = training_rows.groupBy("fold", "word").agg(
            F.sum("excess").alias("total"), smoothed_share
        )
        sums = materialize(sums)

        def leave_one_out_score(fold: int) -> Column:
            loo_total = (
                f"sums[{fold}].total - share * (stars - {sql_double(means[fold])})"
            )
            term = f"share * try_divide({loo_total}, sums[{fold}].evidence - share)"
            return expr(f"sum({term}) FILTER (WHERE fold != {fold})")

        fold_entries = collect_list(struct("fold", struct("total", "evidence")))
        sums_by_word = sums.groupBy("word").agg(
            map_from_entries(fold_entries).alias("sums")
        )
        moments = (
            HotKeys.find(labelled, ["word"])
            .join(labelled, sums_by_word, ["word"])
            .groupBy("code", "stars")
            .agg(array(*map(leave_one_out_score, range(N_FOLDS))).alias("scores"))
            .select("stars", posexplode("scores").alias("fold", "score"))
            .groupBy("fold")
            .agg(avg("score"), var_pop("score"), covar_pop("score", "stars"))
        )
        intercepts, slopes = list(means), [0.0] * N_FOLDS
        for fold, mean, variance, covariance in moments.collect():
            if variance and variance > EPSILON**2 and covariance > 0:
                slopes[fold] = covariance / variance
                intercepts[fold] -= slopes[fold] * mean
        weight = lit(slopes)[col("fold")] * col("total") / col("evidence")
        return cls(intercepts, sums.select("fold", "word", weight.alias("weight")))

    def intercept_table(self) -> DataFrame:
        """Return one row per ``fold`` with its ``intercept``."""
        fold_intercepts = posexplode(lit(self.intercepts)).alias("fold", "intercept")
        return self.weights.sparkSession.range(1, numPartitions=1).select(
            fold_intercepts
        )

    def score(self, shares: DataFrame) -> DataFrame:
        """Return each business's statistics and ``text_stars``, using the weights for its fold."""
        term = (
            rint(col("share") * col("weight") * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE
        )
        prediction = lit(self.intercepts)[col("fold")] + coalesce(F.sum(term), lit(0))
        weighted = _join_on_word(shares, self.weights, HotKeys.find(shares, ["word"]))
        scores = weighted.groupBy("code", *_BUSINESS_STAT_COLUMNS).agg(
            clamp(prediction).alias("text_stars")
        )
        id_lookup = shares.select("code", BUSINESS).distinct()
        return scores.join(id_lookup, "code").select(
            BUSINESS, *_BUSINESS_STAT_COLUMNS, "text_stars"
        )


def _explode_training_folds(df: DataFrame) -> DataFrame:
    """Replicate each row for every fold except its own, setting ``fold`` to that fold."""
    other_folds = array_remove(lit(list(range(N_FOLDS))), col("fold"))
    return df.withColumn("fold", explode(other_folds))


def _join_on_word(
    shares: DataFrame, weights: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return salted_join(
        shares, weights, ["fold", "word"], hot_keys.split_count(["word"]), "left"
    )
