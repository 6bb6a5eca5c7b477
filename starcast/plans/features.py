"""Feature engineering jobs: encoded profiles, activity aggregates and the feature matrix."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starcast.columns import BUSINESS, PAIR
from starcast.functions.attributes import state_code
from starcast.functions.sentiment import lexicon_score
from starcast.operators import features
from starcast.operators.activity import (
    sum_metrics_by_business,
    checkin_metrics,
    photo_metrics,
    tip_metrics,
)
from starcast.operators.audit import require_unique_ids
from starcast.operators.features import FEATURES
from starcast.operators.ranking import preview
from starcast.operators.ratings import filter_labelled
from starcast.operators.scaling import Scaler
from starcast.operators.word_weights import (
    DEFAULT_WORD_SETTINGS,
    WordSettings,
    WordWeights,
    word_shares,
)
from starcast.session import run_in_parallel
from starcast.sources.store import open_store
from starcast.sources.tables import SideTables, read_table, read_train_and_val

log = logging.getLogger(__name__)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user features, imputing missing values and deriving two useful-vote ratios."""
    return features.user_features(read_table(spark, data_dir, "user_profiles"))


def business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each business and its attribute map as 19 fields."""
    return features.business_profile(read_table(spark, data_dir, "businesses"))


def business_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's state and the integer code the model uses for it."""
    businesses = read_table(spark, data_dir, "businesses")
    return businesses.select(BUSINESS, "state", state_code("state").alias("state_code"))


def tip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each tip, with and without punctuation stripped."""
    return read_table(spark, data_dir, "tips").select(
        BUSINESS,
        "text",
        lexicon_score("text").alias("score"),
        lexicon_score("text", strip=True).alias("stripped_score"),
    )


def tip_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip count and total tip sentiment score per business."""
    totals = sum_metrics_by_business(tip_metrics(read_table(spark, data_dir, "tips")))
    return totals.withColumnRenamed("tip_score", "score")


def photo_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photo count and total caption sentiment score per business."""
    totals = sum_metrics_by_business(
        photo_metrics(read_table(spark, data_dir, "photos"))
    )
    return totals.withColumnRenamed("photo_score", "score")


def checkin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each business's check-ins over all weekdays and hours."""
    return checkin_metrics(read_table(spark, data_dir, "checkins")).toDF(
        BUSINESS, "total"
    )


def top_checkin_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five businesses with the most check-ins."""
    return preview(checkin_totals(spark, data_dir), [desc("total"), BUSINESS])


def imputation_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means used to impute missing user and business values."""
    users = read_table(spark, data_dir, "user_profiles")
    return features.imputation_means(users, read_table(spark, data_dir, "businesses"))


def optional_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business features excluded from the standard model, for use in experiments."""
    tables = (
        read_table(spark, data_dir, name) for name in ("businesses", "tips", "photos")
    )
    return features.optional_features(*tables)


def feature_matrix_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 26-feature training and validation matrices and a five-row preview."""
    side_tables = SideTables.read(spark, data_dir)
    require_unique_ids(side_tables)
    train, val = features.feature_matrices(
        *read_train_and_val(spark, data_dir), side_tables
    )
    with open_store(spark, output_dir, "feature_matrix").commit() as commit:
        train, val = run_in_parallel(
            spark,
            partial(commit.replace, "train_features", train),
            partial(commit.replace, "val_features", val),
        )
        for row in commit.replace(
            "preview", preview(train, [*PAIR, "stars"])
        ).collect():
            log.info("training row %s", row.asDict())
    return train.union(val)


def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the feature matrix to z-scores and save the fitted scaler for later scoring."""
    side_tables = SideTables.read(spark, data_dir)
    train, val = features.feature_matrices(
        *read_train_and_val(spark, data_dir), side_tables
    )
    scaler = Scaler.fit(filter_labelled(train), FEATURES)
    with open_store(spark, output_dir, "standardized_features").commit() as commit:
        scaler.save(spark, commit.folder("scaler"))
    return scaler.standardize(train.union(val))


def learned_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WordSettings = DEFAULT_WORD_SETTINGS,
) -> DataFrame:
    """Fit word weights on tips and captions, and write a sentiment score for each business.

    ``text_stars`` is predicted out of fold, so it can be used as a feature without target leakage.
    Each fold's ``word_weights`` and ``intercepts`` are written alongside ``business_scores``.
    """
    tables = (
        read_table(spark, data_dir, name) for name in ("tips", "photos", "businesses")
    )
    term_frequencies = word_shares(*tables, settings)
    model = WordWeights.fit(term_frequencies, settings)
    with open_store(spark, output_dir, "learned_sentiment").commit() as commit:
        commit.replace("word_weights", model.weights)
        commit.replace("intercepts", model.intercept_table())
        return commit.replace("business_scores", model.score(term_frequencies))
