"""Jobs that generate, explain and evaluate collaborative filtering predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from starcast.columns import BUSINESS, PAIR, USER
from starcast.operators import cf_tuning, collaborative, evaluation
from starcast.operators.collaborative import (
    DEFAULT_CF_SETTINGS,
    CFSettings,
    ItemCF,
    predict_item_cf,
)
from starcast.operators.features import business_profile
from starcast.operators.ratings import deduplicate_ratings, filter_labelled
from starcast.operators.recommend import ranking_quality
from starcast.operators.skew import HotKeys
from starcast.sources.csv_lines import parse_pair_lines
from starcast.sources.files import read_pairs, read_ratings, write_predictions
from starcast.sources.lines import accepted, rejected
from starcast.sources.scratch import materialize
from starcast.sources.store import open_store
from starcast.sources.tables import read_table, read_train_and_val


def score_pairs(
    ratings: DataFrame,
    pairs: DataFrame,
    output_dir: str | None = None,
    settings: CFSettings = DEFAULT_CF_SETTINGS,
) -> DataFrame:
    """Score the given pairs from the given ratings and publish the ``scored_pairs`` table."""
    store = open_store(ratings.sparkSession, output_dir, "item_cf")
    return store.replace("scored_pairs", predict_item_cf(ratings, pairs, settings))


def item_cf_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CFSettings = DEFAULT_CF_SETTINGS,
) -> DataFrame:
    """Score all validation pairs with item-based collaborative filtering and publish the result."""
    return score_pairs(*read_train_and_val(spark, data_dir), output_dir, settings)


def predict_cf_from_files(
    spark: SparkSession,
    ratings_csv: str,
    pairs_csv: str,
    output_dir: str | None = None,
    settings: CFSettings = DEFAULT_CF_SETTINGS,
) -> DataFrame:
    """Score the pairs in one CSV file using the ratings in another, and publish the result."""
    ratings = materialize(read_ratings(spark, ratings_csv))
    return score_pairs(
        ratings, materialize(read_pairs(spark, pairs_csv)), output_dir, settings
    )


def score_pairs_file_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: CFSettings = DEFAULT_CF_SETTINGS,
) -> DataFrame:
    """Score pairs from raw CSV lines, publish a predictions CSV and quarantine rejected lines."""
    parsed = parse_pair_lines(read_table(spark, data_dir, "csv_lines"))
    train = read_table(spark, data_dir, "train_ratings")
    pairs = materialize(accepted(parsed))
    with open_store(spark, output_dir, "score_pairs_file").commit() as commit:
        scored = commit.replace("scored_pairs", predict_item_cf(train, pairs, settings))
        write_predictions(scored, commit.folder("predictions"), "cf")
        commit.replace("quarantine", rejected(parsed))
    return scored


def cf_top_ten_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from only the ten most similar businesses that the user has rated."""
    return predict_item_cf(
        *read_train_and_val(spark, data_dir), CFSettings(max_neighbours=10)
    )


def cf_global_centring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with similarities centred on each business's overall mean."""
    settings = CFSettings(centre_on_business=True)
    return predict_item_cf(*read_train_and_val(spark, data_dir), settings)


def cf_strict_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from well-supported similarities only, using the user mean for unseen businesses."""
    settings = CFSettings(
        min_co_raters=3, degenerate=None, cold_business_takes_user_mean=True
    )
    return predict_item_cf(*read_train_and_val(spark, data_dir), settings)


def cf_capped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at lower cost, computing similarities from a sample of 100 businesses per user."""
    return predict_item_cf(
        *read_train_and_val(spark, data_dir), CFSettings(history_sample=100)
    )


def cf_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for the training ratings."""
    return cf_tuning.predict_out_of_fold(read_table(spark, data_dir, "train_ratings"))


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation pairs with an unseen user or business, and their fallback predictions."""
    return collaborative.cold_start_pairs(*read_train_and_val(spark, data_dir))


def ranked_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user's rated businesses that contribute to each prediction, ranked by similarity."""
    train, val = read_train_and_val(spark, data_dir)
    model = ItemCF.fit(train, only_for=val)
    return collaborative.rank_neighbours(model.neighbours(val, placed=True), model.hot)


def cf_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE over a grid of similarity thresholds and shrinkage strengths."""
    return cf_tuning.parameter_sweep(*read_train_and_val(spark, data_dir))


def cf_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signed and absolute prediction errors in one-star bins."""
    train, val = read_train_and_val(spark, data_dir)
    return evaluation.error_histogram(
        predict_item_cf(train, filter_labelled(val), omit=PAIR), "cf"
    )


def _explain_validation_predictions(
    spark: SparkSession, data_dir: str, omit: Sequence[str] = ()
) -> DataFrame:
    train, val = read_train_and_val(spark, data_dir)
    return ItemCF.fit(train, only_for=val).explain(val, omit=omit)


def cf_prediction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its user mean, business mean and weighted neighbour average."""
    return _explain_validation_predictions(spark, data_dir)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE and MAE of collaborative filtering against mean-rating baselines."""
    global_mean = (
        read_table(spark, data_dir, "train_ratings").agg(avg("stars")).scalar()
    )
    scored = (
        _explain_validation_predictions(spark, data_dir, omit=PAIR)
        .withColumn("global_mean", global_mean)
        .withColumns(
            {m: coalesce(m, "global_mean") for m in ("user_mean", "business_mean")}
        )
        .withColumn("both_means", expr("(user_mean + business_mean) / 2"))
    )
    predictors = ("global_mean", "user_mean", "business_mean", "both_means", "cf")
    report = evaluation.compare_predictors(scored, {name: name for name in predictors})
    return report.select("predictor", "n", "rmse", "mae")


def cf_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction error and bias by state, price tier and cold-start type."""
    profiles = business_profile(read_table(spark, data_dir, "businesses"))
    hot_keys = HotKeys.find(
        read_table(spark, data_dir, "val_ratings"), columns=[BUSINESS]
    )
    scored = _explain_validation_predictions(spark, data_dir, omit=[USER])
    enriched = hot_keys.join(
        scored, profiles.select(BUSINESS, "state", "business_price"), [BUSINESS]
    )
    segments = {
        "state": coalesce("state", lit("(none)")),
        "price": zeroifnull("business_price").cast("string"),
        "start": when(isnull("business_mean"), "cold_business")
        .when(isnull("user_mean"), "cold_user")
        .otherwise("warm"),
    }
    return evaluation.error_by_segment(enriched.withColumns(segments), segments)


def cf_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 for the predicted ranking of each user's held-out businesses."""
    train, val = read_train_and_val(spark, data_dir)
    hot_keys = HotKeys.find(val, [USER])
    n_ratings = count("stars").alias("n")
    held_out = deduplicate_ratings(hot_keys.cluster(val, USER))
    eligible_users = held_out.groupBy(USER).agg(n_ratings).where("n >= 2")
    pairs = materialize(hot_keys.join(held_out, eligible_users, [USER], "left_semi"))
    user_counts = pairs.groupBy(USER).agg(n_ratings)
    return user_counts.join(ranking_quality(predict_item_cf(train, pairs), "cf"), USER)
