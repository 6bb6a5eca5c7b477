"""Exploratory reports on the input data, and the pre-training data quality audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.columns import BUSINESS
from starcast.functions.attributes import attire_level, noise_level
from starcast.functions.sentiment import EXPLORATORY_LEXICON
from starcast.operators import profiling
from starcast.operators.activity import (
    sum_metrics_by_business,
    checkin_metrics,
    photo_metrics,
    tip_metrics,
)
from starcast.operators.audit import integrity_audit
from starcast.operators.features import FEATURES, FeatureTables, feature_matrices
from starcast.operators.ratings import filter_labelled
from starcast.sources.small_inputs import repartition_small_input
from starcast.sources.store import open_store
from starcast.sources.tables import SideTables, read_table, read_train_and_val


def _format_section(name: str, df: DataFrame, metric_expr: str = "NULL") -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS section",
        "string(value) AS label",
        "n",
        f"double({metric_expr}) AS figure",
    )


def profiling_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of useful-vote and noise-level distributions, and mean stars by attire."""
    users = read_table(spark, data_dir, "user_profiles")
    businesses = read_table(spark, data_dir, "businesses")
    useful_counts = profiling.value_frequencies(users, col("useful"))
    useful_summary = (
        profiling.frequency_mean(useful_counts)
        .withColumnRenamed("distinct_sum_per_row", "distinct_sum_per_user")
        .unpivot("n", None, "value", "figure")
    )
    noise_counts = profiling.value_frequencies(
        businesses, noise_level("attributes", default=0)
    )
    stars_by_attire = profiling.mean_by_category(
        businesses, attire_level("attributes"), "stars"
    )
    sections = [
        _format_section("useful", useful_counts),
        _format_section("useful_summary", useful_summary, "figure"),
        _format_section("noise", noise_counts),
        _format_section("attire", stars_by_attire, "mean"),
    ]
    store = open_store(spark, output_dir, "profiling")
    return store.replace("profile_report", reduce(DataFrame.union, sections))


def exploration_activity_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-business sentiment (exploratory lexicon), photo counts and check-in totals."""
    report = sum_metrics_by_business(
        tip_metrics(
            read_table(spark, data_dir, "tips"), EXPLORATORY_LEXICON, strip=True
        ),
        photo_metrics(read_table(spark, data_dir, "photos"), EXPLORATORY_LEXICON),
        checkin_metrics(read_table(spark, data_dir, "checkins")),
    ).select(BUSINESS, "tip_score", "photo_score", "photo_count", "checkin_total")
    return open_store(spark, output_dir, "exploration_activity").replace(
        "activity_report", report
    )


def input_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write counts of null ratings, duplicate keys, unknown IDs and leaked validation pairs."""
    report = integrity_audit(
        *read_train_and_val(spark, data_dir), SideTables.read(spark, data_dir)
    )
    return open_store(spark, output_dir, "integrity_audit").replace("audit", report)


def attribute_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequency and mean stars per attribute value, to find misspellings or new features."""
    return profiling.attribute_values(read_table(spark, data_dir, "businesses"))


def lexicon_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and mean business rating of each common tip word."""
    tips = repartition_small_input(read_table(spark, data_dir, "tips"))
    return profiling.word_report(tips, read_table(spark, data_dir, "businesses"))


def approx_frequent_tip_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that each make up at least 0.5% of tip tokens, as sentiment lexicon candidates."""
    return profiling.frequent_words(read_table(spark, data_dir, "tips"))


def approx_raters_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and business counts per state in the training ratings."""
    train = read_table(spark, data_dir, "train_ratings")
    return profiling.approx_distinct_by_state(
        train, read_table(spark, data_dir, "businesses")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each feature, to inspect tails and outliers before training."""
    train = filter_labelled(read_table(spark, data_dir, "train_ratings"))
    matrix = FeatureTables.build(SideTables.read(spark, data_dir)).attach(train)
    return profiling.feature_quantiles(matrix, FEATURES)


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standard deviation, label correlation and drift to identify uninformative features."""
    side_tables = SideTables.read(spark, data_dir)
    train, val = feature_matrices(*read_train_and_val(spark, data_dir), side_tables)
    return profiling.screen_features(filter_labelled(train), val, FEATURES)
