"""Exploratory summaries of profiles, attributes, tip words and features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from starcast.columns import BUSINESS, USER
from starcast.functions.numeric import snap_to_zero, sql_double
from starcast.functions.sentiment import polarity, tokenize
from starcast.operators.evaluation import aggregate_to_rows
from starcast.operators.ratings import filter_labelled
from starcast.operators.scaling import MIN_STDDEV, unpivot_features
from starcast.operators.skew import HotKeys


def value_frequencies(df: DataFrame, value: Column) -> DataFrame:
    """Return each distinct non-null ``value`` with its row count ``n``."""
    values = df.select(value.alias("value")).where("value IS NOT NULL")
    return values.groupBy("value").agg(count("*").alias("n"))


def frequency_mean(frequencies: DataFrame) -> DataFrame:
    """Return the total count, the weighted mean, and the sum of distinct values over the count."""
    return frequencies.selectExpr(
        "coalesce(sum(n), 0) AS n",
        "sum(double(value) * n) / sum(n) AS mean",
        "sum(double(value)) / sum(n) AS distinct_sum_per_row",
    )


def mean_by_category(df: DataFrame, category: Column, measure_col: str) -> DataFrame:
    """Return the row count ``n`` and the ``mean`` of ``measure_col`` per category ``value``."""
    return df.groupBy(category.alias("value")).agg(
        count("*").alias("n"), avg(measure_col).alias("mean")
    )


def attribute_values(businesses: DataFrame) -> DataFrame:
    """Return the business count, share and mean stars for each value of each attribute."""
    attributes = businesses.select(explode("attributes"), "stars").toDF(
        "attribute_name", "attribute_value", "stars"
    )
    value_stats = attributes.groupBy("attribute_name", "attribute_value").agg(
        count("*").alias("n_businesses"), avg("stars").alias("mean_stars")
    )
    # A free-text attribute has about one value per business, too many for one window partition.
    totals = attributes.groupBy("attribute_name").count()
    hot_keys = HotKeys.find(attributes, columns=["attribute_name"])
    return hot_keys.join(value_stats, totals, ["attribute_name"]).selectExpr(
        "attribute_name",
        "attribute_value",
        "n_businesses",
        "n_businesses / count AS share",
        "mean_stars",
    )


def _words(tips: DataFrame) -> DataFrame:
    tokens = tips.select(BUSINESS, explode(tokenize("text", strip=True)).alias("token"))
    return tokens.where("token != ''")


def word_report(
    tips: DataFrame, businesses: DataFrame, min_businesses: int = 5
) -> DataFrame:
    """Return polarity, counts and mean stars for tip words used for ``min_businesses`` or more."""
    token_counts = _words(tips).groupBy("token", BUSINESS).count()
    hot_keys = HotKeys.find(tips, columns=[BUSINESS])
    return (
        hot_keys.join(token_counts, businesses.select(BUSINESS, "stars"), [BUSINESS])
        .groupBy("token")
        .agg(
            polarity(col("token")).alias("polarity"),
            F.sum("count").alias("occurrences"),
            count("*").alias("n_businesses"),
            avg("stars").alias("mean_stars"),
        )
        .where(f"n_businesses >= {min_businesses}")
    )


def frequent_words(
    tips: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the words that make up at least ``min_share`` of tip tokens, using a fixed-size sketch.

    Counts are accurate to within half of ``max_error`` times the total. Every word that reaches
    ``min_share`` is therefore returned, and none that is more than ``max_error`` below it.
    """
    # The frequent-items sketch has an error bound of 3.5 * total / capacity.
    capacity = math.ceil(7 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    top_tokens = _words(tips).selectExpr(
        f"approx_top_k(token, {top_k}, {capacity}) AS top", "count(*) AS total_tokens"
    )
    return top_tokens.selectExpr(
        "inline(top) AS (token, approx_count)", "total_tokens"
    ).where(f"approx_count >= {sql_double(min_share - max_error / 2)} * total_tokens")


def approx_distinct_by_state(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the rating count and approximate distinct user and business counts per state.

    The theta sketch keeps the 2**14 smallest hashes. It is exact up to that many ids, has an error
    of about 0.8% beyond that, and is unaffected by row order or duplicates.
    """
    labelled = filter_labelled(ratings)
    hot_keys = HotKeys.find(labelled, columns=[BUSINESS])

    def estimate_distinct(key: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(key), 14))

    return (
        hot_keys.join(labelled, businesses.select(BUSINESS, "state"), [BUSINESS])
        .groupBy("state")
        .agg(
            count("*").alias("n_ratings"),
            estimate_distinct(USER).alias("approx_users"),
            estimate_distinct(BUSINESS).alias("approx_businesses"),
        )
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each feature's percentiles in one pass, with rank error at most ``n / accuracy``."""
    fractions = ", ".join(sql_double(pct / 100) for pct in percentiles)
    estimates = aggregate_to_rows(
        df,
        (
            {
                "feature": f"'{name}'",
                "n": "count(*)",
                "estimates": f"percentile_approx({name}, array({fractions}), {accuracy})",
            }
            for name in features
        ),
    )
    exploded = estimates.select(
        "*", posexplode(lit(list(percentiles))).alias("i", "pct")
    )
    return exploded.selectExpr("feature", "pct", "n", "estimates[i] AS estimate")


def screen_features(
    train: DataFrame, validation: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's training mean, stddev and correlation with stars, and validation mean.

    The correlation is null if either variable is constant, where ``F.corr`` would divide by zero.
    """

    def stddev_sql(name: str) -> str:
        is_constant = f"stddev_pop({name}) <= {MIN_STDDEV} * abs(avg({name}))"
        return f"if({is_constant}, 0, stddev_pop({name}))"

    stddev_product = f"{stddev_sql('value')} * {stddev_sql('stars')}"
    correlation = f"try_divide(covar_pop(value, stars), {stddev_product})"
    train_stats = (
        unpivot_features(train, features, "stars")
        .groupBy("position")
        .agg(
            avg("value").alias("train_mean"),
            expr(stddev_sql("value")).alias("train_deviation"),
            expr(correlation).alias("correlation"),
        )
    )
    validation_stats = (
        unpivot_features(validation, features)
        .groupBy("position")
        .agg(avg("value").alias("val_mean"))
    )
    feature_names = posexplode(lit(list(features))).alias("position", "feature")
    report = (
        train.sparkSession.range(1, numPartitions=1)
        .select(feature_names)
        .join(train_stats, "position", "left")
        .join(validation_stats, "position", "left")
        .drop("position")
    )
    return report.withColumns(
        {name: snap_to_zero(col(name)) for name in report.columns[1:]}
    )
