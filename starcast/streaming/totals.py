"""Streaming aggregations. No watermark is set because late rows must always be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import BUSINESS
from starcast.operators import activity
from starcast.operators.ratings import entity_means
from starcast.sources.store import open_store
from starcast.sources.tables import stream_table
from starcast.streaming.runner import upsert_streaming_aggregate


def stream_mean_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the mean rating of each user and business as ratings arrive."""
    means = entity_means(stream_table(spark, data_dir, "train_ratings"))
    store = open_store(spark, output_dir, "stream_mean_ratings")
    return upsert_streaming_aggregate(
        means, store, "means", ["side", "entity_id"], interval
    )


def stream_business_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update per-business counts and sentiment scores from the tip and photo streams."""
    totals = activity.sum_metrics_by_business(
        activity.tip_metrics(stream_table(spark, data_dir, "tips")),
        activity.photo_metrics(stream_table(spark, data_dir, "photos")),
    )
    store = open_store(spark, output_dir, "stream_business_activity")
    return upsert_streaming_aggregate(totals, store, "activity", [BUSINESS], interval)


def stream_monthly_tip_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate tip sentiment by business and month posted. Late tips update earlier months."""
    monthly = activity.monthly_tip_sentiment(stream_table(spark, data_dir, "tips"))
    store = open_store(spark, output_dir, "stream_monthly_tip_sentiment")
    return upsert_streaming_aggregate(
        monthly, store, "monthly_sentiment", [BUSINESS, "month_start"], interval
    )
