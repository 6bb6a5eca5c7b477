"""Aggregate tip, photo and check-in activity per business.

The tip and photo functions also support streaming DataFrames. Input rows are not deduplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    trunc,
    unix_micros,
)

from starcast.columns import BUSINESS
from starcast.functions.attributes import checkin_total
from starcast.functions.sentiment import STANDARD_LEXICON, Lexicon, lexicon_score

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def tip_metrics(
    tips: DataFrame, lexicon: Lexicon = STANDARD_LEXICON, strip: bool = False
) -> DataFrame:
    """Return ``tip_count`` and ``tip_score`` for each tip. Punctuation is kept by default."""
    score = lexicon_score("text", lexicon, strip)
    return tips.select(BUSINESS, lit(1).alias("tip_count"), score.alias("tip_score"))


def photo_metrics(photos: DataFrame, lexicon: Lexicon = STANDARD_LEXICON) -> DataFrame:
    """Return ``photo_count`` and ``photo_score`` for each photo. Punctuation is stripped."""
    score = lexicon_score("caption", lexicon, strip=True)
    return photos.select(
        BUSINESS, lit(1).alias("photo_count"), score.alias("photo_score")
    )


def checkin_metrics(checkins: DataFrame) -> DataFrame:
    """Return ``checkin_total`` for each check-in record."""
    return checkins.select(
        BUSINESS, checkin_total("time_counts").alias("checkin_total")
    )


def sum_metrics_by_business(*metric_dfs: DataFrame) -> DataFrame:
    """Sum metrics per business. A business missing from an input gets 0 in that input's columns.

    Aggregating the union once avoids a separate aggregation per input followed by outer joins.
    """
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    metric_cols = [name for name in combined.columns if name != BUSINESS]
    return combined.groupBy(BUSINESS).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols)
    )


def monthly_tip_sentiment(tips: DataFrame) -> DataFrame:
    """Aggregate tip count and sentiment per business and UTC month, in any session time zone.

    Months are based on ``posted_at``. ``late_count`` counts the tips that arrived more than 24
    hours after they were posted.
    """
    posted_micros = unix_micros("posted_at")
    received_micros = unix_micros("received_at")
    utc_midnight = posted_micros - pmod(posted_micros, lit(_MICROS_PER_DAY))
    utc_day = date_from_unix_date((utc_midnight / _MICROS_PER_DAY).cast("int"))
    return (
        tips.where("posted_at IS NOT NULL")
        .groupBy(BUSINESS, trunc(utc_day, "month").alias("month_start"))
        .agg(
            count("*").alias("tip_count"),
            F.sum(lexicon_score("text")).alias("score"),
            count_if(received_micros - posted_micros > _MICROS_PER_DAY).alias(
                "late_count"
            ),
        )
    )
