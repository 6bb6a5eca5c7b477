"""Streaming jobs that merge incoming ratings and check-in records into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from starcast.columns import BUSINESS, BUSINESS_PAIR
from starcast.functions.attributes import checkin_total
from starcast.operators.merge import (
    add_to_totals,
    filter_newer_than_stored,
    get_latest_records,
    add_null_line_id,
)
from starcast.operators.similarity_updates import (
    store_similarities,
    update_similarities,
)
from starcast.sources.csv_lines import parse_rating_lines
from starcast.sources.json_lines import load_json_lines
from starcast.sources.lines import ACCEPTED, HEADER, REJECTED, accepted, rejected
from starcast.sources.scratch import materialize
from starcast.sources.store import Commit, open_store
from starcast.sources.tables import read_table, stream_table
from starcast.streaming.runner import run_stream


def _load_rating_lines(commit: Commit, parsed: DataFrame) -> None:
    parsed = materialize(parsed)
    commit.append("ratings", accepted(parsed, "file_name"))
    commit.append("quarantine", rejected(parsed))
    count_columns = {
        "n_headers": HEADER,
        "n_accepted": ACCEPTED,
        "n_rejected": REJECTED,
    }
    file_stats_df = parsed.groupBy("file_name").agg(
        *(
            count_if(col("status") == status).alias(name)
            for name, status in count_columns.items()
        ),
        zeroifnull(F.sum("stars")).alias("stars_sum"),
    )
    key = ["file_name"]
    commit.upsert(
        "receipts", add_to_totals(commit.find("receipts"), file_stats_df, key), key
    )


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming rating lines, quarantine invalid ones and return per-file load statistics."""
    store = open_store(spark, output_dir, "stream_ingest_ratings")
    parsed = parse_rating_lines(stream_table(spark, data_dir, "csv_lines"))
    run_stream(parsed, store, _load_rating_lines, interval)
    return store.read("receipts")


def _checkin_totals(df: DataFrame, counts_col: str) -> DataFrame:
    return df.select(BUSINESS, "line_id", checkin_total(counts_col).alias("total"))


def _merge_checkin_lines(commit: Commit, lines: DataFrame) -> None:
    parsed = load_json_lines(lines, "checkin")
    latest_df = get_latest_records(_checkin_totals(accepted(parsed), "time"), BUSINESS)
    updates_df = filter_newer_than_stored(
        commit.read("checkin_totals"), latest_df, BUSINESS
    )
    commit.upsert("checkin_totals", updates_df, [BUSINESS])
    commit.append("quarantine", rejected(parsed))


def stream_checkin_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert check-in records into the stored totals, keeping the latest record per business."""
    store = open_store(spark, output_dir, "stream_checkin_upsert")
    checkins = add_null_line_id(read_table(spark, data_dir, "checkins"))
    store.read_or_create("checkin_totals", _checkin_totals(checkins, "time_counts"))
    run_stream(
        stream_table(spark, data_dir, "json_lines"),
        store,
        _merge_checkin_lines,
        interval,
    )
    return store.read("checkin_totals")


def _merge_ratings(commit: Commit, ratings: DataFrame) -> None:
    if "similarities" in commit.outputs:
        update_similarities(commit, ratings)
    else:
        store_similarities(commit, ratings)


def stream_item_similarity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update item similarities from new ratings and increases to existing ratings."""
    store = open_store(spark, output_dir, "stream_item_similarity")
    run_stream(
        stream_table(spark, data_dir, "train_ratings"), store, _merge_ratings, interval
    )
    return store.read("similarities").select(*BUSINESS_PAIR, "co_raters", "similarity")
