"""Ingest raw lines into typed tables and quarantine invalid records.

Output and quarantine tables are keyed by ``line_id``, so ingestion is incremental and idempotent:
a new batch adds rows, and reloading a batch adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnull,
    lit,
    map_keys,
)

from starcast.columns import BUSINESS
from starcast.operators.merge import get_latest_records
from starcast.session import run_in_parallel
from starcast.sources.csv_lines import parse_rating_lines
from starcast.sources.json_lines import FEED_FIELDS, read_json_lines
from starcast.sources.lines import accepted, quarantine
from starcast.sources.store import open_store
from starcast.sources.tables import read_table

_LINE_ORDER = ["line_id"]


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw CSV rating lines into the ``ratings`` table, skipping header rows."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "csv_lines"))
    with open_store(spark, output_dir, "ingest_ratings").commit() as commit:
        commit.upsert("ratings", accepted(parsed), _LINE_ORDER)
        quarantine(commit, parsed)
        return commit.read("ratings")


def quarantine_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all raw JSON lines, quarantine the rejected ones and write per-feed counts."""
    validation_results = read_json_lines(spark, data_dir, verdicts_only=True)
    counts = validation_results.groupBy("feed").agg(
        count_if(isnull("reason")).alias("n_accepted"),
        count("reason").alias("n_rejected"),
    )
    with open_store(spark, output_dir, "quarantine_json_lines").commit() as commit:
        run_in_parallel(
            spark,
            lambda: quarantine(commit, validation_results),
            lambda: commit.replace("feed_counts", counts),
        )
        return commit.read("quarantine").drop("raw_line")


def ingest_businesses_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw JSON lines into the ``businesses`` table, keeping the latest record per business.

    All accepted versions are retained in ``business_lines``, so batches may arrive out of order.
    """
    parsed = read_json_lines(spark, data_dir, "business")
    with open_store(spark, output_dir, "ingest_businesses").commit() as commit:
        commit.upsert("business_lines", accepted(parsed), _LINE_ORDER)
        latest_records = get_latest_records(commit.read("business_lines"), BUSINESS)
        commit.replace("businesses", latest_records.select(*FEED_FIELDS["business"]))
        quarantine(commit, parsed)
    return latest_records.select(
        BUSINESS,
        "line_id",
        "versions",
        "review_count",
        "stars",
        "state",
        "is_open",
        "latitude",
        "longitude",
        array_size(map_keys("attributes")).alias("attribute_count"),
    )


def ingest_tips_photos_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw JSON lines into the ``tips`` and ``photos`` tables, leaving text unmodified."""
    parsed = read_json_lines(spark, data_dir, "tip", "photo")
    with open_store(spark, output_dir, "ingest_tips_photos").commit() as commit:
        for feed, table in (("tip", "tips"), ("photo", "photos")):
            records = accepted(parsed.where(col("feed") == feed))
            commit.upsert(
                table, records.select("line_id", *FEED_FIELDS[feed]), _LINE_ORDER
            )
        quarantine(commit, parsed)
        tips, photos = commit.read("tips"), commit.read("photos")
    photos = photos.selectExpr(
        "line_id", "'photo' AS feed", BUSINESS, "photo_id", "caption AS text"
    )
    return photos.unionByName(
        tips.withColumn("feed", lit("tip")), allowMissingColumns=True
    )
