"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or folder of files."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.filesystem import Folder

_RATINGS_SCHEMA = "user_id string, business_id string, stars double"
_LINES_SCHEMA = "line_id bigint, feed string, file_name string, raw_line string"

SCHEMAS = {
    "train_ratings": _RATINGS_SCHEMA,
    "val_ratings": _RATINGS_SCHEMA,
    "user_profiles": "user_id string, review_count bigint, useful bigint, average_stars double",
    "businesses": (
        "business_id string, review_count bigint, stars double, state string, is_open bigint, "
        "latitude double, longitude double, attributes map<string,string>"
    ),
    "tips": "business_id string, text string, posted_at timestamp, received_at timestamp",
    "photos": "photo_id string, business_id string, caption string",
    "checkins": "business_id string, time_counts map<string,bigint>",
    "csv_lines": _LINES_SCHEMA,
    "json_lines": _LINES_SCHEMA,
}

# Cap the files per micro-batch so that little work is lost if a stream stops during a backlog.
FILES_PER_BATCH = 1000


class InputError(ValueError):
    """Raised when inputs are missing or violate a constraint that the job depends on."""


def _require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise InputError(f"{data_dir} lacks the table {name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    _require_table(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_train_and_val(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training and validation ratings."""
    return read_table(spark, data_dir, "train_ratings"), read_table(
        spark, data_dir, "val_ratings"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    _require_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    # A streaming source only accepts a single file via a glob. The same glob also matches a folder.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


@dataclass(frozen=True)
class SideTables:
    """Side information about users and businesses that supplements the ratings."""

    user_profiles: DataFrame
    businesses: DataFrame
    tips: DataFrame
    photos: DataFrame
    checkins: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> SideTables:
        """Read all five side tables from ``data_dir``."""
        return cls(*(read_table(spark, data_dir, field.name) for field in fields(cls)))
