"""Text file I/O for the inputs (two CSV and five JSON Lines files) and the predictions CSV.

Each file name may refer to a single file or a folder of files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starcast.columns import BUSINESS, PAIR, USER
from starcast.session import run_in_parallel
from starcast.sources.filesystem import Folder
from starcast.sources.tables import SCHEMAS, InputError, SideTables, read_table

CSV_FILES = {"train_ratings": "train.csv", "val_ratings": "val.csv"}
JSON_FILES = {
    "user_profiles": "user.json",
    "businesses": "business.json",
    "tips": "tip.json",
    "photos": "photo.json",
    "checkins": "checkin.json",
}

# In the JSON files, tips have no timestamps and the check-in map is named "time".
_JSON_SCHEMAS = {
    **SCHEMAS,
    "tips": "business_id string, text string",
    "checkins": "business_id string, time map<string,bigint>",
}

# Escape quotes by doubling them (RFC 4180), and preserve whitespace because it is part of an id.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so each must be small enough for a single task.
_ROWS_PER_CSV = 2_000_000

# Compressed files aren't splittable either, and JSON records are larger than CSV rows.
_ROWS_PER_JSON = 250_000


@dataclass(frozen=True)
class InputFiles:
    """All seven inputs of the hybrid model."""

    train: DataFrame
    val: DataFrame
    side: SideTables


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop header rows from a ratings or pairs file.

    Concatenated files contain headers mid-file, which the CSV reader would treat as data.
    """
    has_header_ids = col(USER).eqNullSafe(USER) & col(BUSINESS).eqNullSafe(BUSINESS)
    return df.where(~(has_header_ids & (coalesce("stars", lit("stars")) == "stars")))


def read_ratings(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read ``user_id,business_id,stars`` rows. Stars that aren't a finite number become null.

    ``multiline`` allows line breaks inside quoted ids, but gives each file to a single task.
    """
    reader = spark.read.schema("user_id string, business_id string, stars string")
    df = drop_header_rows(reader.csv(path, multiLine=multiline, **_CSV_OPTIONS))
    stars = col("stars").try_cast("double")
    return df.select(
        *(coalesce(name, lit("")).alias(name) for name in PAIR),
        when(F.abs(stars) < float("inf"), stars).alias("stars"),
    )


def read_pairs(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read ``user_id,business_id`` rows, with or without stars."""
    return read_ratings(spark, path, multiline).select(PAIR)


def read_entities(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of the five side tables from JSON Lines. A malformed record fails the job."""
    df = spark.read.schema(_JSON_SCHEMAS[table]).json(path, mode="FAILFAST")
    return df.withColumnRenamed("time", "time_counts")


def read_input_files(
    spark: SparkSession, folder: str, multiline: bool = False
) -> InputFiles:
    """Read all seven inputs from a folder, or raise ``InputError`` listing the missing ones."""
    input_dir = Folder(spark, folder)
    missing = [
        name for name in {**CSV_FILES, **JSON_FILES}.values() if not input_dir.has(name)
    ]
    if missing:
        raise InputError(f"{folder} lacks these inputs: {', '.join(missing)}")
    train, val = (
        read_ratings(spark, f"{folder}/{name}", multiline)
        for name in CSV_FILES.values()
    )
    side_tables = {
        table: read_entities(spark, f"{folder}/{name}", table)
        for table, name in JSON_FILES.items()
    }
    return InputFiles(train, val, SideTables(**side_tables))


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new folder of CSV files, each with a header."""
    writer = df.write.option("maxRecordsPerFile", _ROWS_PER_CSV)
    writer.csv(path, header=True, compression=compression, **_CSV_OPTIONS)


def write_predictions(
    scored_df: DataFrame, path: str, prediction_col: str = "prediction"
) -> None:
    """Write each row's user, business and predicted stars as CSV."""
    write_csv(scored_df.select(*PAIR, prediction_col), path)


def write_input_files(
    spark: SparkSession, data_dir: str, folder: str, compression: str | None = None
) -> None:
    """Export the seven input tables in the format that ``read_input_files`` expects."""

    def export_table(table: str) -> None:
        df = read_table(spark, data_dir, table)
        if table in CSV_FILES:
            write_csv(df, f"{folder}/{CSV_FILES[table]}", compression)
        else:
            df = df.drop("posted_at", "received_at").withColumnRenamed(
                "time_counts", "time"
            )
            writer = df.write.options(
                maxRecordsPerFile=_ROWS_PER_JSON, ignoreNullFields=False
            )
            writer.json(f"{folder}/{JSON_FILES[table]}", compression=compression)

    run_in_parallel(
        spark, *(partial(export_table, table) for table in [*CSV_FILES, *JSON_FILES])
    )
