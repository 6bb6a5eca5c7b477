"""Parse and validate raw JSON lines without failing the job on malformed records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from starcast.columns import BUSINESS, USER
from starcast.functions.outsize_json import (
    may_exceed_parser_limits,
    prune_oversized_json,
)
from starcast.functions.strict_json import (
    as_integer,
    as_map,
    as_number,
    as_text,
    parse_json_fields,
)
from starcast.sources.lines import LINE_COLUMNS, is_blank, status_for
from starcast.sources.scratch import materialize
from starcast.sources.small_inputs import repartition_small_input
from starcast.sources.tables import read_table

# The fields of each feed. The first is the required id; lines without it are rejected.
FEED_FIELDS = {
    "user": (USER, "review_count", "useful", "average_stars"),
    "business": (
        BUSINESS,
        "review_count",
        "stars",
        "state",
        "is_open",
        "latitude",
        "longitude",
        "attributes",
    ),
    "tip": (BUSINESS, "text"),
    "photo": (BUSINESS, "photo_id", "caption"),
    "checkin": (BUSINESS, "time"),
}

# Converters for nullable, strictly typed fields. All other fields accept any value as text.
_TYPED_FIELDS: dict[str, Callable[[Column], Column]] = {
    "review_count": as_integer,
    "useful": as_integer,
    "is_open": as_integer,
    "average_stars": as_number,
    "stars": as_number,
    "latitude": as_number,
    "longitude": as_number,
    "attributes": partial(as_map, convert=as_text),
    "time": partial(as_map, convert=as_integer),
}


def _field_rejection_reason(fields: Sequence[str]) -> Column:
    """Return the reason a JSON object fails validation for these fields, or null if it is valid."""
    type_mismatches = (
        isnotnull(f"members.{name}") & isnull(name)
        for name in fields
        if name in _TYPED_FIELDS
    )
    return when(coalesce(fields[0], lit("")) == "", "no_id").when(
        reduce(or_, type_mismatches, lit(False)), "wrong_type"
    )


def parse_json_lines(lines: DataFrame, *feeds: str) -> DataFrame:
    """Add typed fields, ``status`` and ``reason`` to the lines of the given feeds (default: all).

    A rejected line gets the first matching reason: ``unknown_feed``, ``blank``, ``not_object``,
    ``no_id`` or ``wrong_type``. Spark re-parses the JSON for every filter on these columns, so
    use ``load_json_lines`` when splitting the lines into accepted and rejected records.
    """
    return _parse(lines, feeds, cut_down=True)


def _parse(lines: DataFrame, feeds: Sequence[str], cut_down: bool) -> DataFrame:
    """Parse and validate lines, first pruning oversized JSON if ``cut_down`` is set.

    Without pruning no Python UDF runs, but lines exceeding Spark's parser limits are rejected.
    """
    if feeds:
        lines = lines.where(col("feed").isin(*feeds))
    feeds = feeds or tuple(FEED_FIELDS)
    fields = list(dict.fromkeys(name for feed in feeds for name in FEED_FIELDS[feed]))
    line = col("raw_line")
    if cut_down:
        line = prune_oversized_json(line, fields)
    typed_df = lines.select(
        *LINE_COLUMNS, parse_json_fields(line, fields).alias("members")
    ).withColumns(
        {
            name: _TYPED_FIELDS.get(name, as_text)(col(f"members.{name}"))
            for name in fields
        }
    )
    reason = (
        when(~col("feed").isin(*feeds), "unknown_feed")
        .when(is_blank("raw_line"), "blank")
        .when(isnull("members"), "not_object")
    )
    for feed in feeds:
        reason = reason.when(
            col("feed") == feed, _field_rejection_reason(FEED_FIELDS[feed])
        )
    validated_df = typed_df.withColumn("reason", reason).drop("members")
    return validated_df.withColumn("status", status_for("reason"))


def load_json_lines(
    lines: DataFrame, *feeds: str, verdicts_only: bool = False
) -> DataFrame:
    """Materialize the result of ``parse_json_lines``, keeping raw text only for rejected lines.

    The input is scanned once, without Python UDFs. Rejected lines that may have exceeded the
    parser's size or depth limits are then re-parsed. ``verdicts_only`` omits the typed fields.
    """

    def materialize_parsed(parsed_df: DataFrame) -> DataFrame:
        df = (
            parsed_df.select(*LINE_COLUMNS, "reason", "status")
            if verdicts_only
            else parsed_df
        )
        raw_line = when(isnotnull("reason"), col("raw_line"))
        return materialize(df.withColumn("raw_line", raw_line))

    first_pass_df = materialize_parsed(_parse(lines, feeds, cut_down=False))
    needs_retry = isnotnull("raw_line") & may_exceed_parser_limits(col("raw_line"))
    retry_df = first_pass_df.where(needs_retry)
    if retry_df.isEmpty():
        return first_pass_df
    return first_pass_df.where(~needs_retry).unionByName(
        materialize_parsed(parse_json_lines(retry_df, *feeds))
    )


def read_json_lines(
    spark: SparkSession, data_dir: str, *feeds: str, verdicts_only: bool = False
) -> DataFrame:
    """Read the ``json_lines`` table from ``data_dir`` and parse it with ``load_json_lines``."""
    lines = repartition_small_input(read_table(spark, data_dir, "json_lines"))
    return load_json_lines(lines, *feeds, verdicts_only=verdicts_only)
