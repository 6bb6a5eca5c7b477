"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row id key size rank first repeat content digest kept keep_id variant data start score label lot
    count salt copies target col piece length ids spans class_id bucket home path value features
""".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghk", k=rng.randint(2, 7))) for _ in range(n_words)
    )


LONG_TEXT = random_text(0, 40_000)

# Covers nulls in every column, empty and long texts, a duplicate row, and two texts sharing an id.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n ", "en", "b", 4),
    (4, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (5, random_text(1, 60), "de", None, 1),
    (5, random_text(1, 60), "de", None, 1),
    (6, random_text(1, 60), None, "b", 1),
    (7, random_text(2, 60), "de", "é", 1),
    (7, random_text(3, 60), "de", "Z", 1),
    (None, random_text(2, 60), "en", "a", 1),
    (None, random_text(4, 60), "en", "a", 1),
    (-8, f"{LONG_TEXT} and 😀 a tail", "en", "", 1),
    (9, "12 345 !", "en", "b", 8),
]


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts with sequential ids starting at 0."""
    return make_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(3)


def make_edge_case_documents(
    spark: SparkSession, rows: Sequence[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return make_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr("*", *extra_columns)
