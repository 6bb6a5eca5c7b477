"""Streaming digests of texts that are too large for one row and are stored as ordered chunks.

SHA-256 can't be parallelized across tasks, and Spark's ``sha2`` needs its whole input in memory.
Instead, each text's chunks are sorted, which can spill to disk, and hashed incrementally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from starcast.llm.batches import prepare_workers


def running_sha256(
    chunks: DataFrame, key_col: str, order_col: str, digest_cols: Mapping[str, str]
) -> DataFrame:
    """Return hex digests per ``key_col`` of each column's chunks, concatenated in ``order_col`` order.

    ``digest_cols`` maps each input column to its output digest column. Null chunks are treated as
    empty, null keys form their own group, and empty input returns no rows.
    """
    prepare_workers(chunks.sparkSession)
    schema = chunks.select(
        key_col, *(lit("").alias(name) for name in digest_cols.values())
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(rows, itemgetter(key_col)):
            hashers = {column: hashlib.sha256() for column in digest_cols}
            for row in group:
                for column, hasher in hashers.items():
                    hasher.update(row[column] or b"")
            digests = {
                digest_cols[column]: hasher.hexdigest()
                for column, hasher in hashers.items()
            }
            yield pa.RecordBatch.from_pylist([{key_col: key, **digests}], arrow_schema)

    binary_df = chunks.select(
        key_col, order_col, *(col(column).cast("binary") for column in digest_cols)
    )
    return (
        binary_df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(hash_partition, schema)
    )
