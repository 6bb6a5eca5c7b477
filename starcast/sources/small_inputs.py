"""Repartition small inputs that would otherwise leave cores idle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcast.columns import id_columns
from starcast.session import SMALL_INPUT_BYTES, limit

# Below this much compressed input per task, the launch overhead outweighs the extra parallelism.
_MIN_BYTES_PER_TASK = 128 * 1024


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores on its own."""
    spark = df.sparkSession
    size_bytes = _estimated_bytes(df)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes < cores * limit(spark, SMALL_INPUT_BYTES)
        and len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions, *id_columns(df.columns))
    return df
