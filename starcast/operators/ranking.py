"""Row numbering and top-k selection that avoid sorting a skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from starcast.operators.skew import HotKeys
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import materialize


def _row_number(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    return df.withColumn("place", _row_number(keys, order_by)).where(f"place <= {k}")


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in sort order, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size.

    Groups whose first key is hot are numbered in parallel; the rest use a plain window.
    """
    row_number = _row_number(keys, order_by).cast("bigint")
    splits = hot_keys.split_count(keys[:1])
    if splits is None:
        return df.withColumn(output_col, row_number)
    unskewed = df.where(splits == 1).withColumn(output_col, row_number)
    return unskewed.unionByName(
        number_rows_by_range(df.where(splits > 1), keys, order_by, output_col)
    )


def number_rows_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Range-partition the rows, number them per partition and offset by earlier partitions' counts.

    The source partition id breaks ties, so even exact duplicates are spread across ranges. Range
    boundaries are sampled, so the partitioned rows are materialized to keep the counts and the row
    numbers consistent.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    with_source_id = df.withColumn("_slice", spark_partition_id())
    partitioned = with_source_id.repartitionByRange(
        n_partitions, *keys, *order_by, "_slice"
    )
    with_range_id = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    range_key = [*keys, "_slice"]
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("_slice"))
    range_counts = with_range_id.groupBy(range_key).count()
    offsets = range_counts.select(
        *range_key, (running_total - col("count")).alias("_start")
    )
    return (
        with_range_id.repartition(n_partitions, *range_key)
        .join(offsets, range_key)
        .withColumn(output_col, col("_start") + _row_number(range_key, order_by))
        .drop("_slice", "_start")
    )
