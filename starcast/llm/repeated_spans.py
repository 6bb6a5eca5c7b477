"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

Spark shards the corpus so that identical byte windows land in the same shard (``anchors``). Each
shard's suffix array is built in external memory (``induced_sorting``) and used to find all matches
between the shard's excerpts (``shard_matching``).

A passage with too many duplicates for one shard is split across several. Each of those shards
keeps only its own first occurrence, and the remaining occurrences are deduplicated in another pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.anchors import find_shared_excerpts
from starcast.llm.arrays import run_offsets
from starcast.llm.batches import prepare_workers, sanitize_text
from starcast.llm.shard_matching import MATCH_RESULT_SCHEMA, Shard
from starcast.llm.tables import TEXT_KEY, text_key_columns, checkpoint_to_table
from starcast.operators.skew import HotKeys
from starcast.session import get_shuffle_partitions

# Each split pass reduces a passage's duplicates about 1,000-fold, so this handles 10**12 of them.
_MAX_SPLITS = 3


@dataclass(frozen=True)
class SpanSettings:
    """Match length and partitioning settings. Only ``window`` affects the result.

    Attributes:
        window: Minimum length in bytes of a repeated substring to remove; at least 8.
        anchor: Length of the substrings that route windows to shards; at least 8. Shorter values
            produce fewer anchors, while longer ones produce fewer chance matches.
        block_bytes: Bytes of text that a task scans for anchors at a time.
        fan_out: Number of blocks that each block exchanges anchors with directly. With more blocks
            than this, the exchange takes multiple hops: two for up to 64 TiB of text.
        shard_bytes: Target bytes of text per suffix array.
        memory_bytes: Memory limit for each of a shard's queues and tapes before it spills to disk.
    """

    window: int = 50
    anchor: int = 32
    block_bytes: int = 4 << 20
    fan_out: int = 4096
    shard_bytes: int = 2 << 20
    memory_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.anchor) < 8:
            raise ValueError("window and anchor must be at least 8 bytes")
        if self.fan_out < 2:
            raise ValueError("the fan-out must be at least 2")


DEFAULT_SPAN_SETTINGS = SpanSettings()


def remove_repeated_spans(
    docs: DataFrame, settings: SpanSettings = DEFAULT_SPAN_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if a window that covers it also occurs in a document with a
    smaller id. Windows are matched against the original input and never cross document boundaries.
    ``spans`` lists the maximal removed ranges as ``start`` and exclusive ``end``. A span boundary
    may fall inside a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id are not
    deduplicated against each other. Rows with a null id are left intact and excluded from matching.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        *text_key_columns(), sanitize_text().cast("binary").alias("data")
    )
    spans = _merge_spans(_find_repeated_spans(texts, settings))
    # The casts preserve raw bytes. Joining strings takes linear time, unlike folding over binaries.
    kept_expr = """
        binary(array_join(zip_with(
            array_prepend(spans.end, 0L), array_append(spans.start, n_bytes),
            (low, high) -> string(substr(data, int(low + 1), int(high - low)))
        ), ''))
    """
    return (
        texts.join(spans, TEXT_KEY, "left")
        .selectExpr(
            "doc_id",
            "data",
            "bigint(length(data)) n_bytes",
            "nvl(spans, array()) spans",
        )
        .selectExpr("doc_id", "n_bytes", "spans", f"{kept_expr} AS kept")
    )


def _find_repeated_spans(texts: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows."""
    prepare_workers(texts.sparkSession)
    window, span_dfs = settings.window, []
    passages = texts.where(f"doc_id IS NOT NULL AND length(data) >= {window}")
    passages = passages.withColumn("start", expr("0L"))
    anchor = min(settings.anchor, window)
    while True:
        excerpts = find_shared_excerpts(
            passages, window, anchor, settings.block_bytes, settings.fan_out
        )
        sharded_df = _assign_shards(
            checkpoint_to_table(excerpts),
            settings.shard_bytes,
            len(span_dfs) < _MAX_SPLITS,
        )
        match_results = checkpoint_to_table(_match_in_shards(sharded_df, settings))
        span_dfs.append(match_results.where("data IS NULL").drop("data"))
        # Remaining passages share a few anchors across many contexts, so anchor on the full window.
        passages = match_results.where("data IS NOT NULL").drop("end")
        anchor = window
        if passages.isEmpty():
            return reduce(DataFrame.union, span_dfs)


def _assign_shards(
    excerpts: DataFrame, shard_bytes: int, allow_split: bool
) -> DataFrame:
    """Add each excerpt's ``shard``, and a ``split`` flag if its ``home`` key is salted across shards."""
    key_sizes = excerpts.groupBy("home").agg(F.sum(length("data")).alias("n_bytes"))
    is_oversized = lit(allow_split) & (col("n_bytes") > shard_bytes)
    n_bytes, n_oversized = key_sizes.agg(
        F.sum("n_bytes"), count_if(is_oversized)
    ).first()
    oversized_keys = key_sizes.where(is_oversized).selectExpr(
        "home", f"ceil(n_bytes / {shard_bytes}) AS n_parts"
    )
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    joined_df = HotKeys.find(excerpts, ["home"]).look_up(
        excerpts, oversized_keys, "home", n_oversized
    )
    return joined_df.selectExpr(
        *(*TEXT_KEY, "start", "data", "n_parts IS NOT NULL AS split"),
        f"pmod(xxhash64(home, pmod(xxhash64(doc_id), n_parts)), {n_shards}) AS shard",
    )


def _match_in_shards(excerpts: DataFrame, settings: SpanSettings) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch.slice(start, end - start)
            for batch in batches
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy()))
        )
        for _, shard_batches in groupby(
            batch_slices, lambda batch_slice: batch_slice["shard"][0].as_py()
        ):
            yield from Shard(
                shard_batches, settings.window, settings.memory_bytes
            ).verdicts()

    n_partitions = get_shuffle_partitions(excerpts.sparkSession)
    return (
        excerpts.repartitionById(
            n_partitions, (col("shard") % n_partitions).cast("int")
        )
        .sortWithinPartitions("shard", "doc_id")
        .mapInArrow(match_partition, from_arrow_schema(MATCH_RESULT_SCHEMA))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per text."""
    window_spec = Window.partitionBy(TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*TEXT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(TEXT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
