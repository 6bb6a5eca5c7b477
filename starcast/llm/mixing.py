"""Resample the sources of a corpus to target weights using Pareto order sampling (Rosen, 1997).

If a source's target is 2.3 times its word count, every document is included at least twice. The
remaining 0.3 is a sample without replacement, whose size is fixed in words. Documents are ranked by
their random odds ``u / (1 - u)`` divided by their inclusion odds, and selected in ascending order
until the sample reaches that size. This reduces to one cutoff per source, so texts only need to be
shuffled to number duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    least,
    lit,
    ln,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starcast.llm.tables import DuplicateKeyIndexer, null_safe_key, checkpoint_to_table
from starcast.operators.ranking import number_rows_by_range
from starcast.operators.skew import HotKeys

# Scale of the logarithmic ranks. One unit holds at most about 1/65,536 of a source's rows.
_UNITS_PER_LOG = 1 << 14

# Sort order for assigning random draws to rows with the same id and text.
_DUPLICATE_SORT_COLUMNS = ("key", "log_odds")

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size of the mix and how documents are sampled.

    Attributes:
        share: Size of the mix, as a fraction of the total word count.
        max_copies: Maximum upsampling factor for any source or document.
        inclusion_odds: SQL expression over a document's ``size`` and its columns as the struct
            ``row``. The odds of being sampled are proportional to it, and zero if it is null or not
            positive. The default slightly favors longer documents over fragments.
        seed: Random seed for sampling.
    """

    share: float = 1.0
    max_copies: int = 3
    inclusion_odds: str = "log1p(size)"
    seed: int = 0


DEFAULT_MIX_SETTINGS = MixSettings()


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = DEFAULT_MIX_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``source`` per row.

    Sizes are word counts. ``weights`` is either a mapping from source to weight, with zero for
    unlisted sources, or a sequence assigned round-robin to the sources in code point order, null
    last. Each source's target is proportional to its weight. Any excess over a source's cap is
    redistributed to the others by weight. The words sampled from a source differ from its target by
    at most half a document.

    A null source is treated like any other source. A null or empty text has no words and gets only
    the guaranteed copies. Texts are never truncated. Every row gets its own random draw, even if it
    is a duplicate or has no id. Other columns are ignored, and an empty input returns no rows.
    """
    doc_stats = checkpoint_to_table(_measured(docs, settings).drop("row"))
    ranked_df = _with_sampling_rank(
        DuplicateKeyIndexer.find(doc_stats, "lot").number(
            doc_stats, _DUPLICATE_SORT_COLUMNS, "repeat"
        )
    )
    plan_df = _with_copies(ranked_df, _compute_quotas(ranked_df, weights, settings))
    return plan_df.select("doc_id", "size", "source_size", "target", "copies", "source")


def mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = DEFAULT_MIX_SETTINGS
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` from ``plan_mix``, with all columns unchanged."""
    docs_with_stats = _measured(docs, settings)
    doc_stats = checkpoint_to_table(
        docs_with_stats.select("key", "size", "log_odds", "lot")
    )
    indexer = DuplicateKeyIndexer.find(doc_stats, "lot")
    quotas = _compute_quotas(
        _with_sampling_rank(
            indexer.number(doc_stats, _DUPLICATE_SORT_COLUMNS, "repeat")
        ),
        weights,
        settings,
    )
    sort_columns = [*_DUPLICATE_SORT_COLUMNS, xxhash64(col("row").cast("string"))]
    plan_df = _with_copies(
        _with_sampling_rank(indexer.number(docs_with_stats, sort_columns, "repeat")),
        quotas,
    )
    return plan_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _measured(docs: DataFrame, settings: MixSettings) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(
        *(
            "doc_id",
            "source",
            null_safe_key("source").alias("key"),
            struct("*").alias("row"),
        ),
        word_count.cast("bigint").alias("size"),
        xxhash64(lit(settings.seed), "doc_id", "text").alias("lot"),
    ).withColumn("log_odds", expr(f"ln({settings.inclusion_odds})"))


def _with_sampling_rank(numbered_df: DataFrame) -> DataFrame:
    row_hash = expr("if(repeat = 0, lot, xxhash64(lot, repeat))")
    u = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    return numbered_df.withColumn(
        "rank", (ln(u / (1 - u)) - col("log_odds")) * _UNITS_PER_LOG
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        weights_df = weights_df.select(null_safe_key("source").alias("key"), "weight")
        return sources.join(weights_df, "key", "left").fillna(0.0, ["weight"])
    weight_array = lit([float(weight) for weight in weights])
    numbered_df = number_rows_by_range(sources, [], ["key"], "place")
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn("weight", weight_array[weight_index]).drop("place")


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until uncapped sources fill the mix."""
    max_words = col("source_size") * settings.max_copies
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_words
        n_capped, capped_words, uncapped_weight, total_words = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            F.sum("source_size"),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (total_words * settings.share - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _compute_quotas(
    ranked_df: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target``, guaranteed copies (``certain``) and rank ``cutoff``."""
    sources = ranked_df.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    sources = _with_targets(
        checkpoint_to_table(_with_weights(sources, weights)), settings
    )
    sources = sources.withColumn(
        "certain", expr("int(nvl(try_divide(target, source_size), 0))")
    )
    sample_sizes = sources.selectExpr("key", "target - certain * source_size AS wanted")
    cutoffs = _compute_cutoffs(
        ranked_df.where("rank IS NOT NULL"), sample_sizes.where("wanted > 0")
    )
    return checkpoint_to_table(sources.join(cutoffs, "key", "left"))


def _compute_cutoffs(ranked_df: DataFrame, sample_sizes: DataFrame) -> DataFrame:
    """Find each source's rank cutoff, below which the word count is closest to ``wanted``.

    This avoids sorting a whole source. One histogram locates the 256-unit bin containing the
    cutoff, a second locates the unit within that bin, and only that unit's ranks are sorted.
    """

    def build_histogram(
        cutoff_bins: DataFrame, parent_bin_expr: str, bin_expr: str
    ) -> DataFrame:
        binned_df = ranked_df.selectExpr(
            "key", "size", f"{parent_bin_expr} AS whole", f"{bin_expr} AS part"
        )
        histogram = (
            binned_df.join(cutoff_bins, ["key", "whole"])
            if bin_expr == "rank"
            else binned_df
        )
        histogram = histogram.groupBy("key", "whole", "part").agg(
            F.sum("size").alias("words")
        )
        window = Window.partitionBy("key").orderBy("part")
        return histogram.join(cutoff_bins, ["key", "whole"]).withColumns(
            {
                "wanted": col("wanted") - F.sum("words").over(window) + col("words"),
                "is_last": lead("part").over(window).isNull(),
            }
        )

    cutoff_bins, parent_bin_expr = sample_sizes.withColumn("whole", lit(0)), "0"
    for bin_expr in ("floor(rank / 256)", "floor(rank)"):
        refined_bins = build_histogram(cutoff_bins, parent_bin_expr, bin_expr).where(
            "wanted > 0 AND (wanted <= words OR is_last)"
        )
        cutoff_bins, parent_bin_expr = (
            checkpoint_to_table(
                refined_bins.selectExpr("key", "part AS whole", "wanted")
            ),
            bin_expr,
        )
    first_excluded_rank = expr("min(if(words > 2 * wanted, part, whole + 1)) AS cutoff")
    return (
        build_histogram(cutoff_bins, parent_bin_expr, "rank")
        .groupBy("key")
        .agg(first_excluded_rank)
    )


def _with_copies(ranked_df: DataFrame, quotas: DataFrame) -> DataFrame:
    joined_df = HotKeys.from_counts(quotas, "key", "n").look_up(
        ranked_df, quotas, "key", quotas.count()
    )
    return joined_df.withColumn("copies", expr("certain + if(rank < cutoff, 1, 0)"))
