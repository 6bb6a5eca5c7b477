"""Find near-duplicate candidates in large buckets by prefix filtering (Xiao and others, 2008).

Documents that share boilerplate hash to the same buckets without being near-duplicates. Sort the
shingles of all bags in one global order, rarest first, treating repeated occurrences as distinct
shingles. The overlap of two bags is then bounded by the suffix of either bag that starts at their
first common shingle. Near-duplicates must overlap in most of the bag, so that shingle lies in a
short *prefix* of both. Boilerplate sorts last and falls outside the prefixes. The filter has no
false negatives and its cost is linear.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    inline,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm.bag_minhash import ShingleBags
from starcast.llm.batches import apply_text_udf
from starcast.llm.near_links import NearDedupSettings
from starcast.llm.tables import TEXT_KEY, checkpoint_to_table
from starcast.operators.skew import HotKeys


def group_by_prefix(
    texts_df: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the members of small groups, keyed by ``bucket``, and the texts in oversized groups.

    ``texts_df`` has one row per distinct text, with its key, ``size`` and ``class_id``. Any two
    near-duplicates from different classes either share a small group or are both in the second
    result.
    """
    prefixes_df, hot_keys = _prefixes(texts_df, settings)
    bounds_df = prefixes_df.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    eligible_df = hot_keys.join(prefixes_df, bounds_df, ["shingle"]).where(
        "reach >= smallest AND size <= furthest"
    )
    eligible_df = checkpoint_to_table(
        eligible_df.select(*TEXT_KEY, "size", "class_id", "shingle")
    )
    groups_df = eligible_df.groupBy("shingle").agg(
        (F.min("class_id") != F.max("class_id")).alias("is_mixed"),
        settings.parts_for(count("*"), F.sum("size")).alias("n_parts"),
    )
    members_df = checkpoint_to_table(
        hot_keys.join(eligible_df, groups_df.where("is_mixed"), ["shingle"], "inner")
    )

    # A shared passage produces many shingles with identical members, so deduplicate the groups.
    member_keys = sort_array(collect_list(struct(*TEXT_KEY))).alias("keys")
    small_groups_df = (
        members_df.where("n_parts = 1")
        .groupBy("shingle")
        .agg(member_keys)
        .select("keys")
        .distinct()
    )
    return (
        small_groups_df.select(xxhash64("keys").alias("bucket"), inline("keys")),
        members_df.where("n_parts > 1").select(TEXT_KEY).distinct(),
    )


def _prefixes(
    texts_df: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, HotKeys]:
    """Return one row per non-unique ``shingle`` in each text's prefix, and the hot shingle keys.

    ``reach`` is the maximum size of a near-duplicate for which this is the first common shingle.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        bags = ShingleBags.of(texts, settings.shingle_words)
        return pa.ListArray.from_arrays(bags.offsets, bags.occurrences().view(np.int64))

    shingles = apply_text_udf(col("text"), extract_shingles, pa.list_(pa.int64()))
    metadata_cols = [*TEXT_KEY, "size", "class_id"]
    shingles_df = checkpoint_to_table(
        texts_df.select(*metadata_cols, explode_outer(shingles).alias("shingle"))
    )
    shared_counts_df = checkpoint_to_table(
        shingles_df.groupBy("shingle").count().where("count > 1")
    )
    hot_keys = HotKeys.from_counts(shared_counts_df, "shingle", "count")

    by_frequency_desc = Window.partitionBy(TEXT_KEY).orderBy(
        desc("count"), desc("shingle")
    )
    threshold = settings.threshold - 1e-9
    prefixes_df = (
        hot_keys.join(shingles_df, shared_counts_df, ["shingle"], "inner")
        .withColumn("rest", row_number().over(by_frequency_desc))
        .where(col("rest") >= threshold * col("size"))
        .withColumn("reach", col("rest") * (1 + 1 / threshold) - col("size"))
    )
    return (
        checkpoint_to_table(prefixes_df.select(*metadata_cols, "shingle", "reach")),
        hot_keys,
    )
