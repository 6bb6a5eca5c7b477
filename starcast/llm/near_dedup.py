"""Cluster near-duplicate documents using BagMinHash, LSH banding and exact verification.

1. Compute a signature for each text, and keep one representative per distinct bag of shingles.
2. Bucket the representatives that match in a band. Large buckets are split into partitions, and the
   bucket's shortest text is replicated to each, so a bare template links the texts derived from it.
3. Screen each partition by signature, and verify the remaining candidates against their texts.
4. By then, a large group of near-duplicates forms one cluster. Compare the other members of its
   bucket with the whole bucket, in tiles.
5. If there are many such members, as with shared boilerplate, the tile count would be quadratic. An
   exact prefix filter first removes the documents whose possible matches it can fully enumerate.

No candidate pair is missed, and both kinds of large bucket take work proportional to their size.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from starcast.llm.arrays import hash_integers
from starcast.llm.bag_minhash import ShingleBags, compute_signatures
from starcast.llm.batches import to_binary_array, apply_text_udf, sanitize_text
from starcast.llm.components import find_connected_components
from starcast.llm.near_links import NO_BAND, TILE_KEY, NearDedupSettings, TileComparer
from starcast.llm.prefix_filter import group_by_prefix
from starcast.llm.tables import TEXT_KEY, text_key_columns, checkpoint_to_table
from starcast.operators.skew import HotKeys
from starcast.session import get_shuffle_partitions

DEFAULT_NEAR_DEDUP_SETTINGS = NearDedupSettings()

_SKETCH_TYPE = pa.struct(
    {"bag": pa.string(), "size": pa.int64(), "signature": pa.binary()}
)


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = DEFAULT_NEAR_DEDUP_SETTINGS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    Two documents are linked if their bags of lowercased word shingles have a weighted Jaccard
    similarity of at least the threshold. A cluster is a connected component. Its ``class_id`` is
    its smallest document id, and that document is kept.

    Texts are never truncated. A text shorter than one shingle only matches texts with the same
    words, so null, empty and blank texts form one cluster. Rows with the same id are one document,
    linked through any of their texts, and rows with a null id are dropped. Other columns are
    ignored, and an empty input returns no rows.
    """
    doc_ids = docs.select(text_key_columns()[0]).dropna().distinct()
    roots = _find_cluster_roots(docs, settings)
    cluster_sizes = (
        roots.groupBy("root")
        .count()
        .selectExpr("root AS class_id", "count + 1 AS class_size")
    )
    cluster_sizes = checkpoint_to_table(cluster_sizes)
    assignments = _with_class_id(doc_ids, roots)
    joined_df = HotKeys.from_counts(cluster_sizes, "class_id", "class_size").join(
        assignments, cluster_sizes, ["class_id"]
    )
    return joined_df.selectExpr(
        "doc_id",
        "class_id",
        "coalesce(class_size, 1) AS class_size",
        "doc_id = class_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = DEFAULT_NEAR_DEDUP_SETTINGS
) -> DataFrame:
    """Return the rows of the documents ``find_near_duplicates`` keeps, with all columns unchanged.

    Rows with the same id and text are returned once. Rows with a null id only undergo this exact
    deduplication.
    """
    duplicate_ids = _find_cluster_roots(docs, settings).selectExpr("node AS doc_id")
    retained_df = docs.select(*text_key_columns(), struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy(TEXT_KEY).orderBy("doc_id"))
    return (
        retained_df.withColumn("repeat", row_number).where("repeat = 1").select("row.*")
    )


def _find_cluster_roots(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return ``node`` and ``root`` for each document that isn't the root of its cluster."""
    texts = docs.select(*text_key_columns(), sanitize_text().alias("text")).where(
        "doc_id IS NOT NULL"
    )
    sketches = texts.withColumn("sketch", _compute_sketch(settings)).select(
        *TEXT_KEY, "sketch.*"
    )
    representatives, duplicate_edges = _deduplicate_bags(checkpoint_to_table(sketches))
    members, hot = _assign_lsh_buckets(representatives, settings)
    roots = find_connected_components(
        duplicate_edges.union(
            _verified_links(_build_partition_tiles(members), texts, settings)
        )
    )

    split_bucket_members = members.where("n_parts > 1")
    if split_bucket_members.isEmpty():
        return roots
    tiles = _build_cross_partition_tiles(
        _with_class_id(split_bucket_members, roots), hot, texts, settings
    )
    cross_partition_edges = checkpoint_to_table(_verified_links(tiles, texts, settings))
    return (
        roots
        if cross_partition_edges.isEmpty()
        else find_connected_components(roots.union(cross_partition_edges))
    )


def _with_class_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = df.join(roots.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined_df.withColumn("class_id", coalesce("class_id", "doc_id"))


def _compute_sketch(settings: NearDedupSettings) -> Column:
    """Return the shingle bag's 128-bit digest, its size, and one byte per signature component."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        bags = ShingleBags.of(texts, settings.shingle_words)
        signatures = compute_signatures(bags, settings.n_components, settings.seed)
        packed_signatures = to_binary_array(
            hash_integers(signatures.view(np.uint64)).astype(np.uint8)
        )
        digests = [
            xxhash.xxh3_128_hexdigest(bags.shingles[start:end])
            for start, end in pairwise(bags.offsets)
        ]
        return pa.StructArray.from_arrays(
            [digests, bags.sizes, packed_signatures], type=_SKETCH_TYPE
        )

    return apply_text_udf(col("text"), sketch_batch, _SKETCH_TYPE)


def _deduplicate_bags(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first document per shingle bag, and edges (``a``, ``b``) from duplicates to it."""
    representative = F.min(struct(*TEXT_KEY, "size", "signature")).alias("first")
    bags = sketches.groupBy("bag").agg(representative, count("*").alias("n_copies"))
    bags = checkpoint_to_table(bags.select("bag", "n_copies", "first.*"))
    duplicate_bags = bags.where("n_copies > 1").selectExpr("bag", "doc_id AS b")
    hot = HotKeys.from_counts(bags, "bag", "n_copies")
    duplicate_edges = hot.join(
        sketches.selectExpr("bag", "doc_id AS a"), duplicate_bags, ["bag"], "inner"
    )
    return bags.drop("bag", "n_copies"), duplicate_edges.select("a", "b")


def _assign_lsh_buckets(
    representatives: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, HotKeys]:
    """Return one row per document and band, excluding singleton buckets, and the hot bucket keys."""
    band = F.expr(f"explode(sequence(0, {settings.n_bands - 1}))")
    band_width = settings.band_rows
    band_signature = F.expr(f"substr(signature, band * {band_width} + 1, {band_width})")
    banded_df = representatives.withColumn("band", band)
    banded_df = banded_df.withColumn("bucket", xxhash64("band", band_signature))
    n_parts = settings.parts_for(count("*"), F.sum("size")).alias("n_parts")
    buckets = banded_df.groupBy("bucket").agg(count("*").alias("n_members"), n_parts)
    candidate_buckets = checkpoint_to_table(buckets.where("n_members > 1"))
    hot = HotKeys.from_counts(candidate_buckets, "bucket", "n_members")
    members = hot.join(
        banded_df.select(*TEXT_KEY, "band", "bucket"),
        candidate_buckets,
        ["bucket"],
        "inner",
    )
    return (
        checkpoint_to_table(members.drop("n_members").join(representatives, TEXT_KEY)),
        hot,
    )


def _hash_salt(count_column: str) -> Column:
    return pmod(xxhash64("bucket", *TEXT_KEY), col(count_column))


def _explode_salts(count_column: str) -> Column:
    return F.expr(f"explode(sequence(0, {count_column} - 1))")


def _assign_tiles(
    df: DataFrame, tile_row: Column, tile_column: Column, asks: bool, answers: bool
) -> DataFrame:
    return df.select(
        *(*TEXT_KEY, "class_id", "size", "signature", "band", "bucket"),
        tile_row.alias("tile_row"),
        tile_column.alias("tile_column"),
        lit(asks).alias("asks"),
        lit(answers).alias("answers"),
    )


def _build_partition_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per bucket partition, treating each document as its own cluster."""
    members = members.withColumn("class_id", col("doc_id"))
    shortest = min_by(struct(*members.columns), struct("size", *TEXT_KEY)).alias(
        "shortest"
    )
    shortest_docs = (
        members.where("n_parts > 1")
        .groupBy("bucket")
        .agg(shortest)
        .select("shortest.*")
    )
    member_tiles = _assign_tiles(
        members, _hash_salt("n_parts"), lit(0), asks=True, answers=True
    )
    return member_tiles.union(
        _assign_tiles(
            shortest_docs, _explode_salts("n_parts"), lit(0), asks=False, answers=True
        )
    )


def _build_cross_partition_tiles(
    members: DataFrame, hot: HotKeys, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Build tiles covering all near-duplicate pairs that share a split bucket but not a cluster."""
    grid_members = _with_tile_grids(members, hot, settings)
    large_grid_members = grid_members.where("n_rows > 1")
    if large_grid_members.isEmpty():
        return _build_minority_class_tiles(grid_members)
    large_grid_docs = checkpoint_to_table(
        large_grid_members.select(*TEXT_KEY, "class_id", "size", "signature").distinct()
    )
    prefix_groups, unresolved_docs = group_by_prefix(
        large_grid_docs.join(texts, TEXT_KEY), settings
    )
    prefix_groups = prefix_groups.join(large_grid_docs, TEXT_KEY).withColumn(
        "band", lit(NO_BAND)
    )
    remaining_members = grid_members.where("n_rows = 1").unionByName(
        large_grid_members.join(unresolved_docs, TEXT_KEY, "left_semi")
    )
    prefix_tiles = _assign_tiles(prefix_groups, lit(0), lit(0), asks=True, answers=True)
    return prefix_tiles.union(
        _build_minority_class_tiles(
            _with_tile_grids(checkpoint_to_table(remaining_members), hot, settings)
        )
    )


def _with_tile_grids(
    members: DataFrame, hot: HotKeys, settings: NearDedupSettings
) -> DataFrame:
    """Keep members of multi-cluster buckets, adding the largest cluster (``main``) and grid shape."""
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.expr("struct(count(*) AS n, sum(size) AS size, class_id) AS class")
    )
    largest_cluster = F.max("class")
    n_members = F.sum("class.n")
    total_size = F.sum("class.size")
    grid_columns = {
        "main": largest_cluster["class_id"],
        "n_rows": settings.parts_for(
            n_members - largest_cluster["n"], total_size - largest_cluster["size"]
        ),
        "n_parts": settings.parts_for(n_members, total_size),
    }
    grids = cluster_stats.groupBy("bucket").agg(
        *(expr.alias(name) for name, expr in grid_columns.items())
    )
    return hot.join(
        members.drop(*grid_columns),
        checkpoint_to_table(grids.where("n_rows > 0")),
        ["bucket"],
        "inner",
    )


def _build_minority_class_tiles(grid_members: DataFrame) -> DataFrame:
    """Build tiles pairing each member outside its bucket's largest cluster with all other members."""
    minority_members = grid_members.where("class_id != main")
    probe_side = _assign_tiles(
        minority_members,
        _hash_salt("n_rows"),
        _explode_salts("n_parts"),
        asks=True,
        answers=False,
    )
    candidate_side = _assign_tiles(
        grid_members,
        _explode_salts("n_rows"),
        _hash_salt("n_parts"),
        asks=False,
        answers=True,
    )
    return probe_side.union(candidate_side)


def _verified_links(
    tiles: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    def partition_by_tile(df: DataFrame) -> DataFrame:
        # Tiles are compute-heavy for their size, so fix the partition count to prevent coalescing.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        # The sort order has no ties, so a retried task produces the same edges.
        return df.repartition(n_partitions, *TILE_KEY).sortWithinPartitions(
            *TILE_KEY, *TEXT_KEY, "asks"
        )

    comparer = TileComparer(settings)
    candidates = partition_by_tile(tiles).mapInArrow(comparer.screen, tiles.schema)
    return partition_by_tile(candidates.join(texts, TEXT_KEY)).mapInArrow(
        comparer.verify, "a long, b long"
    )
