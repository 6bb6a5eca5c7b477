"""Exact top-k maximum inner product search over vectors bucketed by norm.

Spark groups the vectors into bands of similar norm and splits large bands into shards. A seed set
of high-norm vectors gives each query an initial score threshold, and a query is only sent to the
bands whose norms are large enough to meet it. Queries that need a similar number of shards are
grouped into blocks, so neither side is ever broadcast or collected in full, and a shard is only
replicated to the blocks that need it. Each task searches one shard for one block
(``norm_buckets``).

Within a shard or block, vector dimensions differ by at most a factor of two, so a few
high-dimensional vectors don't inflate the padding of the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    log2,
    transform,
    when,
)

from starcast.llm.arrays import lengths_to_offsets
from starcast.llm.batches import prepare_workers
from starcast.llm.norm_buckets import Vectors, max_vector_dimension, search_top_k
from starcast.llm.tables import checkpoint_to_table
from starcast.operators.ranking import top_per_group

# Approximate maximum number of vector components in a shard or query block.
TILE_CELLS = 1 << 20

# With 64-bit components, this gives at most a few hundred bands for each of the 31 size classes.
_BANDS_PER_DOUBLING = 4
_SEED_ROWS = 1024


def quantize(column: str, scale: float = 1024) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``; return null if any is null or not finite."""
    all_finite = forall(column, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(column, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. The score is the inner product, clamped
    to the bigint range, and ties go to the smaller id. With ``exclude_self``, a query never matches
    vectors with its own id. A query returns fewer than ``k`` rows only if it has fewer candidates.

    Rows with a null id, vector or component are dropped. Vectors of different dimensions, including
    empty ones, are treated as zero-padded. Each duplicate row is a separate candidate, and queries
    with the same id share one result list. Other columns are ignored, and an empty input returns no
    rows.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    band = floor(log2(greatest("length", lit(0.5))) * _BANDS_PER_DOUBLING)
    vectors = checkpoint_to_table(
        _measured(_filter_valid_vectors(vectors)).withColumn("band", band)
    )
    if vectors.isEmpty():
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    bands = NormBands.of(vectors, tile_cells)
    vectors = bands.with_shards(vectors)
    queries = _measured(_filter_valid_vectors(queries).distinct())
    queries = checkpoint_to_table(
        _with_score_thresholds(queries, bands.seeds(vectors), bands, k, exclude_self)
    )
    blocks, shards = bands.tiles(queries, vectors)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        # Dimensions present on only one side contribute nothing to the inner product.
        dimension = min(max_vector_dimension(block), max_vector_dimension(shard))
        query_vectors = Vectors.of(block, dimension)
        thresholds = block["floor"].to_numpy()
        (query_indices, ids, scores), _ = search_top_k(
            query_vectors, thresholds, Vectors.of(shard, dimension), k, exclude_self
        )
        return pa.table(
            {
                "query_id": query_vectors.ids[query_indices],
                "vec_id": ids,
                "score": scores,
            }
        )

    candidates = (
        blocks.groupBy("shard", "block")
        .cogroup(shards.groupBy("shard", "block"))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _measured(df: DataFrame) -> DataFrame:
    """Add the partitioning columns: ``length`` (L2 norm), ``size_class`` and ``lot`` (salt).

    The salt also spreads exact duplicates. It is nondeterministic, so it must be checkpointed.
    """
    return df.selectExpr(
        "*",
        "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS length",
        "ceil(log2(greatest(size(vector), 1))) AS size_class",
        "xxhash64(monotonically_increasing_id()) AS lot",
    )


@dataclass(frozen=True)
class NormBands:
    """Shard layout for groups of vectors with similar norm and dimension, by descending norm.

    Attributes:
        names: The ``band`` of each group.
        size_classes: Base-2 logarithm of the upper bound on each group's vector dimension.
        counts: Number of vectors in each group.
        longest: Maximum norm in each group.
        first_shards: Index of each group's first shard, followed by the total shard count.
        tile_cells: Number of components in a full shard or block.
    """

    names: np.ndarray
    size_classes: np.ndarray
    counts: np.ndarray
    longest: np.ndarray
    first_shards: np.ndarray
    tile_cells: int

    @classmethod
    def of(cls, vectors: DataFrame, tile_cells: int) -> NormBands:
        """Build the layout from per-group statistics. ``vectors`` must not be empty."""
        groups = (
            vectors.groupBy("band", "size_class")
            .agg(count("*"), F.max("length"))
            .collect()
        )
        groups.sort(key=lambda group: group[::-1], reverse=True)
        band_ids, size_classes, counts, max_norms = map(np.array, zip(*groups))
        n_shards = -(-counts // np.maximum(tile_cells >> size_classes, 1))
        return cls(
            band_ids,
            size_classes,
            counts,
            max_norms,
            lengths_to_offsets(n_shards),
            tile_cells,
        )

    def tile_rows(self, size_class: int) -> int:
        """Return the number of vectors of a size class that fit in a shard or block."""
        return max(self.tile_cells >> size_class, 1)

    def with_shards(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's ``shard`` and its group's ``first_shard``."""
        columns = (
            self.names,
            self.size_classes,
            self.first_shards[:-1],
            np.diff(self.first_shards),
        )
        layout = pa.table(
            list(columns), ["band", "size_class", "first_shard", "n_shards"]
        )
        layout = broadcast(vectors.sparkSession.createDataFrame(layout))
        shard = expr("first_shard + pmod(lot, n_shards)")
        return vectors.join(layout, ["band", "size_class"]).withColumn("shard", shard)

    def seeds(self, vectors: DataFrame) -> Vectors:
        """Collect high-norm vectors of the most common size class.

        Only the first few shards are used, to limit the amount of data collected.
        """
        size_class = int(np.bincount(self.size_classes, self.counts).argmax())
        cumulative_counts = np.cumsum(self.counts * (self.size_classes == size_class))
        n_seeds = min(
            _SEED_ROWS, self.tile_rows(size_class), int(cumulative_counts[-1])
        )
        last_shard = self.first_shards[cumulative_counts.searchsorted(n_seeds)]
        candidates = vectors.where(
            f"size_class = {size_class} AND shard <= {last_shard}"
        )
        seeds = candidates.orderBy(desc("length"), "id").limit(n_seeds).toArrow()
        return Vectors.of(seeds, max_vector_dimension(seeds))

    def reach(self, thresholds: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return, per query, the number of leading shards that may meet its score threshold."""
        required_norms = thresholds / np.maximum(query_norms, 1)
        n_groups = np.searchsorted(
            -self.longest * (1 + 1e-9) - 1, -required_norms, "right"
        )
        return self.first_shards[np.maximum(n_groups, 1)]

    def tiles(
        self, queries: DataFrame, vectors: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate queries and vectors to each (``shard``, ``block``) tile that needs them.

        The queries of a size class fill consecutive blocks in descending order of ``reach``, so
        each shard is only needed by the first few blocks of each class.
        """
        query_ranges = []
        shard_routes = []
        first_block = 0
        query_counts = sorted(
            queries.groupBy("size_class", "reach").count().collect(), reverse=True
        )
        for size_class, groups in groupby(query_counts, lambda group: group.size_class):
            _, shard_limits, counts = map(np.array, zip(*groups))
            block_size = self.tile_rows(size_class)
            starts = first_block * block_size + lengths_to_offsets(counts)
            query_ranges += [
                (size_class, *group, block_size)
                for group in zip(shard_limits, starts, counts)
            ]
            for shard in self.first_shards[self.first_shards < shard_limits[0]]:
                last_block = (
                    first_block + (counts[shard_limits > shard].sum() - 1) // block_size
                )
                shard_routes.append((shard, first_block, last_block))
            first_block += -(-counts.sum() // block_size)

        def broadcast_lookup(rows: list[tuple], *names: str) -> DataFrame:
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            return broadcast(
                queries.sparkSession.createDataFrame(pa.table(list(columns), names))
            )

        ranges_df = broadcast_lookup(
            query_ranges, "size_class", "reach", "start", "n", "tile_rows"
        )
        blocks = queries.join(ranges_df, ["size_class", "reach"]).selectExpr(
            *("id", "vector", "floor", "explode(sequence(0L, reach - 1)) AS shard"),
            "(start + pmod(lot, n)) DIV tile_rows AS block",
        )
        routes_df = broadcast_lookup(
            shard_routes, "first_shard", "first_block", "last_block"
        )
        shards = vectors.join(routes_df, "first_shard").selectExpr(
            "id",
            "vector",
            "shard",
            "explode(sequence(first_block, last_block)) AS block",
        )
        return blocks, shards


def _with_score_thresholds(
    queries: DataFrame, seeds: Vectors, bands: NormBands, k: int, exclude_self: bool
) -> DataFrame:
    """Add each query's seed-based score threshold (``floor``) and shards to search (``reach``)."""
    dimension = seeds.values.shape[1]
    chunk_size = max(bands.tile_cells // dimension, 1)
    broadcast_seeds = queries.sparkSession.sparkContext.broadcast(seeds)

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                query_vectors = Vectors.of(chunk, dimension)
                initial_thresholds = np.full(len(chunk), -np.inf)
                _, thresholds = search_top_k(
                    query_vectors,
                    initial_thresholds,
                    broadcast_seeds.value,
                    k,
                    exclude_self,
                )
                shard_limits = pa.array(
                    bands.reach(thresholds, chunk["length"].to_numpy())
                )
                yield chunk.append_column("floor", pa.array(thresholds)).append_column(
                    "reach", shard_limits
                )

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in queries.dtypes)
    return queries.mapInArrow(
        add_thresholds, f"{input_schema}, floor double, reach bigint"
    )
