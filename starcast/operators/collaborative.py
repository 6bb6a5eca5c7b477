"""Item-based collaborative filtering (Sarwar, Karypis, Konstan and Riedl, 2001).

A user's rating for a business is predicted from their ratings for its *neighbours*: the similar
businesses that they have rated. The fewer neighbours there are (the *support*), the more the
prediction ``cf`` shrinks towards a baseline of the user's and the business's mean ratings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from starcast.columns import BUSINESS, BUSINESS_PAIR, PAIR, USER
from starcast.functions.numeric import clamp, round_to_nine_decimals
from starcast.operators.co_ratings import co_ratings, look_up_co_ratings
from starcast.operators.homes import (
    CLUSTER_ID,
    NO_CLUSTER,
    compute_means_and_voted_clusters,
)
from starcast.operators.id_codes import IdEncoder
from starcast.operators.matrix import SAMPLE_DRAW, RatingMatrix
from starcast.operators.merge import sum_by_key
from starcast.operators.pair_keys import PAIR_KEY, join_on_pair_key, pair_key
from starcast.operators.ranking import number_rows, top_per_group
from starcast.operators.ratings import mean_rating
from starcast.operators.similarity import (
    MIN_SIMILARITY,
    centre_on_business_means,
    deviation,
    filter_neighbours,
    pair_sums,
    similarity_from_sums,
)
from starcast.operators.skew import NO_HOT_KEYS, HotKeys, grid_join
from starcast.operators.stripes import (
    PARTNER_CLUSTERS,
    PARTITIONED_PAIR_KEY,
    TASK_ID,
    decode_in_tasks,
    collect_stripes,
    histories,
    partition_pairs,
    build_stripe_blocks,
    colocate_by_user_and_business,
    task_count,
    explode_stripes,
    explode_blocks,
)
from starcast.session import run_in_parallel, get_shuffle_partitions
from starcast.sources.buckets import FULL_SCAN, KeyLookup, bucketed, bucketed_in_place
from starcast.sources.bundles import read_tables, write_tables
from starcast.sources.filesystem import Folder
from starcast.sources.scratch import materialize


@dataclass(frozen=True)
class CFSettings:
    """Settings for neighbour selection, shrinkage and cold-start handling.

    Attributes:
        min_similarity: A neighbour's similarity must be strictly above this.
        min_co_raters: A neighbour must share at least this many raters with the target.
        degenerate: The similarity to use when either side's ratings have zero variance, as with a
            single co-rater. None excludes such pairs.
        centre_on_business: Centre ratings on each business's overall mean, instead of on its mean
            over the co-raters.
        max_neighbours: Use only this many of a pair's most similar neighbours.
        history_sample: Compute similarities from a deterministic sample of this many businesses per
            user. Means and neighbour selection still use full histories.
        full_support: The number of neighbours at which the baseline's weight reaches zero.
        default_stars: The prediction for a business without ratings.
        cold_business_takes_user_mean: Prefer the user's mean to ``default_stars``.
    """

    min_similarity: float = MIN_SIMILARITY
    min_co_raters: int = 1
    degenerate: float | None = 1.0
    centre_on_business: bool = False
    max_neighbours: int | None = None
    history_sample: int | None = None
    full_support: int = 50
    default_stars: float = 3.0
    cold_business_takes_user_mean: bool = False


DEFAULT_CF_SETTINGS = CFSettings()

# A target business and its neighbour in canonical order, smaller id first.
_CANONICAL_PAIR_EXPRS = (
    "least(business_id, neighbour_id)",
    "greatest(business_id, neighbour_id)",
)

# The lookup key for each table of a saved model.
_LOOKUP_KEYS = {
    "cells": USER,
    "user_means": USER,
    "business_means": BUSINESS,
    "business_pairs": PAIR_KEY[0],
}
_ENCODED_LOOKUP_KEYS = _LOOKUP_KEYS | {
    "business_pairs": "business_a",
    "business_codes": BUSINESS,
}

# Keep Parquet pages small: a lookup reads whole pages, and a stripe holds hundreds of similarities.
_STRIPE_WRITE_OPTIONS = {"business_pairs": {"parquet.page.row.count.limit": "100"}}


def neighbour_candidates(
    pairs: DataFrame, hot_pairs: HotKeys, cells: DataFrame, hot_cells: HotKeys
) -> DataFrame:
    """Join each distinct pair to the other businesses that its user has rated."""
    history = cells.selectExpr(
        USER, "business_id AS neighbour_id", "stars AS neighbour_stars"
    )
    candidates = grid_join(
        history, hot_cells, pairs.select(PAIR).distinct(), hot_pairs, USER
    )
    return candidates.where("neighbour_id != business_id").select(
        *PAIR, "neighbour_id", "neighbour_stars"
    )


def _neighbour_sort_order() -> list[Column | str]:
    return [round_to_nine_decimals(col("similarity")).desc(), "neighbour_id"]


def rank_neighbours(neighbours: DataFrame, hot: HotKeys) -> DataFrame:
    """Rank each pair's neighbours in ``place`` by descending similarity, breaking ties by id."""
    if hot.values(USER):
        # Ranking scans hot and non-hot users separately, and neighbours are expensive to recompute.
        neighbours = materialize(neighbours)
    keys = [*PAIR, TASK_ID] if TASK_ID in neighbours.columns else PAIR
    ranked = number_rows(neighbours, keys, _neighbour_sort_order(), "place", hot)
    return ranked.withColumn("place", col("place").cast("int")).drop(TASK_ID)


def top_neighbours(neighbours: DataFrame, k: int = 10) -> DataFrame:
    """Keep each pair's ``k`` most similar neighbours."""
    return top_per_group(neighbours, PAIR, _neighbour_sort_order(), k).drop("place")


def neighbour_rating_aggregates(where: Column | None = None) -> list[Column]:
    """Return aggregates for the similarity-weighted mean rating and the neighbour count.

    If ``where`` is given, only the neighbours that match it are aggregated.
    """
    similarity = col("similarity") if where is None else when(where, col("similarity"))
    weighted = try_divide(
        F.sum(similarity * col("neighbour_stars")), F.sum(F.abs(similarity))
    )
    return [weighted.alias("weighted"), count(similarity).alias("support")]


def weighted_rating(neighbours: DataFrame) -> DataFrame:
    """Compute ``weighted`` and ``support`` for each pair that has neighbours."""
    return neighbours.groupBy(PAIR).agg(*neighbour_rating_aggregates())


def shrink_to_baseline(
    full_support: int | str = DEFAULT_CF_SETTINGS.full_support,
) -> Column:
    """Blend ``weighted`` with the average of the two means, by the fraction of full support.

    ``full_support`` is a number or a column name.
    """
    capped_support = f"least(support, {full_support})"
    baseline = "(user_mean + business_mean) / 2"
    weighted_sum = f"{capped_support} * coalesce(weighted, 0) + ({full_support} - {capped_support}) * {baseline}"
    return clamp(expr(f"({weighted_sum}) / {full_support}"))


def is_cold() -> Column:
    """Return true for cold-start rows, where the user or business has no ratings and so no mean."""
    return expr("user_mean IS NULL OR business_mean IS NULL")


def cold_start_fallback(settings: CFSettings = DEFAULT_CF_SETTINGS) -> Column:
    """Return the prediction for a cold-start pair, preferring the business's mean if it has one."""
    fallback_columns = ["user_mean"] if settings.cold_business_takes_user_mean else []
    return coalesce("business_mean", *fallback_columns, lit(settings.default_stars))


def add_cf_prediction(
    cf_inputs: DataFrame, settings: CFSettings = DEFAULT_CF_SETTINGS
) -> DataFrame:
    """Add ``cf``, computed from both means, ``weighted`` and ``support``, all of them nullable."""
    shrunk = shrink_to_baseline(settings.full_support)
    cf = when(is_cold(), cold_start_fallback(settings)).otherwise(shrunk)
    return cf_inputs.fillna(0, ["support"]).withColumn("cf", cf)


def attach_means(
    pairs: DataFrame,
    user_means: DataFrame,
    business_means: DataFrame,
    hot: HotKeys,
    *extra_columns: Column,
) -> DataFrame:
    """Add ``user_mean`` and ``business_mean``, which are null for ids without ratings.

    ``extra_columns`` are additional columns to select from ``business_means``.
    """
    business_means = business_means.select(BUSINESS, "business_mean", *extra_columns)
    return hot.join(hot.join(pairs, user_means, [USER]), business_means, [BUSINESS])


def cold_start_pairs(
    ratings: DataFrame, pairs: DataFrame, settings: CFSettings = DEFAULT_CF_SETTINGS
) -> DataFrame:
    """Return the distinct pairs whose user or business has no ratings, with their predictions."""
    pair_counts = pairs.groupBy(PAIR).agg(count("*").alias("n_rows"))
    means = mean_rating(ratings, USER), mean_rating(ratings, BUSINESS)
    return (
        attach_means(pair_counts, *means, HotKeys.find(pairs))
        .where(is_cold())
        .select(
            *PAIR,
            "n_rows",
            isnull("user_mean").alias("cold_user"),
            isnull("business_mean").alias("cold_business"),
            "user_mean",
            "business_mean",
            cold_start_fallback(settings).alias("fallback"),
        )
    )


def _neighbour_similarities(sums: DataFrame, settings: CFSettings) -> DataFrame:
    """Compute ``similarity`` from pair sums and keep the pairs that qualify as neighbours."""
    similarities = similarity_from_sums(
        sums, settings.centre_on_business, settings.degenerate
    )
    neighbours = filter_neighbours(
        similarities, settings.min_similarity, settings.min_co_raters
    )
    return neighbours.drop("co_raters")


def _get_relevant_co_ratings(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Return only the co-ratings that involve a business to be scored."""
    targets = pairs.select(BUSINESS).distinct().withColumn("is_target", lit(True))
    flagged = matrix.hot.join(matrix.cells, targets, [BUSINESS]).fillna(
        False, ["is_target"]
    )
    return co_ratings(matrix.with_cells(flagged), focus="is_target")


def _build_lookups(
    pairs: DataFrame, tables: dict[str, DataFrame], hot: HotKeys
) -> dict[str, KeyLookup]:
    """Build key lookups for the users, businesses and business pairs needed to score ``pairs``."""
    users, businesses = run_in_parallel(
        pairs.sparkSession,
        lambda: KeyLookup.of(pairs, USER),
        lambda: KeyLookup.of(pairs, BUSINESS),
    )
    lookups = {USER: users, BUSINESS: businesses}
    if "business_codes" in tables:
        targets = businesses.rows(tables["business_codes"]).selectExpr(
            "code AS business_a"
        )
        lookups["business_a"] = KeyLookup.of(targets, "business_a")
    elif users.keys is not None:
        cells = users.rows(tables["cells"])
        candidates = neighbour_candidates(pairs, HotKeys.find(pairs), cells, hot)
        keyed = candidates.select(pair_key(*_CANONICAL_PAIR_EXPRS))
        lookups[PAIR_KEY[0]] = KeyLookup.of(keyed, PAIR_KEY[0])
    return lookups


def _get_business_means_and_clusters(
    matrix: RatingMatrix, pairs: DataFrame | None, partitions: int
) -> DataFrame:
    """Return each business's mean and cluster. Given ``pairs``, only their businesses get one."""
    businesses = compute_means_and_voted_clusters(matrix, task_count(partitions))
    if pairs is None:
        return businesses
    targets = pairs.select(BUSINESS).distinct().withColumn("is_target", lit(True))
    cluster_id = when(col("is_target"), col(CLUSTER_ID)).otherwise(NO_CLUSTER)
    return (
        businesses.join(targets, BUSINESS, "left")
        .withColumn(CLUSTER_ID, cluster_id)
        .drop("is_target")
    )


def _build_encoded_histories(
    matrix: RatingMatrix, businesses: DataFrame, settings: CFSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each user's encoded history and the stripe blocks used to compute similarities."""
    columns = [
        col("code").alias(BUSINESS),
        *matrix.cells.drop(BUSINESS).columns,
        CLUSTER_ID,
    ]
    if settings.centre_on_business:
        columns.append(deviation().alias("deviation"))
    cells = matrix.hot.join(matrix.cells, businesses, [BUSINESS], "inner").select(
        columns
    )
    input_matrix = matrix.with_cells(cells)
    # Sort by stars, because runs of equal values compress very well.
    full_histories = input_histories = materialize(
        histories(input_matrix, order="stars")
    )
    if settings.history_sample:
        # Only histories that may be truncated have random draws. The others are used in full.
        needs_sampling = isnotnull(get(SAMPLE_DRAW, 0))
        entries = arrays_zip(*full_histories.drop(USER).columns)
        long_matrix = input_matrix.with_cells(
            full_histories.where(needs_sampling).select(USER, inline(entries))
        )
        input_matrix = long_matrix.sampled(settings.history_sample)
        input_histories = (
            full_histories.where(~needs_sampling)
            .drop(SAMPLE_DRAW)
            .unionByName(histories(input_matrix, order="stars"))
        )
    if settings.centre_on_business:
        input_histories = input_histories.withColumn("stars", col("deviation"))
    user_histories = full_histories.select(
        USER, BUSINESS, "stars", col(CLUSTER_ID).alias(PARTNER_CLUSTERS)
    )
    return user_histories, build_stripe_blocks(
        input_histories, input_matrix, both_ways=True
    )


def _compute_partitioned_similarities(
    raters: DataFrame,
    hot: HotKeys,
    partitions: int,
    settings: CFSettings,
    *extra_keys: str,
) -> DataFrame:
    sums = pair_sums(
        explode_blocks(raters, hot, partitions), [*PARTITIONED_PAIR_KEY, *extra_keys]
    )
    return _neighbour_similarities(sums, settings)


@dataclass(frozen=True)
class _EncodedTables:
    """Integer-encoded tables for finding a pair's neighbours without shuffling its original ids.

    Attributes:
        user_codes: The encoder from user ids to integer codes.
        users: Each user's mean, and their code as ``_user``.
        businesses: Each business's mean, cluster id and ``code``.
        histories: The model's ``cells`` with encoded user ids.
    """

    user_codes: IdEncoder
    users: DataFrame
    businesses: DataFrame
    histories: DataFrame


@dataclass(frozen=True)
class ItemCF:
    """A fitted item-based CF model, held as DataFrames that are never collected to the driver.

    Attributes:
        cells: Each user's maximum rating per business. With ``codes``, stored as encoded
            ``histories``. With ``raters``, these also include their businesses' cluster ids.
        user_means: Each user's mean rating.
        business_means: Each business's mean rating. With ``codes``, also its cluster id.
        business_pairs: The similarities of neighbouring businesses, in both directions and keyed by
            code. If ``long_cells`` is set, it instead holds each pair key's partial sums over the
            other users, which are completed at prediction time.
        long_cells: The ratings of any users whose histories are too long to self-join. Only the
            pairs that a prediction needs are looked up in them.
        codes: The encoder for the business ids in stripes. None if ``long_cells`` is set.
        partitions: The number of partitions to use when exploding the stripes.
        raters: The stripe blocks that ``business_pairs`` is derived from. Until the model is saved,
            each similarity is computed from these in the task that needs it, and is never shuffled.
        stripes: ``business_pairs`` as arrays per business, the format used to save and shuffle it.
        numbered: The tables for predicting entirely on encoded ids. They aren't saved.
    """

    settings: CFSettings
    hot: HotKeys
    cells: DataFrame
    user_means: DataFrame
    business_means: DataFrame
    business_pairs: DataFrame
    long_cells: DataFrame | None = None
    codes: IdEncoder | None = None
    partitions: int = 1
    raters: DataFrame | None = None
    stripes: DataFrame | None = None
    numbered: _EncodedTables | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: CFSettings = DEFAULT_CF_SETTINGS,
        only_for: DataFrame | None = None,
    ) -> ItemCF:
        """Fit on ratings. With ``only_for``, fitting is cheaper but only those pairs can be scored."""
        matrix = RatingMatrix.of(ratings)
        sample_size = settings.history_sample
        user_means = matrix.means(USER)
        input_matrix = matrix.sampled(sample_size) if sample_size else matrix
        if input_matrix.costly_users is not None:
            business_means = matrix.means(BUSINESS)
            if settings.centre_on_business:
                input_matrix = centre_on_business_means(input_matrix, business_means)
            short_matrix, long_matrix = input_matrix.split_off_costly()
            co_rated = (
                co_ratings(short_matrix)
                if only_for is None
                else _get_relevant_co_ratings(short_matrix, only_for)
            )
            tables = (
                matrix.cells,
                user_means,
                business_means,
                pair_sums(co_rated, pair_key()),
            )
            return cls(settings, matrix.hot, *tables, long_matrix.cells)

        encoded_matrix, user_encoder = matrix.with_user_codes(sample_size)
        # Each co-rating is emitted for both of its businesses, which doubles the work.
        partitions = 2 * matrix.partitions
        with_codes, business_encoder = IdEncoder.added_to(
            _get_business_means_and_clusters(encoded_matrix, only_for, partitions),
            BUSINESS,
        )
        businesses = with_codes.drop("code")
        hot, (cells, raters) = run_in_parallel(
            ratings.sparkSession,
            lambda: business_encoder.hot_codes(matrix.hot, BUSINESS),
            lambda: _build_encoded_histories(encoded_matrix, with_codes, settings),
        )
        similarities = _compute_partitioned_similarities(
            raters, hot, partitions, settings, CLUSTER_ID
        )
        tables = (
            user_encoder.decode(cells, USER),
            user_means,
            businesses,
            similarities.drop(TASK_ID),
        )
        encoded_user_means = matrix.means(USER, F.max("user_code").alias("_user"))
        encoded_fields = {
            "raters": raters,
            "stripes": collect_stripes(similarities, "similarity"),
            "numbered": _EncodedTables(
                user_encoder, encoded_user_means, with_codes, cells
            ),
        }
        return cls(
            settings,
            matrix.hot,
            *tables,
            codes=business_encoder,
            partitions=partitions,
            **encoded_fields,
        )

    def _similarities_for(self, candidates: DataFrame) -> DataFrame:
        if self.long_cells is None:
            return self.business_pairs
        required_pairs = (
            candidates.selectExpr(*_CANONICAL_PAIR_EXPRS)
            .toDF(*BUSINESS_PAIR)
            .distinct()
        )
        long_history_sums = pair_sums(
            look_up_co_ratings(self.long_cells, required_pairs, self.hot), pair_key()
        )
        sums = sum_by_key(self.business_pairs.unionByName(long_history_sums), PAIR_KEY)
        return _neighbour_similarities(sums, self.settings)

    def _neighbours_by_pair_key(
        self, pairs: DataFrame, hot_pairs: HotKeys
    ) -> DataFrame:
        candidates = neighbour_candidates(pairs, hot_pairs, self.cells, self.hot)
        keyed = candidates.select("*", *pair_key(*_CANONICAL_PAIR_EXPRS))
        return join_on_pair_key(
            keyed, self._similarities_for(candidates), self.hot | hot_pairs
        )

    def _neighbours_by_stripe(self, pairs: DataFrame, hot_pairs: HotKeys) -> DataFrame:
        clusters = self.business_means.drop("business_mean")
        targets = self.codes.table.toDF(BUSINESS, "business_a").join(clusters, BUSINESS)
        target_pairs = hot_pairs.join(pairs.select(PAIR), targets, [BUSINESS], "inner")
        return self._search(target_pairs, hot_pairs, self.cells, BUSINESS)

    def _search(
        self,
        wanted: DataFrame,
        hot_pairs: HotKeys,
        cells: DataFrame,
        target_column: str,
    ) -> DataFrame:
        """Find each pair's neighbours by joining its user's history to its business's similarities.

        The history is shuffled to the partition that holds those similarities. ``target_column``
        identifies the business in the result, and is either its id column or its code column.
        """
        wanted = hot_pairs.cluster(wanted, USER).distinct()
        user_histories = cells.withColumnsRenamed(
            {BUSINESS: "business_b", "stars": "neighbour_stars"}
        )
        hot = self.codes.hot_codes(self.hot | hot_pairs, BUSINESS)
        partitions = self.partitions
        candidates = explode_stripes(
            grid_join(user_histories, NO_HOT_KEYS, wanted, hot_pairs, USER),
            hot,
            partitions,
        )
        if self.raters is not None:
            similarities = _compute_partitioned_similarities(
                self.raters, hot, partitions, self.settings
            )
        elif self.stripes is not None:
            similarities = explode_stripes(self.stripes, hot, partitions)
        else:
            similarities = partition_pairs(self.business_pairs, hot, partitions)
        pair_exprs = USER, f"{target_column} AS {BUSINESS}"
        return candidates.join(
            similarities.hint("shuffle_hash"), PARTITIONED_PAIR_KEY
        ).selectExpr(
            *pair_exprs,
            "business_b AS neighbour_id",
            "neighbour_stars",
            "similarity",
            TASK_ID,
        )

    def _closest(self, neighbours: DataFrame) -> DataFrame:
        max_neighbours = self.settings.max_neighbours
        return (
            top_neighbours(neighbours, max_neighbours) if max_neighbours else neighbours
        )

    def _chosen_neighbours(self, pairs: DataFrame, hot_pairs: HotKeys) -> DataFrame:
        """Like ``neighbours``, but leave ``neighbour_id`` encoded if ``codes`` is set."""
        find_neighbours = (
            self._neighbours_by_stripe if self.codes else self._neighbours_by_pair_key
        )
        return self._closest(find_neighbours(pairs, hot_pairs))

    def _evidence_by_code(
        self, pairs: DataFrame, hot: HotKeys, omit: Sequence[str]
    ) -> DataFrame:
        """Add the means, ``weighted`` and ``support``.

        The joins that add the means also add the codes, so the neighbour search shuffles only codes.
        """
        encoded = self.numbered
        join_keys = ["_user", "_business"]
        extra_columns = col("code").alias("_business"), col(CLUSTER_ID).alias("_home")
        with_means = attach_means(
            pairs, encoded.users, encoded.businesses, hot, *extra_columns
        )
        rows = materialize(with_means.drop(*omit))
        target_pairs = (
            rows.select(*join_keys, "_home")
            .dropna()
            .toDF(USER, "business_a", CLUSTER_ID)
        )
        hot = encoded.user_codes.hot_codes(hot, USER)
        neighbours = self._closest(
            self._search(target_pairs, hot, encoded.histories, "business_a")
        )
        weighted_ratings = weighted_rating(neighbours).withColumnsRenamed(
            dict(zip(PAIR, join_keys))
        )
        hot_businesses = self.codes.hot_codes(hot, BUSINESS).renamed(
            BUSINESS, "_business"
        )
        return (hot.renamed(USER, "_user") | hot_businesses).join(
            rows, weighted_ratings, join_keys
        )

    def neighbours(
        self, pairs: DataFrame, hot_pairs: HotKeys | None = None, placed: bool = False
    ) -> DataFrame:
        """Return a row per distinct pair and neighbour, with its similarity and the user's rating.

        With ``placed``, rows keep their task id, which lets ``rank_neighbours`` avoid a shuffle.
        """
        hot_pairs = hot_pairs or HotKeys.find(pairs)
        neighbours = self._chosen_neighbours(pairs, hot_pairs)
        if not self.codes:
            return neighbours
        neighbours = colocate_by_user_and_business(
            materialize(neighbours), self.hot | hot_pairs, self.partitions
        )
        decoded = decode_in_tasks(
            neighbours, "neighbour_id", self.codes, self.partitions
        )
        return decoded if placed else decoded.drop(TASK_ID)

    def votes(self, pairs: DataFrame, hot_pairs: HotKeys) -> DataFrame:
        """Return the rows of ``neighbours`` without ``neighbour_id``, which is costly to decode."""
        return self._chosen_neighbours(pairs, hot_pairs).drop("neighbour_id", TASK_ID)

    def explain(
        self, pairs: DataFrame, hot: HotKeys | None = None, omit: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``cf`` and its terms to every row. Duplicate pairs are computed only once.

        The columns in ``omit`` are dropped as early as possible, as ids make up most of a row's size.
        """
        hot = hot or HotKeys.find(pairs)
        if self.numbered:
            cf_inputs = self._evidence_by_code(pairs, hot, omit)
        else:
            with_means = attach_means(pairs, self.user_means, self.business_means, hot)
            cf_inputs = hot.join(
                with_means, weighted_rating(self.votes(pairs, hot)), PAIR
            )
        terms = ["user_mean", "business_mean", "weighted", "support", "cf"]
        return add_cf_prediction(cf_inputs, self.settings).select(
            *pairs.drop(*omit).columns, *terms
        )

    def predict(
        self, pairs: DataFrame, hot: HotKeys | None = None, omit: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``cf`` and ``support`` to every row, and drop the columns in ``omit``."""
        return self.explain(pairs, hot, omit).select(
            *pairs.drop(*omit).columns, "cf", "support"
        )

    def save(self, path: str) -> None:
        """Write the tables and the settings to a new folder."""
        spark = self.cells.sparkSession
        tables = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, DataFrame)
        }
        tables.pop("raters", None)
        tables["cells"] = self.cells.drop(PARTNER_CLUSTERS)
        tables["business_pairs"] = tables.pop("stripes", self.business_pairs)
        metadata = {"settings": asdict(self.settings), "hot": self.hot.splits}
        lookup_keys = _LOOKUP_KEYS
        if self.codes:
            tables["business_codes"] = self.codes.table.toDF(BUSINESS, "code")
            metadata |= {
                "n_businesses": self.codes.count,
                "partitions": self.partitions,
            }
            lookup_keys = _ENCODED_LOOKUP_KEYS
        for name, key in lookup_keys.items():
            # Encoded similarities are already colocated by business.
            bucket_fn = bucketed_in_place if key == "business_a" else bucketed
            tables[name] = bucket_fn(tables[name], key)
        write_tables(
            spark, path, tables, None if self.stripes is None else _STRIPE_WRITE_OPTIONS
        )
        Folder(spark, path).write_json("model.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, only_for: DataFrame | None = None
    ) -> ItemCF:
        """Load a saved model. With ``only_for``, read only the data needed to score those pairs."""
        tables = read_tables(spark, path)
        metadata = Folder(spark, path).read_json("model.json")
        hot = HotKeys(metadata["hot"])
        uses_pair_keys = "business_codes" not in tables
        lookups = {} if only_for is None else _build_lookups(only_for, tables, hot)
        for name, key in (
            _LOOKUP_KEYS if uses_pair_keys else _ENCODED_LOOKUP_KEYS
        ).items():
            tables[name] = lookups.get(key, FULL_SCAN).rows(tables[name])
        settings = CFSettings(**metadata["settings"])
        if uses_pair_keys:
            return cls(settings, hot, **tables)
        business_encoder = IdEncoder(
            tables.pop("business_codes").toDF("id", "code"), metadata["n_businesses"]
        )
        stored_pairs = tables["business_pairs"]
        partitions = metadata["partitions"]
        if isinstance(stored_pairs.schema["similarity"].dataType, ArrayType):
            entries = inline(arrays_zip("business_b", "similarity"))
            tables |= {
                "stripes": stored_pairs,
                "business_pairs": stored_pairs.select("business_a", entries),
            }
        if lookups.get(BUSINESS, FULL_SCAN).touched is not None:
            partitions = min(partitions, get_shuffle_partitions(spark))
        return cls(
            settings, hot, **tables, codes=business_encoder, partitions=partitions
        )


def predict_item_cf(
    ratings: DataFrame,
    pairs: DataFrame,
    settings: CFSettings = DEFAULT_CF_SETTINGS,
    omit: Sequence[str] = (),
) -> DataFrame:
    """Add ``cf`` and ``support``, predicted from ``ratings``, to every row of ``pairs``.

    Callers that don't need the id columns can list them in ``omit`` to avoid shuffling them.
    """
    model, hot = run_in_parallel(
        ratings.sparkSession,
        lambda: ItemCF.fit(ratings, settings, only_for=pairs),
        lambda: HotKeys.find(pairs),
    )
    return model.predict(pairs, hot, omit)
