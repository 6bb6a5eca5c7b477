"""Fit biases and latent factors by alternating least squares (Koren, Bell and Volinsky, 2009).

Each step holds one side (users or businesses) fixed, joins its estimates to the ratings, and
aggregates the normal equations for each entity on the other side. Aggregation for a hot business
is split across tasks to avoid skew. MLlib's ALS would load all of that business's ratings into one
task, has no bias terms, and requires 32-bit ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    when,
)

from starcast.columns import BUSINESS, PAIR, USER
from starcast.functions.numeric import clamp, sql_double
from starcast.operators.collaborative import cold_start_fallback, is_cold
from starcast.operators.id_codes import PairEncoder
from starcast.operators.ratings import to_entity_key, filter_labelled, other_side
from starcast.operators.skew import HotKeys, row_salt
from starcast.session import run_in_parallel
from starcast.sources.bundles import read_tables, write_tables
from starcast.sources.filesystem import Folder
from starcast.sources.scratch import IterationState, materialize
from starcast.sources.small_inputs import repartition_small_input

# Checkpoint periodically to truncate lineage: long plans are slow to optimize and recompute.
_ITERATIONS_PER_CHECKPOINT = 2


def bias_baseline(
    ratings: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Estimate each user's and business's mean rating, adjusted for the other side's bias.

    Biases start at 0, and businesses are solved first. ``damping`` shrinks the bias of entities
    with few ratings toward 0, equivalent to adding that many average ratings.
    """
    encoder = PairEncoder.of(ratings)
    encoded_df = encoder.encode(filter_labelled(ratings).select(*PAIR, "stars"))
    hot = HotKeys.find(encoded_df)
    mean_sql = sql_double(encoded_df.agg(avg("stars")).first()[0])
    residuals = encoded_df.dropna(subset=PAIR).selectExpr(
        *PAIR, f"stars - {mean_sql} AS residual"
    )
    jobs = (partial(_build_adjacency_lists, residuals, key, hot) for key in PAIR)
    adjacency = dict(zip(PAIR, run_in_parallel(ratings.sparkSession, *jobs)))
    offset = expr(f"(total - explained) / (n + {sql_double(damping)})")

    def solve_offsets(key: str, offset_sums: DataFrame | None) -> DataFrame:
        if offset_sums is None:
            return (
                adjacency[key]
                .withColumn("explained", lit(0.0))
                .withColumn("offset", offset)
            )
        return hot.join(adjacency[key], offset_sums.hint("merge"), [key]).withColumn(
            "offset", offset
        )

    def propagate_offsets(key: str, offset_sums: DataFrame | None) -> DataFrame:
        """Solve one side's offsets and sum them for each entity on the other side."""
        other_key = other_side(key)
        offsets = solve_offsets(key, offset_sums).select(
            "offset", explode("partners").alias(other_key)
        )
        return offsets.groupBy(other_key).agg(F.sum("offset").alias("explained"))

    state, user_offset_sums = IterationState(), None
    for iteration in range(1, iterations):
        user_offset_sums = propagate_offsets(
            USER, propagate_offsets(BUSINESS, user_offset_sums)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations - 1:
            user_offset_sums = state.advance(user_offset_sums)
    users, businesses = (
        to_entity_key(
            id_encoder.decode(
                solve_offsets(key, offset_sums).select(key, "n", "offset").distinct(),
                key,
            ),
            key,
        )
        for key, id_encoder, offset_sums in (
            (USER, encoder.users, propagate_offsets(BUSINESS, user_offset_sums)),
            (BUSINESS, encoder.businesses, user_offset_sums),
        )
    )
    offsets = users.union(businesses)
    return offsets.selectExpr(
        "side", "entity_id", "n", f"{mean_sql} + offset AS adjusted_stars"
    )


def _build_adjacency_lists(residuals: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Return each entity's row count ``n``, ``total`` residual and neighbour ids (``partners``).

    Neighbours are stored as an array to keep shuffles cheap. Hot keys are salted into several rows.
    """
    num_splits = hot.split_count([key])
    salt = (
        lit(0) if num_splits is None else pmod(row_salt(residuals, [key]), num_splits)
    )
    neighbours = collect_list(other_side(key)).alias("partners")
    adjacency_df = (
        residuals.withColumn("part", salt)
        .groupBy(key, "part")
        .agg(neighbours)
        .drop("part")
    )
    totals = residuals.groupBy(key).agg(
        expr("count(*) AS n"), expr("sum(residual) AS total")
    )
    return materialize(hot.join(adjacency_df, totals, [key]))


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: rank, stopping criteria and L2 penalties for offsets and factors.

    Attributes:
        iterations: Maximum number of ALS iterations.
        tolerance: Stop once an iteration changes the mean squared norm of the user offsets and
            factors by less than this. Until then, factors unsupported by the ratings shrink to 0.
    """

    rank: int = 8
    iterations: int = 20
    tolerance: float = 1e-3
    offset_penalty: float = 3.0
    factor_penalty: float = 15.0


DEFAULT_FACTOR_SETTINGS = FactorSettings()


def _solve_normal_equations(
    packed_equations: Column, settings: FactorSettings
) -> Column:
    """Solve one small linear system per row, packed as its upper triangle and right-hand side.

    The UDF references nothing else in this package, so executors don't need the package installed.
    """
    dim = settings.rank + 1
    ridge = np.diag(
        [settings.offset_penalty] + [settings.factor_penalty] * settings.rank
    )
    row_idx, col_idx = np.triu_indices(dim)

    @arrow_udf("array<double>")
    def solve(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy().reshape(-1, len(row_idx) + dim)
        gram = np.empty((len(values), dim, dim))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = values[:, :-dim]
        solutions = np.linalg.solve(gram + ridge, values[:, -dim:, None]).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(solutions) + 1, dim, np.int32), solutions
        )

    return solve(packed_equations)


@dataclass(frozen=True)
class FactorModel:
    """Matrix factorization model: a global mean plus user and business ``offset`` and ``factors``.

    Both tables also store ``mean_stars``, which is used as the cold-start fallback.
    """

    mean: float | None
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = DEFAULT_FACTOR_SETTINGS
    ) -> FactorModel:
        """Fit the model on all labelled rows, initializing user factors from hashes of the ids."""
        encoder = PairEncoder.of(ratings)
        encoded_df = encoder.encode(
            repartition_small_input(filter_labelled(ratings).select(*PAIR, "stars"))
        )
        hot = HotKeys.find(encoded_df)
        mean = encoded_df.agg(avg("stars")).first()[0]

        # Fit the offset as an intercept: an extra coefficient whose input is always 1.
        inputs = [
            "1D AS x0",
            *(f"factors[{i}] AS x{i + 1}" for i in range(settings.rank)),
        ]
        target = f"stars - {sql_double(mean)} - offset AS y"
        products = [f"sum(x{i} * x{j})" for i, j in zip(*np.triu_indices(len(inputs)))]
        products += [f"sum(x{i} * y)" for i in range(len(inputs))]
        solution = _solve_normal_equations(col("sums"), settings)
        states = {key: IterationState() for key in PAIR}

        def solve_factors(key: str, joined_df: DataFrame) -> DataFrame:
            # Shuffle before aggregating: a row is far smaller than its products, and most keys
            # have too few rows to benefit from map-side aggregation.
            terms = joined_df.selectExpr(*PAIR, "stars", target, *inputs)
            return states[key].advance(
                hot.gather(terms, key)
                .groupBy(key)
                .agg(
                    expr(f"array({', '.join(products)}) AS sums"),
                    expr("avg(stars) AS mean"),
                )
                .select(key, solution.alias("solution"), "mean")
                .selectExpr(
                    key,
                    "solution[0] AS offset",
                    f"slice(solution, 2, {settings.rank}) AS factors",
                    "mean AS mean_stars",
                )
            )

        initial_factors = ", ".join(
            f"hash(id, {i}) / pow(2, 32)" for i in range(settings.rank)
        )
        initial_exprs = (
            f"code AS {USER}",
            "0D AS offset",
            f"array({initial_factors}) AS factors",
        )
        users = encoder.users.table.selectExpr(*initial_exprs)
        squared_norm = expr(
            "aggregate(factors, offset * offset, (sum, x) -> sum + x * x)"
        )
        mean_sq_norm = float("inf")
        for _ in range(settings.iterations):
            businesses = solve_factors(BUSINESS, hot.join(encoded_df, users, [USER]))
            users = solve_factors(USER, hot.join(encoded_df, businesses, [BUSINESS]))
            prev_mean_sq_norm = mean_sq_norm
            mean_sq_norm = users.agg(avg(squared_norm)).first()[0] or 0.0
            if abs(mean_sq_norm - prev_mean_sq_norm) < settings.tolerance:
                break
        users = encoder.users.decode(users, USER)
        return cls(mean, users, encoder.businesses.decode(businesses, BUSINESS))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``is_cold`` and ``prediction``, using collaborative filtering's cold-start fallback."""
        hot = HotKeys.find(pairs)
        users = self.users.toDF(USER, "user_offset", "taste", "user_mean")
        businesses = self.businesses.toDF(
            BUSINESS, "business_offset", "appeal", "business_mean"
        )
        dot_product = "aggregate(zip_with(taste, appeal, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
        raw_prediction = expr(
            f"{sql_double(self.mean)} + user_offset + business_offset + {dot_product}"
        )
        return hot.join(hot.join(pairs, users, [USER]), businesses, [BUSINESS]).select(
            *pairs.columns,
            is_cold().alias("is_cold"),
            when(is_cold(), cold_start_fallback())
            .otherwise(clamp(raw_prediction))
            .alias("prediction"),
        )

    def save(self, path: str) -> None:
        """Write the user and business tables and the global mean to a new directory."""
        spark = self.users.sparkSession
        write_tables(spark, path, {"users": self.users, "businesses": self.businesses})
        Folder(spark, path).write_json("model.json", {"mean": self.mean})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a saved model."""
        return cls(
            **Folder(spark, path).read_json("model.json"), **read_tables(spark, path)
        )
