"""Gradient-boosted regression trees (Friedman, 2001) for star ratings, trained with MLlib."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from starcast.columns import PAIR, USER
from starcast.operators.features import FEATURES, FeatureTables
from starcast.operators.ranking import number_rows
from starcast.operators.ratings import filter_labelled
from starcast.operators.scaling import Scaler
from starcast.operators.skew import HotKeys
from starcast.session import LEARNER_ROWS, run_in_parallel, limit
from starcast.sources.filesystem import Folder
from starcast.sources.scratch import materialize, releasing_shuffles, scratch_scope
from starcast.sources.tables import InputError, SideTables

_FEATURES_COL = "_features"
_SAMPLE_KEY_COL = "_lot"

# Quantize z-scores to this step so floating-point noise in a mean can't push a value over a split.
_Z_SCORE_STEP = 2**-20

# Training uses the lower rows-per-task target up to _FEW_TASKS tasks, and adds more tasks only to
# stay within the upper one.
_FEW_TASKS, _ROWS_PER_TASK = 8, (30_000, 500_000)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees.

    Attributes:
        n_trees: The number of trees. MLlib gives the first one full weight, so few are needed.
        max_depth: The maximum depth of each tree.
        learning_rate: The fraction of the residual that each tree after the first corrects.
        min_loss_reduction: A split must reduce its node's MSE by this value divided by the total
            row count. This equals a reduction in total error only at the root of the first tree.
        max_bins: The maximum number of bins used to find a feature's candidate splits.
        seed: The random seed for the sample that determines the bin boundaries.
    """

    n_trees: int = 10
    max_depth: int = 6
    learning_rate: float = 0.18
    min_loss_reduction: float = 0.4
    max_bins: int = 32
    seed: int = 0

    def regressor(self, n_rows: int) -> GBTRegressor:
        """Build a ``GBTRegressor`` with the closest equivalents of these settings.

        MLlib fits later trees to twice the residual, so the learning rate is halved. It also
        measures split gain per row rather than in total.
        """
        return GBTRegressor(
            featuresCol=_FEATURES_COL,
            labelCol="stars",
            predictionCol="model",
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2,
            minInfoGain=self.min_loss_reduction / n_rows,
            maxBins=self.max_bins,
            seed=self.seed,
        )


DEFAULT_TREE_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with features, materialized once because training makes many passes."""

    rows: DataFrame
    n_rows: int
    scaler: Scaler
    means: Mapping[str, float | None]

    @classmethod
    def build(
        cls,
        ratings: DataFrame,
        tables: FeatureTables,
        features: Sequence[str] = FEATURES,
        passthrough_cols: Sequence[str] = (),
        hot: HotKeys | None = None,
    ) -> TrainingSet:
        """Join features to the labelled ratings and fit a scaler on them."""
        hot = hot or HotKeys.find(ratings)
        numbered = number_rows(
            hot.cluster(filter_labelled(ratings), USER),
            PAIR,
            ["stars"],
            _SAMPLE_KEY_COL,
            hot,
        )
        keyed = numbered.withColumn(_SAMPLE_KEY_COL, xxhash64(*PAIR, _SAMPLE_KEY_COL))
        df = tables.attach(keyed, features, hot).select(
            "stars", *features, *passthrough_cols, _SAMPLE_KEY_COL
        )
        return cls._measured(materialize(df), features, tables.means)

    @classmethod
    def _measured(
        cls, df: DataFrame, features: Sequence[str], means: Mapping[str, float | None]
    ) -> TrainingSet:
        fit_scaler = partial(Scaler.fit, df, features)
        n_rows, scaler = run_in_parallel(df.sparkSession, df.count, fit_scaler)
        if not n_rows:
            raise InputError("there are no ratings with stars to learn from")
        return cls(df, n_rows, scaler, means)

    def where(self, condition: Column) -> TrainingSet:
        """Filter the rows and refit the scaler, as if the subset had been built on its own."""
        return self._measured(
            self.rows.where(condition), self.scaler.features, self.means
        )

    def in_fixed_layout(self) -> DataFrame:
        """Repartition and sort the rows deterministically, based only on their contents.

        MLlib relies on row position both to sample split candidates and to align rows with their
        running errors. The sample key hashes a row's pair and its row number within that pair, so
        even exact duplicates are spread evenly. Without that key, all columns are hashed instead.
        """
        max_tasks, min_tasks = (
            math.ceil(self.n_rows / rows_per_task) for rows_per_task in _ROWS_PER_TASK
        )
        n_tasks = max(min(max_tasks, _FEW_TASKS), min_tasks)
        sample_key = (
            _SAMPLE_KEY_COL
            if _SAMPLE_KEY_COL in self.rows.columns
            else xxhash64(*self.rows.columns)
        )
        return self.rows.repartition(n_tasks, sample_key).sortWithinPartitions(
            sample_key
        )

    def only(self, features: Sequence[str]) -> TrainingSet:
        """Return a training set with the same rows that uses only the given features."""
        scales = tuple(
            scale for scale in self.scaler.scales if scale.feature in features
        )
        return replace(self, scaler=Scaler(scales))


def _feature_vector(scaler: Scaler) -> Column:
    return scaler.vector(_Z_SCORE_STEP).alias(_FEATURES_COL)


def _freeze_query_plan(df: DataFrame) -> DataFrame:
    """Rebuild the DataFrame from its RDD inside the JVM, preserving partitions and row order.

    MLlib plans its input twice, and adaptive query execution would run the shuffles of each plan.
    """
    spark = df.sparkSession
    java_df = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(java_df, spark)


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble, with the preprocessing state needed to score new rows."""

    trees: GBTRegressionModel
    scaler: Scaler
    means: Mapping[str, float | None]
    settings: TreeSettings

    @classmethod
    def fit(
        cls, training: TrainingSet, settings: TreeSettings = DEFAULT_TREE_SETTINGS
    ) -> TreeModel:
        """Train on the standardized features to predict ``stars`` with squared-error loss."""
        vectors = training.in_fixed_layout().select(
            "stars", _feature_vector(training.scaler)
        )
        with releasing_shuffles(vectors.sparkSession):
            trees = settings.regressor(training.n_rows).fit(_freeze_query_plan(vectors))
        return cls(trees, training.scaler, training.means, settings)

    def predict(
        self, df: DataFrame, output_col: str = "model", leaves: str = ""
    ) -> DataFrame:
        """Add an unclamped prediction to rows that already have the feature columns.

        If set, ``leaves`` names an extra output column with the leaf index for each tree.
        """
        params = {self.trees.predictionCol: output_col, self.trees.leafCol: leaves}
        vectors = df.select("*", _feature_vector(self.scaler))
        return self.trees.transform(vectors, params).drop(_FEATURES_COL)

    def score(
        self, pairs: DataFrame, tables: FeatureTables, hot: HotKeys | None = None
    ) -> DataFrame:
        """Look up each pair's features and add its prediction as the ``model`` column."""
        features_df = tables.attach(pairs, self.scaler.features, hot)
        return self.predict(features_df).select(*pairs.columns, "model")

    def staged_errors(self, df: DataFrame) -> list[float]:
        """Return the MSE after each boosting iteration. The values are NaN for empty input."""
        vectors = df.select("stars", _feature_vector(self.scaler))
        return self.trees.evaluateEachIteration(vectors, "squared")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, feature order, scales and imputation values to a new directory."""
        self.trees.write().session(spark).save(f"{path}/trees")
        self.scaler.save(spark, path)
        n_bytes = Folder(spark, f"{path}/trees").n_bytes()
        metadata = {
            "means": dict(self.means),
            "settings": asdict(self.settings),
            "n_bytes": n_bytes,
        }
        Folder(spark, path).write_json("model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a saved model."""
        metadata = Folder(spark, path).read_json("model.json")
        if Folder(spark, f"{path}/trees").n_bytes() != metadata["n_bytes"]:
            raise FileNotFoundError(
                f"{path}/trees no longer has the files that were saved"
            )
        trees = GBTRegressionModel.read().session(spark).load(f"{path}/trees")
        settings = TreeSettings(**metadata["settings"])
        return cls(trees, Scaler.load(spark, path), metadata["means"], settings)


def run_fits(
    spark: SparkSession, n_rows: int, *fit_fns: Callable[[], Any]
) -> list[Any]:
    """Run training jobs of ``n_rows`` rows each, concurrently if small and sequentially if large.

    MLlib caches a job's rows and scans them for every level of every tree. Concurrent large jobs
    would evict each other's cached rows to disk, and each already saturates all cores.
    """
    row_budget = spark.sparkContext.defaultParallelism * limit(spark, LEARNER_ROWS)
    return run_in_parallel(
        spark, *fit_fns, at_once=max(row_budget // max(n_rows, 1), 1)
    )


def fit_boosted_trees(
    ratings: DataFrame,
    side_tables: SideTables,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> tuple[TreeModel, FeatureTables]:
    """Fit the standard model and return it with the feature tables needed for scoring."""
    tables, hot = run_in_parallel(
        ratings.sparkSession,
        partial(FeatureTables.prepare, side_tables),
        partial(HotKeys.find, ratings),
    )
    with scratch_scope():
        return (
            TreeModel.fit(TrainingSet.build(ratings, tables, hot=hot), settings),
            tables,
        )
