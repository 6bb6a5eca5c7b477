"""A random forest (Breiman, 2001) trained with MLlib and exported for inference in Python workers.

The MLlib model can only score DataFrame rows. Exporting it to arrays allows inference during a pass
over the texts, which avoids joining the results back to their source text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from starcast.sources.scratch import create_scratch_folder, scratch_scope


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat arrays over the nodes of all trees.

    Attributes:
        roots: Index of each tree's root node.
        feature: Index of the feature each node splits on, or -1 for a leaf.
        threshold: Split threshold. Values at or below it go to ``left``, others to ``right``.
        share: Fraction of the node's training rows with label 1.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    @classmethod
    def grow(
        cls,
        spark: SparkSession,
        estimator: RandomForestClassifier,
        features: np.ndarray,
        labels: np.ndarray,
    ) -> Forest:
        """Train on binary (0/1) labels. The result is deterministic given the rows and their order."""
        train_df = spark.createDataFrame(
            pa.table({"features": list(features), "label": labels})
        )
        train_df = train_df.withColumn(
            "features", array_to_vector(col("features"))
        ).coalesce(1)
        with scratch_scope():
            # MLlib exposes tree nodes to Python only through the saved model's Parquet data.
            path = f"{create_scratch_folder(spark)}/forest"
            estimator.fit(train_df).write().session(spark).save(path)
            nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
            nodes = nodes.selectExpr(
                *("treeID", "id", "leftChild", "rightChild", "split.featureIndex"),
                "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
                "impurityStats[1] / (impurityStats[0] + impurityStats[1]) AS share",
            ).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        _, ids, left, right, feature, threshold, positive_rate = (
            c.to_numpy() for c in nodes.columns
        )
        offsets = np.arange(len(ids)) - ids
        return cls(
            np.flatnonzero(ids == 0),
            feature,
            threshold,
            offsets + left,
            offsets + right,
            positive_rate,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1 by averaging its leaf values across trees."""
        current_nodes = np.tile(self.roots, len(features))
        active = np.arange(len(current_nodes))
        while len(active := active[self.feature[current_nodes[active]] >= 0]):
            nodes = current_nodes[active]
            values = features[active // len(self.roots), self.feature[nodes]]
            goes_left = values <= self.threshold[nodes]
            current_nodes[active] = np.where(
                goes_left, self.left[nodes], self.right[nodes]
            )
        return (
            self.share[current_nodes]
            .reshape(len(features), len(self.roots))
            .mean(axis=1)
        )
