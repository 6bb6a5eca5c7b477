"""Explain the tree model with global feature importances and per-row feature contributions."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    desc,
    from_json,
    get,
    lit,
    zip_with,
)

from starcast.operators.evaluation import aggregate_to_rows
from starcast.operators.ranking import preview
from starcast.operators.trees import TreeModel
from starcast.sources.scratch import create_scratch_folder


def tree_nodes(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return a row per node of every tree. MLlib only exposes these to Python via a saved model.

    A tree's nodes are numbered in pre-order from 0, and a leaf has -1 for its children.
    """
    path = f"{create_scratch_folder(spark)}/trees"
    model.trees.write().session(spark).save(path)
    nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature_index",
        "nodeData.prediction AS value",
        "nodeData.gain * nodeData.rawCount AS gain",
    )
    return nodes.withColumn("weight", get(lit(model.trees.treeWeights), "tree"))


def feature_importance(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Compute each feature's share of the total reduction in squared error during training.

    A tree applied with learning rate ``r`` realizes ``r * (2 - r)`` of its gain. The trees
    after the first are fitted to twice the residual and have the weight ``r / 2``, which turns
    that factor into ``weight * (1 - weight)``. MLlib's own importances ignore both.
    """
    splits = tree_nodes(spark, model).where("left >= 0")
    reductions = splits.selectExpr(
        "feature_index", "gain * if(tree = 0, 1, weight * (1 - weight)) AS reduction"
    )
    feature_reduction_sql = "sum(reduction) FILTER (WHERE feature_index = {})"
    importance_sql = f"coalesce(try_divide({feature_reduction_sql}, sum(reduction)), 0)"
    features = model.scaler.features
    importances = aggregate_to_rows(
        reductions,
        (
            {"feature": f"'{f}'", "importance": importance_sql.format(i)}
            for i, f in enumerate(features)
        ),
    )
    ranked = preview(importances, [desc("importance"), "feature"], len(features))
    return ranked.select("feature", "importance", "place")


def _iter_leaf_contributions(
    nodes: list[Row], node_id: int, contributions: np.ndarray
) -> Iterator[list[float]]:
    """Yield the feature contributions along the path to each leaf under a node, left to right."""
    node = nodes[node_id]
    if node.left < 0:
        yield contributions.tolist()
        return
    for child in (node.left, node.right):
        child_contributions = contributions.copy()
        child_contributions[node.feature_index] += node.weight * (
            nodes[child].value - node.value
        )
        yield from _iter_leaf_contributions(nodes, child, child_contributions)


def prediction_contributions(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``model`` and ``base_value``, and replace each feature with its contribution.

    Each split on a row's decision path changes the expected value, and that change is attributed
    to the split feature. The base value plus all contributions is exactly the prediction. The model
    has few nodes, so contributions are precomputed once per leaf and looked up for each row.
    """
    features = model.scaler.features
    trees: list[list[Row]] = [[] for _ in model.trees.treeWeights]
    for node in sorted(tree_nodes(df.sparkSession, model).collect()):
        trees[node.tree].append(node)
    base_value = sum(nodes[0].weight * nodes[0].value for nodes in trees)
    leaf_contributions = [
        list(_iter_leaf_contributions(nodes, 0, np.zeros(len(features))))
        for nodes in trees
    ]

    by_tree_and_leaf = from_json(
        lit(json.dumps(leaf_contributions)), "array<array<array<double>>>"
    )
    tree_contributions = zip_with(
        by_tree_and_leaf,
        vector_to_array("_leaves"),
        lambda tree, leaf: tree[leaf.cast("int")],
    )
    totals = aggregate(
        tree_contributions,
        array_repeat(lit(0.0), len(features)),
        lambda acc, contributions: zip_with(acc, contributions, lambda a, b: a + b),
    )
    return (
        model.predict(df, leaves="_leaves")
        .withColumns({"base_value": lit(base_value), "_totals": totals})
        .selectExpr(
            *(name for name in df.columns if name not in features),
            "model",
            "base_value",
            *(f"_totals[{i}] AS {name}" for i, name in enumerate(features)),
        )
    )
