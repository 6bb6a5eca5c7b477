"""Iterative algorithms on the similarity graph.

Iterations consist of joins and aggregations, and their results are checkpointed. This bounds the
size of query plans and limits recomputation after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct, xxhash64

from starcast.columns import BUSINESS, BUSINESS_PAIR
from starcast.functions.numeric import sql_double
from starcast.operators.skew import NO_HOT_KEYS, HotKeys
from starcast.sources.scratch import IterationState, materialize

_PAGERANK_STEPS_PER_CHECKPOINT = 4


def connected_components(
    businesses: DataFrame, undirected_edges: DataFrame
) -> DataFrame:
    """Label each business with the smallest id and the size of its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the lowest-hash node among itself and its neighbours. This removes a constant
    fraction of the nodes, so even a long chain converges in a logarithmic number of iterations.
    """
    state = IterationState()
    edges = state.advance(undirected_edges.select(BUSINESS_PAIR))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = state.advance(_contract_edges(edges, mappings[-1]))

    labels = businesses.selectExpr("business_id AS node", "business_id AS leader")
    if mappings:
        # Later mappings are smaller, so resolving them in reverse order touches the fewest rows.
        roots = mappings.pop()
        for mapping in reversed(mappings):
            roots = _resolve_roots(
                mapping, roots, HotKeys.find(mapping, columns=["leader"])
            )
        labels = _resolve_roots(labels, roots, NO_HOT_KEYS)
    labels = materialize(labels.toDF(BUSINESS, "leader"))

    components = labels.groupBy("leader").agg(
        F.min(BUSINESS).alias("component_id"), count("*").alias("component_size")
    )
    hot = HotKeys.find(labels, columns=["leader"])
    return hot.join(labels, components, ["leader"]).drop("leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("id")
        )

    symmetric_edges_sql = (
        "stack(2, business_a, business_b, business_b, business_a) AS (node, neighbour)"
    )
    min_priority = least(priority("node"), F.min(priority("neighbour")))
    return (
        edges.selectExpr(symmetric_edges_sql)
        .groupBy("node")
        .agg(min_priority["id"].alias("leader"))
    )


def _resolve_roots(mapping: DataFrame, roots: DataFrame, hot: HotKeys) -> DataFrame:
    """Replace each node's representative (``leader``) with its root in ``roots``, if it has one."""
    joined_df = hot.join(mapping, roots.toDF("leader", "root"), ["leader"])
    return joined_df.selectExpr("node", "coalesce(root, leader) AS leader")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    hot = HotKeys.find(edges, columns=BUSINESS_PAIR)
    for endpoint_col, representative_col in zip(BUSINESS_PAIR, ("a", "b")):
        edges = hot.join(
            edges,
            representatives.toDF(endpoint_col, representative_col),
            [endpoint_col],
        )
    contracted_edges = edges.where("a != b").selectExpr("least(a, b)", "greatest(a, b)")
    return contracted_edges.toDF(*BUSINESS_PAIR).distinct()


def weighted_pagerank(
    neighbours: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute similarity-weighted PageRank (Brin and Page, 1998) over business neighbour lists.

    Neighbour lists are short, so the join on the source node is not skewed. Contributions to a
    popular business are pre-aggregated before the shuffle. Scores are never broadcast, as that
    would send all of them through the driver on every iteration.
    """
    neighbours = materialize(neighbours)
    edge_weight = col("similarity") / F.sum("similarity").over(
        Window.partitionBy(BUSINESS)
    )
    nodes = neighbours.where("place = 1").select(BUSINESS)
    # Add zero-weight self-loops so that businesses with no incoming edges stay in the result.
    edges = materialize(
        neighbours.select(BUSINESS, "similar_id", edge_weight.alias("share")).union(
            nodes.selectExpr(BUSINESS, BUSINESS, "0D")
        )
    )
    n_nodes = nodes.count()
    uniform_score = 1 / max(n_nodes, 1)
    score_sql = f"{sql_double((1 - damping) * uniform_score)} + {sql_double(damping)} * sum(score * share)"
    state = IterationState()
    scores = nodes.withColumn("score", lit(uniform_score))
    for step in range(steps):
        if step and step % _PAGERANK_STEPS_PER_CHECKPOINT == 0:
            scores = state.advance(scores)
        scores = (
            edges.join(scores.hint("merge"), BUSINESS, "left")
            .groupBy(expr("similar_id AS business_id"))
            .agg(expr("count(*) - 1 AS in_links"), expr(f"{score_sql} AS score"))
        )
    return scores
